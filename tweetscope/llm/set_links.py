"""Link the similar sets of one group without comparing all of its pairs.

Sets are indexed by the rarest part of their elements: two sets similar
enough always share one of those.  Lists are in order of size, and a set reads
only the section of sets that can fit.  Answers are reused: once a set links
to another, everything already linked to that one is settled.  Where a set
must be counted against all others, its overlaps are derived from those of a
highly similar set: |x & z| = |y & z| + |(x - y) & z| - |(y - x) & z|.
"""

from __future__ import annotations

import numpy as np


def needed(a, b, percent: int):
    """Least common elements of sets of sizes a and b with Jaccard >= percent / 100."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_length(n, percent: int):
    """Elements of which a set of size n shares at least one with every similar set.

    That holds for the first elements in any order that all sets share.
    """
    return n - -(-percent * n // 100) + 1


def index_length(n, percent: int):
    """As `prefix_length`, for similar sets that are no smaller: those share more."""
    return n - needed(n, n, percent) + 1


# Sets compared one by one, best first, before the index answers for all that are left.
_ONE_BY_ONE = 6
# Sets whose overlaps with all others are held, for similar sets to derive theirs from.
_ANSWERS = 16


def _common(a: np.ndarray, b: np.ndarray) -> int:
    if len(a) > len(b):
        a, b = b, a
    place = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return int((b[place] == a).sum())


def _sections(members: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The sets between two positions of each of some index lists, one list after another."""
    length = np.maximum(high - low, 0)
    steps = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return members[np.repeat(low, length) + steps]


def link_sets(sets: list[np.ndarray], percent: int, labels: np.ndarray | None = None) -> np.ndarray:
    """A label per set, equal for all sets that links connect.

    `sets` are sorted arrays without repeats, none empty.  Sets that come with
    equal `labels` are known to be connected and aren't compared.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    label = np.arange(len(sets)) if labels is None else np.unique(labels, return_inverse=True)[1][order]

    owner = np.repeat(np.arange(len(sets)), sizes)
    distinct, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarest = np.lexsort((element, count[element], owner))
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    asked = rarest[rank < prefix_length(sizes, percent)[owner]]
    bounds = np.searchsorted(owner[asked], np.arange(len(sets) + 1))
    prefix = element[asked]
    # Index lists, one after another, each in order of set size.  Only larger sets read them.
    listed = rarest[rank < index_length(sizes, percent)[owner]]
    places = np.sort(element[listed] * len(sets) + owner[listed])
    members = places % len(sets)

    everywhere = owner[np.argsort(element, kind="stable")]
    whole = np.searchsorted(np.sort(element), np.arange(len(distinct) + 1))
    ends = np.cumsum(sizes)
    elements = lambda x: element[ends[x] - sizes[x] : ends[x]]
    answers: dict[int, np.ndarray] = {}

    def holders(some: np.ndarray) -> np.ndarray:
        """How many of some elements each set holds."""
        return np.bincount(_sections(everywhere, whole[some], whole[some + 1]), minlength=len(sets))

    def overlaps(x: int) -> np.ndarray:
        """The common elements of x and every set."""
        like = max((y for y in answers if y in known[x]), key=lambda y: 2 * known[x][y] - sizes[y], default=None)
        if like is None or sizes[like] >= 2 * known[x][like]:
            result = holders(elements(x))
        else:
            more = np.setdiff1d(elements(x), elements(like), assume_unique=True)
            less = np.setdiff1d(elements(like), elements(x), assume_unique=True)
            result = answers[like] + holders(more) - holders(less)
        answers[x] = result
        if len(answers) > _ANSWERS:
            del answers[next(iter(answers))]
        return result

    smallest = np.searchsorted(sizes * 100, sizes * percent)
    known: list[dict[int, int]] = [{} for _ in sets]
    for x in range(1, len(sets)):
        lists = prefix[bounds[x] : bounds[x + 1]] * len(sets)
        near = _sections(members, np.searchsorted(places, lists + smallest[x]), np.searchsorted(places, lists + x))
        near = near[label[near] != label[x]]
        near, shared = np.unique(near, return_counts=True)
        near = near[np.argsort(-shared, kind="stable")]
        for _ in range(_ONE_BY_ONE):
            if not len(near):
                break
            y, near = int(near[0]), near[1:]
            common = _common(sets[x], sets[y])
            known[x][y] = known[y][x] = common
            if common >= needed(sizes[x], sizes[y], percent):
                label[label == label[x]] = label[y]
                near = near[label[near] != label[y]]
            # |x & z| <= |y & z| + |x - y|: y's answers decide for x where x and y differ little.
            reach = known[y]
            if len(near) and len(reach) > 1:
                most = np.array([reach.get(z, sizes[x]) for z in near.tolist()]) + sizes[x] - common
                near = near[most >= needed(sizes[x], sizes[near], percent)]
        if len(near):
            linked = near[overlaps(x)[near] >= needed(sizes[x], sizes[near], percent)]
            label[np.isin(label, label[linked])] = label[x]
    result = np.empty(len(sets), np.int64)
    result[order] = label
    return result
