"""Iterative algorithms over the retweet graph: PageRank, connected
components and label-propagation communities.

Each algorithm is a loop of DataFrame joins and aggregates, one round per
iteration, as a vertex program would run.  Every round's state is
checkpointed to the session's reliable checkpoint folder, which cuts the
plan's lineage (plans would otherwise grow with every round) and lets a lost
executor be recovered from files rather than by replaying all earlier rounds.

Per round, messages are summed or minimised with `groupBy`, which reduces
each task's messages per node before the shuffle: a node that receives a
third of all edges costs one partial row per task, not a skewed partition.
The driver only reads one or two numbers per round (the convergence test).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetscope.session import ensure_checkpoint_dir

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-6
PAGERANK_MAX_ROUNDS = 300
PAGERANK_ROUNDS_PER_CHECKPOINT = 10
COMPONENT_MAX_ROUNDS = 200
COMMUNITY_MAX_ROUNDS = 200


def _checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(a, b) in both directions for every edge, self-loops dropped."""
    e = edges.where(F.col(src) != F.col(dst))
    return e.select(F.col(src).alias("a"), F.col(dst).alias("b")).unionByName(
        e.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    )


def nodes_of(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Every node at either end of an edge, once."""
    return (
        edges.select(F.col(src).alias("node"))
        .unionByName(edges.select(F.col(dst).alias("node")))
        .distinct()
    )


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = DAMPING,
    tol: float = PAGERANK_TOLERANCE,
    max_rounds: int = PAGERANK_MAX_ROUNDS,
    rounds_per_checkpoint: int = PAGERANK_ROUNDS_PER_CHECKPOINT,
) -> DataFrame:
    """(node, rank): weighted PageRank at its fixed point; ranks sum to 1.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) * w(u,v) / out(u)
    + dangling/N), where dangling is the rank held by nodes without
    out-edges.  Self-loops are dropped.

    Teleport and the dangling share both add the same amount to every node,
    so the ranks are proportional to the solution x of x = 1/N + d * P x,
    with P the transition matrix of the real edges.  Iterating that needs no
    global sum per round, so several rounds run as one job between
    checkpoints, and x is scaled to sum to 1 at the end.  Rounds stop when
    no value changes by more than `tol` relative to itself in a round.
    """
    e = _checkpoint(
        spark,
        edges.where(F.col(src) != F.col(dst)).select(
            F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w")
        ),
    )
    out_weight = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    # Transition probabilities, fixed across rounds.
    links = _checkpoint(
        spark,
        e.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")),
    )
    nodes = _checkpoint(spark, nodes_of(e, "src", "dst"))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node bigint, rank double")
    base = 1.0 / n
    x = nodes.select("node", F.lit(base).alias("x"), F.lit(0.0).alias("prev"))
    done = 0
    while done < max_rounds:
        for _ in range(min(rounds_per_checkpoint, max_rounds - done)):
            x = _pagerank_round(x, links, base, damping)
            done += 1
        x = _checkpoint(spark, x)
        delta = x.agg(F.max(F.abs(F.col("x") - F.col("prev")) / F.col("x")).alias("d")).first()["d"]
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"ranks did not settle within {max_rounds} rounds")
    total = x.agg(F.sum("x").alias("t")).first()["t"]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def _pagerank_round(x: DataFrame, links: DataFrame, base: float, damping: float) -> DataFrame:
    """One round of x = 1/N + d * P x, reading the previous state once.

    Each node's row meets its out-links; every row sends the node's share
    along its link and also carries the node's own value (for the change
    test), so one aggregate per node yields the new value.  Reading the
    state once per round keeps the plan linear in the number of rounds.
    """
    joined = x.join(links, x["node"] == links["src"], "left")
    sent = F.struct(
        F.col("dst").alias("node"),
        (F.col("x") * F.col("p")).alias("c"),
        F.lit(None).cast("double").alias("own"),
    )
    kept = F.struct(F.col("node").alias("node"), F.lit(0.0).alias("c"), F.col("x").alias("own"))
    rows = joined.select(F.explode(F.array(sent, kept)).alias("m")).select("m.*")
    return (
        rows.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.sum("c").alias("c"), F.max("own").alias("prev"))
        .where(F.col("prev").isNotNull())
        .select("node", (F.lit(base) + F.lit(damping) * F.col("c")).alias("x"), "prev")
    )


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Undirected edge set: (a, b) and (b, a) for every pair, self-loops dropped, once."""
    return (
        pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the least of the node's neighbourhood."""
    least = e.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    linked = e.join(least, "a").where(F.col("b") > F.col("a"))
    return _both_ways(linked.select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    smaller = e.where(F.col("b") < F.col("a"))
    least = smaller.groupBy("a").agg(F.min("b").alias("m"))
    neighbours = smaller.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    itself = least.select("a", F.col("m").alias("b"))
    return _both_ways(neighbours.unionByName(itself))


def connected_components(
    spark: SparkSession,
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    max_rounds: int = COMPONENT_MAX_ROUNDS,
) -> DataFrame:
    """(node, component): the smallest node id reachable from each node.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    rewire each component into a star around its smallest node while
    keeping it connected; the rounds needed grow with the logarithm of the
    component size, not with its diameter.  Once a round changes no edge,
    each node's component is the least of itself and its neighbours.  Every
    step is a min-aggregate and an equi-join on a node, so a hub's edges are
    reduced inside each task and its join partition can be split.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = _checkpoint(spark, pairs.select(F.explode(ends).alias("e")).select("e.*").distinct())
    e = both.where("a != b")
    state = _edge_state(e)
    for _ in range(max_rounds):
        e = _checkpoint(spark, _small_star(_large_star(e)))
        before, state = state, _edge_state(e)
        if state == before:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    least = e.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    return (
        both.select(F.col("a").alias("node"))
        .distinct()
        .join(least, "node", "left")
        .select("node", F.least(F.col("node"), F.coalesce(F.col("m"), F.col("node"))).alias("component"))
    )


def _edge_state(e: DataFrame) -> tuple[int, int]:
    """Count and combined hash of an edge set; equal for equal sets."""
    count, combined = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return count, combined or 0


def label_propagation(
    spark: SparkSession,
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    max_rounds: int = COMMUNITY_MAX_ROUNDS,
) -> DataFrame:
    """(node, community): communities by label propagation.

    Every node starts in its own community; each round it joins the label
    with the greatest total edge weight among its neighbours (direction
    ignored), ties to the smaller label, keeping its own label if that is
    among the best.  Only half of the nodes, another half by hash each round,
    may change at once, as neighbours that swap labels would never settle.
    Stops when no node would change; raises an error if `max_rounds` don't
    get there.
    """
    edges = _checkpoint(spark, edges.select(src, dst, weight))
    e = edges.where(F.col(src) != F.col(dst)).select(
        F.col(src).alias("a"), F.col(dst).alias("b"), F.col(weight).cast("double").alias("w")
    )
    adj = _checkpoint(
        spark,
        e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
        .groupBy("a", "b")
        .agg(F.sum("w").alias("w")),
    )
    labels = _checkpoint(spark, nodes_of(edges, src, dst).select("node", F.col("node").alias("label")))
    for turn in range(max_rounds):
        moves = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        votes = (
            adj.join(labels.withColumnRenamed("node", "a"), "a")
            .groupBy("b", "label")
            .agg(F.sum("w").alias("votes"))
        )
        best = votes.groupBy("b").agg(
            F.max_by(F.col("label"), F.struct(F.col("votes"), F.negative(F.col("label")))).alias("best"),
            F.max("votes").alias("top"),
        )
        # Keep the current label when it ties with the best one.
        current = labels.join(
            votes.withColumnRenamed("b", "node").withColumnRenamed("votes", "own_votes"),
            ["node", "label"],
            "left",
        )
        new = current.join(best.withColumnRenamed("b", "node"), "node", "left").select(
            "node",
            F.when(F.col("best").isNull(), F.col("label"))
            .when((F.col("own_votes") == F.col("top")) | ~moves, F.col("label"))
            .otherwise(F.col("best"))
            .alias("label"),
            (
                F.col("best").isNotNull()
                & (F.col("own_votes").isNull() | (F.col("own_votes") < F.col("top")))
            ).alias("changed"),
        )
        new = _checkpoint(spark, new)
        changed = new.where(F.col("changed")).limit(1).count()
        labels = new.select("node", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"communities did not settle within {max_rounds} rounds")
    return labels.withColumnRenamed("label", "community")


def neighbours(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(a, b) for every two different nodes that an edge joins, in both directions, once each."""
    return _both_ways(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")))


def triangles(spark: SparkSession, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, neighbours, triangles, clustering) of every node with a neighbour.

    `triangles` counts the pairs of neighbours that are neighbours themselves,
    `clustering` is their share of all such pairs, null for a single neighbour.
    Each edge points to the end with more neighbours.  A node then points to at
    most sqrt(2 m) others in a graph of m edges, so a hub adds no more pairs
    than anyone else.
    """
    both = _checkpoint(spark, neighbours(edges, src, dst))
    degree = both.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    ranked = both.join(degree, "a").join(degree.toDF("b", "m"), "b")
    up = F.struct("m", "b") > F.struct(F.col("n").alias("m"), F.col("a").alias("b"))
    pointing = _checkpoint(spark, ranked.where(up).select("a", "b", "m"))
    other = pointing.select("a", F.col("b").alias("c"), F.col("m").alias("c_m"))
    open_pairs = pointing.join(other, "a").where(F.struct("m", "b") < F.struct(F.col("c_m").alias("m"), F.col("c").alias("b")))
    closing = pointing.select(F.col("a").alias("b"), F.col("b").alias("c"))
    closed = open_pairs.select("a", "b", "c").join(closing, ["b", "c"])
    counts = closed.select(F.explode(F.array("a", "b", "c")).alias("a")).groupBy("a").agg(F.count(F.lit(1)).alias("triangles"))
    found = degree.join(counts, "a", "left").fillna(0, ["triangles"])
    pairs = F.col("n") * (F.col("n") - 1) / 2
    return found.select(
        F.col("a").alias("node"), F.col("n").alias("neighbours"), "triangles", F.when(pairs > 0, F.col("triangles") / pairs).alias("clustering")
    )


def core_numbers(spark: SparkSession, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, neighbours, core) of every node with a neighbour.

    A node's core number is the greatest k for which it lies in a set of nodes
    that each have k neighbours inside the set.  It starts as the number of
    neighbours; each round lowers it to the greatest h for which h neighbours
    have at least h, until a round changes nothing.  A hub's neighbours are
    counted by their number inside each task, so they never meet in one.
    """
    both = _checkpoint(spark, neighbours(edges, src, dst))
    degrees = _checkpoint(spark, both.groupBy("a").agg(F.count(F.lit(1)).alias("neighbours")))
    cores, total = degrees.withColumnRenamed("neighbours", "core"), None
    while True:
        now = cores.agg(F.sum("core")).first()[0]
        if now == total:  # cores never grow, so an equal sum means no change
            return degrees.join(cores.hint("merge"), "a").select(F.col("a").alias("node"), "neighbours", "core")
        total = now
        # A row per node, so too many to broadcast round after round.
        others = cores.select(F.col("a").alias("b"), F.col("core").alias("level")).hint("merge")
        levels = both.join(others, "b").groupBy("a", "level").agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("a").orderBy(F.desc("level")))
        lowered = levels.withColumn("h", F.least("level", at_least)).groupBy("a").agg(F.max("h").alias("core"))
        cores = _checkpoint(spark, lowered)
