"""Typing of JSON leaves that Spark's JSON reader returned as strings.

Spark hands a string-typed leaf back as the decoded string for a JSON string,
as the literal text for a number or boolean, and as compact JSON text for an
object or array.  These helpers turn such leaves into the typed values a tweet
record needs, with the strict rules of the record format:

* a long field takes a JSON integer or a string holding one, nothing else;
* a string field takes any JSON primitive, but not an object or array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as JSON writes it, or as a string holding one.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Characters JSON treats as white space around a value.
JSON_WHITESPACE = " \t\n\r"


def strict_long(raw: Column) -> Column:
    """The long value of a leaf, or null if it is not an integer in range."""
    return F.when(raw.rlike(_INTEGER_PATTERN), raw.try_cast("long"))


def _typed_probe_schema(path: list[str], leaf_type: str) -> str:
    """DDL of a schema that reads only `path`, typing its last key as `leaf_type`."""
    inner = leaf_type
    for key in reversed(path[1:]):
        inner = f"struct<`{key}`: {inner}>"
    return f"`{path[0]}` {inner}"


def _probe(value: Column, path: list[str], leaf_type: str) -> Column:
    """Re-read one leaf of the raw line under a container type.

    The result is non-null only if the leaf really is a JSON container of that
    kind.  This costs a second parse of the line, so callers only reach it for
    the rare leaves whose text starts like a container.
    """
    parsed = F.from_json(value, _typed_probe_schema(path, leaf_type))
    for key in path:
        parsed = parsed.getField(key)
    return parsed


def primitive_string(value: Column, raw: Column, path: list[str]) -> Column:
    """The string value of a leaf, or null if it is missing, null or a container.

    `raw` is the leaf as Spark read it with a string type and `value` the whole
    raw line.  A string that merely starts with '{' or '[' is kept; an object
    or array is not.
    """
    is_container = (
        F.when(raw.startswith("{"), _probe(value, path, "map<string,string>").isNotNull())
        .when(raw.startswith("["), _probe(value, path, "array<string>").isNotNull())
        .otherwise(F.lit(False))
    )
    return F.when(~is_container, raw)


def json_string(value: Column, raw: Column, path: list[str]) -> Column:
    """As `primitive_string`, but null for numbers and booleans too."""
    other = (
        F.when(raw.rlike("^-?[0-9]"), _probe(value, path, "double").isNotNull())
        .when(raw.isin("true", "false"), _probe(value, path, "boolean").isNotNull())
        .otherwise(F.lit(False))
    )
    return F.when(~other, primitive_string(value, raw, path))
