"""Strict JSON checks built from Spark's JSON reader.

Spark's reader is strict about the RFC 8259 grammar once its leniencies are
turned off, but like every Spark JSON function it stops after the first
complete value and ignores what follows.  Placing a text as a member of an
object and as the only item of an array in one closes that gap: after a first
complete value, an object goes on with ``,"name":`` and an array with ``,value``,
so only a text that is exactly one value fits both.  The reader skips the text
without copying it, so nothing is rejected for its size, its depth, the length of
a number or a repeated member name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_WS_ONLY = r"\A[ \t\n\r]*\z"
_STARTS_OBJECT = r"\A[ \t\n\r]*\{"

# Without these, the reader refuses long strings, long numbers and deep values.
JSON_OPTIONS = {
    "maxStringLen": "2147483647",
    "maxNumLen": "2147483647",
    "maxNestingDepth": "2147483647",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
}


# A variant is built by recursion, so values deeper than this give null instead.
VARIANT_OPTIONS = {**JSON_OPTIONS, "maxNestingDepth": "500"}


def is_single_json_value(c: Column) -> Column:
    """True when the text is exactly one RFC 8259 value, surrounded by white space."""

    def fits(before: str, after: str) -> Column:
        return F.from_json(F.concat(F.lit(before), c, F.lit(after)), "end int", JSON_OPTIONS)["end"] == 0

    return F.coalesce(fits('{"value":', ',"end":0}') & fits('{"value":[', '],"end":0}') & ~c.rlike(_JSON_WS_ONLY), F.lit(False))


def json_payload_reason(c: Column) -> Column:
    """Why a text is not one JSON object: 'empty', 'not_object', 'malformed', or null."""
    single = is_single_json_value(c)
    return (
        F.when(c.isNull() | c.rlike(_JSON_WS_ONLY), F.lit("empty"))
        .when(single & c.rlike(_STARTS_OBJECT), F.lit(None).cast("string"))
        .when(single, F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )


def is_json_object(c: Column) -> Column:
    """True when the text is exactly one JSON object."""
    return F.coalesce(c.rlike(_STARTS_OBJECT) & is_single_json_value(c), F.lit(False))


def string_member(c: Column, *path: str) -> Column:
    """A member of a JSON object text when it is a string; null for numbers, objects and all else."""

    def read(kind: str) -> Column:
        value = F.from_json(c, reduce(lambda inner, name: f"`{name}` struct<{inner}>", path[-2::-1], f"`{path[-1]}` {kind}"), JSON_OPTIONS)
        return reduce(lambda v, name: v[name], path, value)

    text = read("string")
    # A value that reads as another kind is no string; its first character says which kind to try.
    other = (
        F.when(text.startswith("{"), read("struct<none: int>").isNotNull())
        .when(text.startswith("["), read("array<struct<none: int>>").isNotNull() | read("array<string>").isNotNull())
        .when(text.rlike(r"\A[-0-9]"), read("double").isNotNull())
        .when(text.isin("true", "false"), read("boolean").isNotNull())
    )
    return F.when(~F.coalesce(other, F.lit(False)), text)


_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^\[\]{}",:]++'


def items_by_brackets(c: Column, name: str) -> Column:
    """Texts of the items of an array member of a valid JSON object, null if it is none, found by counting brackets.

    The reader copies values of up to 1,000 levels; this way serves the rare deeper ones.
    """
    tokens = F.regexp_extract_all(c, F.lit(_TOKEN), F.lit(0))
    # ``at`` is the character before the token, ``cuts`` are the ends of the items with the array's start before them.
    start = F.struct(
        F.lit(0).alias("at"), F.lit(0).alias("depth"), F.lit("").alias("text"), F.lit(False).alias("inside"),
        F.array().cast("array<int>").alias("cuts"),
    )

    def step(s: Column, token: Column) -> Column:
        opens = s["depth"] == 1
        begins = opens & (token == "[") & (s["text"] == f'"{name}"')
        ends = s["inside"] & (s["depth"] == 2) & token.isin(",", "]")
        cut = F.when(begins, F.array(s["at"] + 1)).when(ends, F.concat(s["cuts"], F.array(s["at"]))).otherwise(s["cuts"])
        return F.struct(
            (s["at"] + F.length(token)).alias("at"),
            (s["depth"] + F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)).alias("depth"),
            F.when(opens & token.startswith('"'), token).when(opens & (token == ","), "").otherwise(s["text"]).alias("text"),
            (begins | (s["inside"] & ~((s["depth"] == 2) & (token == "]")))).alias("inside"),
            cut.alias("cuts"),
        )

    cuts = F.aggregate(tokens, start, step)["cuts"]

    def item(end: Column, i: Column) -> Column:
        before = F.get(cuts, i) + F.when(i > 0, 1).otherwise(0)  # the comma
        return F.trim(F.substr(c, before + 1, end - before))

    items = F.filter(F.transform(F.slice(cuts, F.lit(2), F.greatest(F.size(cuts) - 1, F.lit(0))), item), lambda text: text != "")
    return F.when(F.size(cuts) > 0, items)
