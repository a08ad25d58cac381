"""Jobs over raw JSON payloads: XML export, quarantine and key-path inventory.

Spark's JSON functions parse into schemas or variants, and both lose the
member order of the JSON text (variants sort keys), which the XML export
must keep.  The two per-document walks below therefore run as vectorised
pandas UDFs over Arrow batches: Spark partitions the rows and shuffles the
results, and each task walks its batch with the standard-library parser.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from edi_spark.functions.json import is_json_object

# The UDFs below travel to executors by value, so workers need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[^\s"\[\]{},:]+|[\[\]{},]')


def _tokens(text: str) -> Iterator[tuple[str, bool]]:
    """The tokens of a valid JSON text but colons, and whether each is a member's name.

    Both walks below keep their own place instead of calling themselves, so depth is no limit.
    """
    inside, before = [], ""
    for found in _TOKEN.finditer(text):
        token = found.group()
        yield token, bool(inside) and inside[-1] == "{" and before in ("{", ",") and token != "}"
        if token in ("{", "["):
            inside.append(token)
        elif token in ("}", "]"):
            inside.pop()
        before = token


def _scalar(token: str) -> str:
    """Text of a string, number, boolean or null, with markup characters escaped."""
    if token == "null":
        return ""
    value = json.loads(token) if token.startswith('"') else token
    return value.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def json_text_to_xml(text: str) -> str:
    """A valid JSON object as '<root>...</root>'."""
    out: list[str] = []
    name, around = "root", []  # the element a value gives; those around it, with how each ends
    for token, is_name in _tokens(text):
        if is_name:
            name = json.loads(token)
        elif token == "{" or (token == "[" and around and around[-1][1] == "]"):
            out.append(f"<{name}>")
            around.append((name, "}" if token == "{" else "]", f"</{name}>"))
        elif token == "[":  # its items take the name, and it gives no element itself
            around.append((name, "]", ""))
        elif token in ("}", "]"):
            name, _, end = around.pop()
            out.append(end)
        elif token != ",":
            out.append(f"<{name}>{_scalar(token)}</{name}>")
    # Half a surrogate pair, left where a text was cut inside a character, is no character.
    return "".join(out).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


@pandas_udf(T.StringType())
def _to_xml_udf(texts: pd.Series) -> pd.Series:
    return texts.map(json_text_to_xml, na_action="ignore")


def json_to_xml(events: DataFrame, json_col: str = "event_json", key_col: str = "event_id") -> DataFrame:
    """Each JSON object as XML under <root>: members in text order, arrays as repeated siblings."""
    return events.select(key_col, _to_xml_udf(_valid(json_col)).alias("xml"))


def _valid(json_col: str) -> Column:
    """The text when it is one JSON object, else null."""
    return F.when(is_json_object(F.col(json_col)), F.col(json_col))


def json_key_paths(text: str) -> list[str]:
    """Every key path of a valid JSON object, '.'-joined, with '[]' after array-valued keys."""
    found: set[str] = set()
    path, around = "", []  # of the value at hand; of the objects and arrays around it
    for token, is_name in _tokens(text):
        if is_name:
            path = f"{around[-1][1]}.{json.loads(token)}" if around[-1][1] else json.loads(token)
            continue
        if token == "[" and around[-1][0] == "{":
            path += "[]"
        if token not in ("}", "]", ",") and path:
            found.add(path)
        if token in ("{", "["):
            around.append((token, path))
        elif token in ("}", "]"):
            path = around.pop()[1]
    return sorted(found)


@pandas_udf(T.ArrayType(T.StringType()))
def _paths_udf(texts: pd.Series) -> pd.Series:
    return texts.map(json_key_paths, na_action="ignore")


def payload_key_inventory(events: DataFrame) -> DataFrame:
    """Key paths found in event JSON, with the number of distinct events carrying each."""
    return (
        events.select("event_id", F.explode(_paths_udf(_valid("event_json"))).alias("path"))
        .groupBy("path")
        .agg(F.count_distinct("event_id").cast("bigint").alias("events"))
    )
