"""Payloads sent as JSON text whose keys nobody declared.

One distributed pass over the texts finds every key and the type of its values; the
texts are then read into a struct of those fields, like a payload stored as one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.names import distinct_names, quote

# Payload fields that the scoring job reads, whether or not any text holds them.
SCORING_FIELDS = ("type", "amount", "assetPriceUSD")
# A found schema names its types; values of several types, or of none, are read as text.
READ_AS = {"OBJECT<>": "STRING", "OBJECT<": "STRUCT<", "VARIANT": "STRING", "VOID": "STRING"}
NAME_OR_TYPE = re.compile("`(?:[^`]|``)*`|[A-Za-z_0-9]+:|" + "|".join(READ_AS))


def _parsed(text: Column) -> Column:
    """A text that is one JSON object as a variant, NULL for anything else."""
    return F.when(F.ltrim(text).startswith("{"), F.try_parse_json(text))


def payload_type(df: DataFrame, column: str, expected=SCORING_FIELDS) -> str:
    """The SQL type of a struct with every key that the JSON objects of ``column`` hold, in byte order.

    The ``expected`` fields are added as text where no object holds them in any letter case.
    """
    found = df.agg(F.schema_of_variant_agg(_parsed(F.col(quote(column))))).first()[0]
    sql = NAME_OR_TYPE.sub(lambda m: READ_AS.get(m[0], m[0]), found)
    fields = sql[len("STRUCT<") : -1] if sql.startswith("STRUCT<") else ""
    held = {name.lower() for name in T.StructType.fromDDL(f"payload {sql}")["payload"].dataType.fieldNames()} if fields else set()
    missing = [f"{quote(e)}: STRING" for e in expected if e.lower() not in held]
    return "STRUCT<" + ", ".join([*filter(None, [fields]), *missing]) + ">"


def _distinct(kind: T.DataType, first=()) -> T.DataType:
    """The same type, with names that differ in more than letter case; names in ``first`` stay as they are."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_distinct(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    order = sorted(kind.fieldNames(), key=lambda name: name not in first)
    names = dict(zip(order, distinct_names(order)))
    return T.StructType([T.StructField(names[f.name], _distinct(f.dataType)) for f in kind.fields])


def read_payload(df: DataFrame, column: str, expected=SCORING_FIELDS) -> DataFrame:
    """``df`` with the JSON text of ``column`` read into a struct that has every key found.

    All texts are read once before, to find the keys.  Text that is not one JSON
    object gives NULL.  Of keys that differ only in letter case, an ``expected`` one or
    else the first in byte order keeps its name; the others get a number at its end.
    """
    sql = payload_type(df, column, expected)
    kind = T.StructType.fromDDL(f"payload {sql}")["payload"].dataType
    return df.withColumn(column, F.try_variant_get(_parsed(F.col(quote(column))), "$", sql).cast(_distinct(kind, expected)))
