"""Normalisation: flattening, type resolution, required columns, times, numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from ledgerlens.functions.numbers import lenient_number
from ledgerlens.functions.times import parse_event_time
from ledgerlens.operators import normalize as norm
from tests.rows import frame, txn


def test_flatten_keeps_top_level_on_clash_and_dots_nested(spark):
    schema = T.StructType([
        T.StructField("amount", T.StringType()),
        T.StructField("actionData", T.StructType([
            T.StructField("amount", T.StringType()),
            T.StructField("inner", T.StructType([T.StructField("x", T.LongType())])),
            T.StructField("tags", T.ArrayType(T.StringType())),
        ])),
    ])
    df = spark.createDataFrame([("top", ("payload", (7,), ["a", "b"])), ("t2", None)], schema)
    flat = norm.flatten_payload(df)
    assert flat.columns == ["amount", "inner.x", "tags"]
    rows = flat.collect()
    assert rows[0]["amount"] == "top" and rows[0]["inner.x"] == 7 and rows[0]["tags"] == ["a", "b"]
    assert rows[1]["inner.x"] is None


def test_type_source_is_chosen_per_table(spark):
    rows = [txn("0x1", 1, None, "1", "1", action="deposit"), txn("0x1", 2, "Borrow", "1", "1")]
    out = norm.normalize_transactions(frame(spark, rows)).orderBy("timestamp").collect()
    assert [r["type"] for r in out] == ["nan", "Borrow"]


def test_type_falls_back_to_action_without_type_field(spark):
    df = spark.createDataFrame(
        [("0x1", 1, "deposit", ("5", "1"))],
        "userWallet string, timestamp long, action string, actionData struct<amount:string,assetPriceUSD:string>",
    )
    out = norm.normalize_transactions(df).first()
    assert out["type"] == "deposit" and out["original_action"] == "deposit"


def test_missing_type_source_raises(spark):
    df = spark.createDataFrame([("0x1", 1, ("5", "1"))], "userWallet string, timestamp long, actionData struct<amount:string,assetPriceUSD:string>")
    with pytest.raises(ValueError, match="type"):
        norm.normalize_transactions(df)


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([("x",)], "action string")
    with pytest.raises(ValueError) as err:
        norm.require_columns(norm.resolve_type(norm.rename_canonical(df)))
    for name in ("user", "timestamp", "amount", "assetPriceUSD"):
        assert name in str(err.value)


def test_extended_json_unwrap(spark):
    df = spark.createDataFrame(
        [('{"$oid": "abc"}', '{"$date": "2023-01-01T00:00:00Z"}'), ("abc", "2023-01-01T00:00:00Z"), (None, None)],
        "_id string, createdAt string",
    )
    out = norm.unwrap_extended_json(df).collect()
    assert [r["_id"] for r in out] == ["abc", "abc", None]
    assert [r["createdAt"] for r in out] == ["2023-01-01T00:00:00Z", "2023-01-01T00:00:00Z", None]


@pytest.mark.parametrize(
    "text, value",
    [
        ("1000", 1000.0), ("1.2345e+21", 1.2345e21), ("-5", -5.0), (".5", 0.5), ("5.", 5.0), ("+3E2", 300.0),
        ("inf", float("inf")), ("-Infinity", float("-inf")), ("INF", float("inf")),
        ("", 0.0), ("NaN", 0.0), ("1d", 0.0), ("n/a", 0.0), ("-", 0.0), ("null", 0.0), ("1.2.3", 0.0),
        (" 5", 0.0), (None, 0.0), ("1" * 31, float("1" * 31)),
    ],
)
def test_lenient_number(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(lenient_number("t").alias("v")).first()["v"]
    assert got == value


def test_event_time_forms_agree(spark):
    rows = [("1688464800",), ("2023-07-04T10:00:00Z",), ("2023-07-04T12:00:00+02:00",), ("2023-07-04T10:00:00.000Z",),
            ("2023-07-04 10:00:00",), ("1.6884648E9",), ("soon",), (None,)]
    out = spark.createDataFrame(rows, "t string").select(parse_event_time("t").alias("ts")).collect()
    got = [r["ts"] for r in out]
    assert len({g for g in got[:4]}) == 1 and got[4:] == [None, None, None, None]
    assert got[0].timestamp() == 1688464800


def test_epoch_units(spark):
    df = spark.createDataFrame([(1688464800,)], "timestamp long")
    s = df.select(norm.event_time(df, "timestamp", "s").alias("a")).first()["a"]
    df_ms = spark.createDataFrame([(1688464800000,)], "timestamp long")
    ms = df_ms.select(norm.event_time(df_ms, "timestamp", "ms").alias("a")).first()["a"]
    assert s == ms


def test_repeated_rows_all_count(spark):
    rows = [txn("0x1", 1, "Deposit", "1", "1", _id="a" * 24), txn("0x1", 1, "Deposit", "1", "1", _id="a" * 24)]
    out = norm.normalize_transactions(frame(spark, rows))
    assert out.count() == 2
