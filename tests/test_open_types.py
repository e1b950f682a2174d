"""Payloads as JSON text and transaction types that nobody declared."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import normalize as norm
from ledgerlens.operators import open_types
from ledgerlens.plans import queries as Q
from ledgerlens.plans import runs
from tests.rows import worked_example

TXN = "user string, type string, timestamp timestamp, amountUSD double"


def test_a_text_payload_flattens_like_a_struct(spark):
    records = worked_example(spark)
    text = records.withColumn("actionData", F.to_json("actionData"))
    flat, expected = norm.flatten_payload(text), norm.flatten_payload(records)
    assert set(flat.columns) < set(expected.columns) and {"type", "amount", "assetPriceUSD"} < set(flat.columns)
    assert sorted(map(repr, flat.collect())) == sorted(map(repr, expected.select(flat.columns).collect()))


def test_every_key_gets_a_column(spark):
    # Made-up payloads: mixed value types, nesting, names that differ in letter case, and text that is no object.
    payloads = ['{"Fee": 1, "fee": "2", "deep": {"a b": 1.5}, "Time": 7}', '{"fee": 3, "tags": [1, 2], "none": null}', "[1]", "cut {", None]
    df = spark.createDataFrame([(i, i, p) for i, p in enumerate(payloads)], "id int, time int, payload string")
    flat = norm.flatten_payload(df, "payload")
    assert set(flat.columns) == {"id", "time", "Fee", "fee_2", "deep.a b", "tags", "none", "type", "amount", "assetPriceUSD"}
    rows = {r["id"]: r.asDict() for r in flat.collect()}
    assert rows[0] | {"Fee": 1, "fee_2": "2", "time": 0} == rows[0] and float(rows[0]["deep.a b"]) == 1.5
    assert rows[1]["fee_2"] == "3" and rows[1]["tags"] == [1, 2]
    assert all(v is None for i in (2, 3, 4) for k, v in rows[i].items() if k not in ("id", "time"))


def test_types_in_the_data_get_their_columns(spark):
    rows = [("a", "Swap", None, 2.0), ("a", "swap", None, 1.0), ("a", "Swap", None, None), ("b", "user", None, 4.0), (None, "gone", None, 1.0)]
    table, columns = open_types.open_features(spark.createDataFrame(rows, TXN))
    assert [(c.type, c.count, c.usd) for c in columns] == [
        ("Swap", "Swap", "Swap_total_usd"), ("swap", "swap_2", "swap_total_usd_2"), ("user", "user_2", "user_total_usd"),
    ]
    cells = sorted(map(tuple, open_types.rows_by_type(table, columns).collect()))
    assert cells == [("a", "Swap", 2, 2.0), ("a", "swap", 1, 1.0), ("a", "user", 0, 0.0),
                     ("b", "Swap", 0, 0.0), ("b", "swap", 0, 0.0), ("b", "user", 1, 4.0)]


def test_ratios_come_from_the_last_matching_column(spark):
    df = spark.createDataFrame([(8.0, 1.0, 3.0, 6.0)], "OldRepay_total_usd double, x_repay_total_usd double, BORROW_total_usd double, redeem_total_usd double")
    row = open_types.with_ratios(df).first()
    assert (row["repay_to_borrow_ratio"], row["redeem_to_deposit_ratio"]) == (0.25, 0.0)


@pytest.mark.parametrize("suffix", ["", "_v9"])
def test_text_exports_score_like_stored_records(spark, tmp_path, suffix):
    records = worked_example(spark)
    kind = F.concat("actionData.type", F.lit(suffix))
    export = records.select("userWallet", "timestamp", "action", F.to_json(F.col("actionData").withField("type", kind)).alias("details"))
    scores = runs.score_text_export(spark, export, "details", str(tmp_path))
    assert sorted(map(tuple, scores.collect())) == sorted(map(tuple, Q.credit_scores_from_raw(records).collect()))
    assert {r[1] for r in scores.collect()} == {1000, 0, 263, 789}


def test_an_export_of_no_rows_gives_no_scores(spark, tmp_path):
    none = spark.createDataFrame([], "userWallet string, timestamp long, action string, details string")
    assert runs.score_text_export(spark, none, "details", str(tmp_path)).collect() == []
