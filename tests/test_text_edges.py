"""Text at the edges of what counts as a number, a time or a column; expected values are written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import is_number_text, lenient_number
from ledgerlens.functions.times import parse_event_time
from ledgerlens.plans import queries
from ledgerlens.plans.outputs import VersionedOutput


def test_a_line_break_after_a_number_makes_it_junk(spark):
    rows = spark.createDataFrame([("5\n",), ("5",), ("inf\n",)], "x string")
    assert [tuple(r) for r in rows.select(lenient_number("x"), is_number_text("x")).collect()] == [(0.0, False), (5.0, True), (0.0, False)]


def test_every_string_of_digits_is_epoch_seconds(spark):
    rows = spark.createDataFrame([("-86400",), ("1688464800000",), ("0\n",), ("9" * 30,)], "x string")
    got = [r[0] for r in rows.select(F.unix_seconds(parse_event_time("x"))).collect()]
    assert got == [None, 1688464800000, None, None]


def test_scoring_names_all_columns_that_a_table_lacks(spark, sf0001, tmp_path):
    whole = spark.read.parquet(f"{sf0001}/wallet_txns.parquet")
    whole.drop("timestamp", "userWallet").write.parquet(str(tmp_path / "wallet_txns.parquet"))
    with pytest.raises(ValueError, match="missing required columns.*'user'.*'timestamp'"):
        queries.wallet_credit_scoring(spark, str(tmp_path))
    present = {r[0]: r[1] for r in queries.required_columns_check(spark, str(tmp_path)).collect()}
    assert not present["user"] and not present["timestamp"] and present["type"]


def test_wallets_with_line_breaks_survive_the_csv(spark, tmp_path):
    rows = [("a\nb", 1), ("a\rb", 2), ("plain", 3), ('q"u,o', 4)]
    output = VersionedOutput(spark, str(tmp_path))
    run = output.start_run()
    run.write_csv(spark.createDataFrame(rows, "user string, credit_score int"), "scores")
    run.commit()
    assert sorted(map(tuple, output.read_csv("scores", "user string, credit_score int").collect())) == sorted(rows)
