"""Jobs and sinks: CSV round trip, committed runs, report tables, score merge."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import stats
from ledgerlens.operators.normalize import scoring_input
from ledgerlens.plans import jobs
from ledgerlens.plans import queries as Q
from ledgerlens.plans.outputs import VersionedOutput
from ledgerlens.sources.tables import score_history, wallet_txns
from tests.support import assert_same_rows, spark_rows


def test_csv_round_trip_keeps_text(spark):
    # wallet texts made up for the test: spaces, a comma, quotes, empty text
    rows = [(" 0xA ", 1), ("0x,b", 2), ('0x"c"', 3), ("", 4), ("0xd", None)]
    df = spark.createDataFrame(rows, jobs.SCORES_SCHEMA)
    out = VersionedOutput(spark, tempfile.mkdtemp(prefix="csv-"))
    run = out.start_run()
    run.write_csv(df.orderBy("user"), "scores")
    run.commit()
    back = sorted(spark_rows(out.read_csv("scores", jobs.SCORES_SCHEMA)), key=str)
    assert back == sorted(rows, key=str)


def test_stopped_run_leaves_previous_output(spark, sf001):
    root = tempfile.mkdtemp(prefix="scoring-")
    raw = wallet_txns(spark, sf001)
    first = {r["user"]: r["credit_score"] for r in jobs.wallet_credit_scoring(spark, raw, root).collect()}
    before = VersionedOutput(spark, root).latest_run()

    def stop(step):
        if step == "scores_written":
            raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError):
        jobs.wallet_credit_scoring(spark, raw.filter(F.col("blockNumber") > 0), root, on_step=stop)
    assert VersionedOutput(spark, root).latest_run() == before
    again = {r["user"]: r["credit_score"] for r in jobs.read_scores(spark, root).collect()}
    assert again == first


def test_scores_file_sorted_with_header(spark, sf001):
    root = tempfile.mkdtemp(prefix="scoring-")
    jobs.wallet_credit_scoring(spark, wallet_txns(spark, sf001), root)
    path = VersionedOutput(spark, root).path(jobs.SCORES_TABLE)
    text = spark.read.text(path).collect()
    lines = [r["value"] for r in text]
    assert lines[0] == "user,credit_score"
    users = [line.split(",")[0] for line in lines if line != "user,credit_score"]
    assert users == sorted(users)


def test_report_tables_equal_queries(spark, sf001):
    root = tempfile.mkdtemp(prefix="report-")
    jobs.score_and_report(spark, scoring_input(wallet_txns(spark, sf001)), root)
    out = VersionedOutput(spark, root)
    for table, query in (
        ("overview", Q.score_overview), ("histogram", Q.score_histogram), ("risk_bands_3", Q.risk_bands_3),
        ("risk_bands_4", Q.risk_bands_4),
    ):
        assert_same_rows(spark_rows(out.read_parquet(table)), spark_rows(query(spark, sf001)), rel=1e-12)
    scored = Q.scored_features(spark, sf001)
    profile = stats.band_profile(scored, Q.profile_columns(scored))
    assert_same_rows(spark_rows(out.read_parquet("band_profile")), spark_rows(profile), key_cols=2, rel=1e-9)


def test_merge_appends_history(spark, sf001):
    root = tempfile.mkdtemp(prefix="merge-")
    history_path = root + "/history"
    run_at = dt.datetime(2023, 8, 1, tzinfo=dt.timezone.utc)
    scores = Q.credit_scores(spark, sf001)
    merged = jobs.merge_scores(spark, scores, score_history(spark, sf001), run_at, root, history_path, "test")
    n_scores = scores.count()
    assert merged.filter(F.col("source") == "current").count() == n_scores
    assert spark.read.parquet(history_path).count() == n_scores
