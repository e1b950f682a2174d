"""Physical plans: one shuffle for features, pruned scans, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators.normalize import scoring_input
from ledgerlens.plans import queries as Q
from ledgerlens.sources.tables import wallet_txns


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_feature_aggregate_is_one_shuffle_with_pruned_scan(spark, sf001):
    df = feat.wallet_activity(scoring_input(wallet_txns(spark, sf001)))
    text = plan_text(df)
    assert text.count("Exchange (") == 1
    assert "ReadSchema: struct<userWallet:string,timestamp:bigint,actionData:struct<type:string,amount:string,assetPriceUSD:string>>" in text
    assert "partial_count" in text


def test_scoring_has_no_python_evaluation(spark, sf001):
    for df in (Q.credit_scores(spark, sf001), Q.wallet_features(spark, sf001), Q.daily_activity(spark, sf001),
               Q.json_credit_scoring(spark, sf001)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_filters_reach_the_scan(spark, sf001):
    raw = wallet_txns(spark, sf001).filter(F.col("blockNumber") > 5).select("_id")
    text = plan_text(raw)
    assert "PushedFilters: [IsNotNull(blockNumber), GreaterThan(blockNumber,5)]" in text
    assert "ReadSchema: struct<_id:string,blockNumber:bigint>" in text


def test_percentile_rank_never_windows_all_wallets(spark, sf001):
    text = plan_text(Q.score_percentile_rank(spark, sf001))
    # the only window runs over per-score counts, which is broadcast back
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


@pytest.mark.parametrize("name", ["daily_activity", "monthly_cohorts", "late_arrivals", "borrow_repay_latency"])
def test_deduplicated_queries_read_only_their_columns(spark, sf001, name):
    plan = getattr(Q, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for unused in ("txHash", "logId", "blockNumber", "protocol", "liquidatorId", "assetSymbol"):
        assert unused not in plan


@pytest.mark.parametrize("name", ["scored_features", "score_contributions"])
def test_scores_need_no_join_to_their_features(spark, sf001, name):
    assert "Join" not in plan_text(getattr(Q, name)(spark, sf001))
