"""Scorecard behaviour on small hand-built tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import scorecard as sc
from ledgerlens.operators import stats
from ledgerlens.operators.normalize import scoring_input
from ledgerlens.plans.queries import credit_scores_from_raw, scoring_run
from tests.rows import frame, txn, worked_example


def scores_of(df):
    return {r["user"]: r["credit_score"] for r in credit_scores_from_raw(df).collect()}


def test_worked_example_scores(spark):
    assert scores_of(worked_example(spark)) == {"0xa": 1000, "0xb": 0, "0xc": 263, "0xd": 789}


def test_worked_example_features(spark):
    wf, scored = scoring_run(scoring_input(worked_example(spark)))
    rows = {r["user"]: r for r in wf.table.collect()}
    a, b, d = rows["0xa"], rows["0xb"], rows["0xd"]
    assert (a["transaction_count"], a["wallet_age_days"], a["total_volume_usd"]) == (4, 10, 3800.0)
    assert math.isclose(a["repay_to_borrow_ratio"], 500 / 501)
    assert math.isclose(a["redeem_to_deposit_ratio"], 800 / 2001)
    assert (b["LiquidationCall"], b["LiquidationCall_total_usd"]) == (1, 0.0)
    # A two-hour span across midnight is zero whole days; junk text counts as 0 but the row counts.
    assert (d["wallet_age_days"], d["transaction_count"], d["total_volume_usd"]) == (0, 2, 1e24)
    raw = {r["user"]: r["raw_score"] for r in scored.raw.collect()}
    assert math.isclose(raw["0xa"], 0.536272, abs_tol=1e-6)
    assert math.isclose(raw["0xb"], -0.191998, abs_tol=1e-6)
    assert math.isclose(raw["0xd"], 0.383333, abs_tol=1e-6)


def test_worked_example_report(spark):
    scores = credit_scores_from_raw(worked_example(spark))
    ov = stats.score_overview(scores).first()
    assert (ov["wallets"], ov["mean_score"], ov["median_score"]) == (4, 513.0, 526.0)
    assert math.isclose(ov["std_score"], 461.52, abs_tol=0.01)
    hist = {r["bin"]: r["wallets"] for r in stats.score_histogram(scores).collect()}
    assert [b for b, n in sorted(hist.items()) if n] == [0, 5, 15, 19] and sum(hist.values()) == 4
    three = {r["band"]: r["wallets"] for r in stats.risk_bands_3(scores).collect()}
    assert three == {"High Risk": 1, "Medium Risk": 2, "Low Risk": 1}
    four = {r["band"]: r["wallets"] for r in stats.risk_bands_4(scores).collect()}
    assert four == {"High Risk": 1, "Medium-High Risk": 1, "Medium Risk": 1, "Low Risk": 0}


def test_single_wallet_scores_zero(spark):
    df = frame(spark, [txn("0x1", 1, "Deposit", "5", "1"), txn("0x1", 2, "Borrow", "5", "1")])
    assert scores_of(df) == {"0x1": 0}


def test_identical_wallets_score_zero(spark):
    rows = [txn(w, 100, "Deposit", "5", "1") for w in ("0x1", "0x2", "0x3")]
    assert scores_of(frame(spark, rows)) == {"0x1": 0, "0x2": 0, "0x3": 0}


def test_empty_input_gives_empty_scores(spark):
    assert scores_of(frame(spark, [])) == {}


def test_ratio_without_borrow_in_dataset_is_zero(spark):
    rows = [txn("0x1", 1, "Repay", "50", "1"), txn("0x2", 1, "Deposit", "5", "1")]
    wf, _ = scoring_run(scoring_input(frame(spark, rows)))
    ratios = {r["user"]: r["repay_to_borrow_ratio"] for r in wf.table.collect()}
    assert ratios == {"0x1": 0.0, "0x2": 0.0}


def test_repay_without_own_borrow_gets_full_total(spark):
    rows = [txn("0x1", 1, "Repay", "50", "1"), txn("0x2", 1, "Borrow", "5", "1")]
    wf, _ = scoring_run(scoring_input(frame(spark, rows)))
    ratios = {r["user"]: r["repay_to_borrow_ratio"] for r in wf.table.collect()}
    assert ratios["0x1"] == 50.0


def test_type_present_only_in_null_wallet_rows_counts(spark):
    rows = [txn("0x1", 1, "Repay", "50", "1"), txn(None, 1, "Borrow", "5", "1")]
    wf, _ = scoring_run(scoring_input(frame(spark, rows)))
    assert wf.present["Borrow"] is True
    assert wf.table.first()["repay_to_borrow_ratio"] == 50.0


def test_optional_terms_follow_type_presence(spark):
    rows = [txn("0x1", 1, "Borrow", "5", "1"), txn("0x2", 86400 * 3, "Repay", "5", "1")]
    wf, scored = scoring_run(scoring_input(frame(spark, rows)))
    assert [t.name for t in scored.terms if t.active] == [
        "wallet_age_days", "transaction_count", "log_total_volume_usd", "repay_to_borrow_ratio"
    ]


@pytest.mark.parametrize("text", ["", "NaN", "1d", "n/a", "-", "null", "1.2.3", None])
def test_unreadable_amounts_count_as_zero(spark, text):
    rows = [txn("0x1", 1, "Deposit", text, "1"), txn("0x1", 2, "Deposit", "3", "1")]
    wf, _ = scoring_run(scoring_input(frame(spark, rows)))
    r = wf.table.first()
    assert (r["transaction_count"], r["total_volume_usd"]) == (2, 3.0)


def test_infinite_amounts(spark):
    rows = [
        txn("0x1", 1, "Deposit", "inf", "1"),
        txn("0x2", 1, "Deposit", "Infinity", "0"),
        txn("0x2", 2, "Deposit", "2", "1"),
        txn("0x3", 2, "Deposit", "4", "1"),
    ]
    wf, scored = scoring_run(scoring_input(frame(spark, rows)))
    vol = {r["user"]: r["total_volume_usd"] for r in wf.table.collect()}
    assert vol == {"0x1": float("inf"), "0x2": 2.0, "0x3": 4.0}
    inputs = {r["user"]: r["log_total_volume_usd"] for r in scored.inputs.collect()}
    assert inputs["0x1"] == 0.0


def test_log_of_value_at_most_minus_one_is_zero(spark):
    rows = [txn("0x1", 1, "Deposit", "-5", "1"), txn("0x2", 1, "Deposit", "5", "1")]
    _, scored = scoring_run(scoring_input(frame(spark, rows)))
    inputs = {r["user"]: r["log_total_volume_usd"] for r in scored.inputs.collect()}
    assert inputs["0x1"] == 0.0 and math.isclose(inputs["0x2"], math.log1p(5))


def test_wallet_with_no_timestamps_has_null_dates_and_zero_age(spark):
    rows = [txn("0x1", None, "Deposit", "5", "1"), txn("0x2", 5, "Deposit", "5", "1")]
    wf, _ = scoring_run(scoring_input(frame(spark, rows)))
    r = {x["user"]: x for x in wf.table.collect()}["0x1"]
    assert r["first_transaction_date"] is None and r["wallet_age_days"] == 0


def test_missing_features_are_zero_and_liquidation_term_dropped(spark):
    wf, _ = scoring_run(scoring_input(worked_example(spark)))
    table = wf.table.drop("wallet_age_days", "LiquidationCall", "LiquidationCall_total_usd")
    scored = sc.score_features(table)
    assert [t.name for t in scored.terms if t.active] == [
        "wallet_age_days", "transaction_count", "log_total_volume_usd", "repay_to_borrow_ratio", "log_deposit_total_usd"
    ]
    assert {r["wallet_age_days"] for r in scored.scaled.collect()} == {0.0}


def test_scores_lie_in_range_and_band_counts_add_up(spark, sf001):
    from ledgerlens.plans import queries as Q

    scores = Q.credit_scores(spark, sf001)
    agg = scores.agg(F.min("credit_score"), F.max("credit_score"), F.count(F.lit(1))).first()
    assert agg[0] == 0 and agg[1] == 1000
    assert sum(r["wallets"] for r in stats.score_histogram(scores).collect()) == agg[2]
    assert sum(r["wallets"] for r in stats.risk_bands_3(scores).collect()) == agg[2]


def test_type_counts_sum_to_transaction_count(spark, sf001):
    from ledgerlens.plans import queries as Q

    table = Q.wallet_features(spark, sf001)
    bad = table.filter(
        F.col("Borrow") + F.col("Deposit") + F.col("LiquidationCall") + F.col("RedeemUnderlying") + F.col("Repay")
        > F.col("transaction_count")
    )
    assert bad.count() == 0


def test_partitioning_does_not_change_scores(spark, sf001):
    from ledgerlens.sources.tables import wallet_txns

    raw = wallet_txns(spark, sf001)
    a = scores_of(raw)
    b = scores_of(raw.repartition(13).sortWithinPartitions(F.rand(5)))
    assert a == b


def test_role_matching_last_match_wins():
    roles = feat.match_roles(["DepositA_total_usd", "DepositB_total_usd", "Repay_total_usd"])
    assert roles["deposit"] == "DepositB_total_usd" and roles["repay"] == "Repay_total_usd"
    terms = sc.scorecard_terms(["DepositA_total_usd", "DepositB_total_usd"])
    assert [t.source for t in terms if t.name == "log_deposit_total_usd"] == ["DepositA_total_usd"]


def test_contributions_add_up_to_raw_score(spark, sf001):
    from ledgerlens.plans import queries as Q

    terms = list(sc.SCORING_INPUTS)
    for r in Q.score_contributions(spark, sf001).collect():
        assert math.isclose(sum(r[t] for t in terms), r["raw_score"], rel_tol=1e-9, abs_tol=1e-12)


def test_ratio_without_borrow_scales_to_zero_when_every_wallet_repays(spark):
    rows = [
        txn("0x1", 1, "Repay", "50", "1"), txn("0x1", 86400 * 2, "Deposit", "5", "1"),
        txn("0x2", 1, "Repay", "70", "1"), txn("0x3", 1, "Repay", "20", "1"),
    ]
    wf, scored = scoring_run(scoring_input(frame(spark, rows)))
    assert wf.present["Borrow"] is False
    assert {r["repay_to_borrow_ratio"] for r in scored.scaled.collect()} == {0.0}
    fitted = sc.score_features(wf.table, wf.present_types)
    assert {r["user"]: r["credit_score"] for r in fitted.scores.collect()} == {
        r["user"]: r["credit_score"] for r in scored.scores.collect()
    }
