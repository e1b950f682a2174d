"""Property checks on random small transaction tables."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators.normalize import scoring_input
from ledgerlens.plans.queries import scoring_run
from tests.rows import frame, txn

WALLETS = st.sampled_from(["0x1", "0x2", "0x3", "0x4", None])
TYPES = st.sampled_from(["Deposit", "Borrow", "Repay", "RedeemUnderlying", "LiquidationCall", None, "Other"])
AMOUNTS = st.one_of(st.none(), st.sampled_from(["", "n/a", "NaN", "1d", "inf"]),
                    st.integers(0, 10**24).map(str), st.floats(0, 1e6, allow_nan=False).map(repr))
ROWS = st.lists(
    st.tuples(WALLETS, st.one_of(st.none(), st.integers(1_600_000_000, 1_700_000_000)), TYPES, AMOUNTS,
              st.sampled_from(["1", "0.5", "2000", None, "bad"])),
    min_size=0, max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_scores_and_features_properties(spark, rows):
    raw = frame(spark, [txn(w, t, k, a, p) for w, t, k, a, p in rows])
    txns = scoring_input(raw)
    wf, scored = scoring_run(txns)
    table = {r["user"]: r for r in wf.table.collect()}
    wallets = {w for w, *_ in rows if w is not None}
    assert set(table) == wallets
    scores = [r["credit_score"] for r in scored.scores.collect()]
    assert all(0 <= s <= 1000 for s in scores)
    if len(set(scores)) > 1:
        assert min(scores) == 0 and max(scores) == 1000
    for w, r in table.items():
        n = sum(1 for x in rows if x[0] == w)
        assert r["transaction_count"] == n
        assert sum(r[t] for t in feat.TRANSACTION_TYPES) <= n

    # the fused aggregate equals totals, counts and sums computed one by one
    real = txns.filter(F.col("user").isNotNull())
    totals = {r["user"]: (r["n"], r["v"]) for r in real.groupBy("user").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amountUSD"), F.lit(0.0)).alias("v")).collect()}
    per_type = {(r["user"], r["type"]): (r["c"], r["s"]) for r in real.groupBy("user", "type").agg(
        F.count(F.lit(1)).alias("c"), F.coalesce(F.sum("amountUSD"), F.lit(0.0)).alias("s")).collect()}
    for w, r in table.items():
        n, v = totals[w]
        assert r["transaction_count"] == n
        assert r["total_volume_usd"] == v or math.isclose(r["total_volume_usd"], v, rel_tol=1e-12)
        for t in feat.TRANSACTION_TYPES:
            c, s = per_type.get((w, t), (0, 0.0))
            assert r[t] == c
            got = r[f"{t}_total_usd"]
            assert got == s or math.isclose(got, s, rel_tol=1e-12)
