"""Operators without reference SQL, checked against brute force or exact recomputation."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlens.operators import dedup, graph, sequences, stats
from ledgerlens.operators.normalize import scoring_input
from ledgerlens.plans import queries as Q
from ledgerlens.sources.tables import wallet_txns
from ledgerlens.streaming import refresh

T0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def _events(seed, n, keys, span_s):
    rnd = random.Random(seed)
    return [(rnd.choice(keys), T0 + dt.timedelta(seconds=rnd.randrange(span_s))) for _ in range(n)]


def test_next_at_or_after_matches_brute_force(spark):
    # one hot key holds most rows; equal times and empty buckets included
    keys = ["hot"] * 8 + ["a", "b", "c"]
    probes = [(f"p{i}", k, t) for i, (k, t) in enumerate(_events(1, 300, keys, 3 * 86400))]
    probes.append(("tie", "a", T0 + dt.timedelta(seconds=500)))
    targets = _events(2, 200, keys, 3 * 86400) + [("a", T0 + dt.timedelta(seconds=500))]
    pdf = spark.createDataFrame(probes, "id string, k string, t timestamp")
    tdf = spark.createDataFrame(targets, "k string, t timestamp")
    got = {r["id"]: r["nxt"] for r in sequences.next_at_or_after(pdf, tdf, ["k"], "t", "t", "nxt", 600).collect()}
    by_key = defaultdict(list)
    for k, t in targets:
        by_key[k].append(t)
    for pid, k, t in probes:
        later = [x for x in by_key[k] if x >= t]
        want = min(later) if later else None
        assert (got[pid] is None and want is None) or got[pid].timestamp() == want.timestamp(), pid


def test_position_within_key_matches_row_number(spark):
    keys = ["hot"] * 6 + ["x", "y"]
    rows = [(f"{i:04d}", k, t) for i, (k, t) in enumerate(_events(3, 400, keys, 5 * 86400))]
    rows += [("9999", "x", rows[0][2]), ("0000b", "x", rows[0][2])]
    df = spark.createDataFrame(rows, "id string, k string, t timestamp")
    got = {r["id"]: r["n"] for r in sequences.position_within_key(df, ["k"], "t", "id", "n", 3600).collect()}
    groups = defaultdict(list)
    for i, k, t in rows:
        groups[k].append((t, i))
    want = {i: n for items in groups.values() for n, (_, i) in enumerate(sorted(items), start=1)}
    assert got == want


def test_connected_components_match_union_find(spark):
    rnd = random.Random(4)
    nodes = [f"w{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)] + [("w001", "w001"), ("w002", "w003"), ("w003", "w002")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["vertex"]: (r["component"], r["size"]) for r in graph.component_sizes(graph.connected_components(df)).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in {x for e in edges for x in e}:
        members[find(v)].append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    assert got == want


def _rank_ok(values, q, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < got)
    hi = sum(1 for v in values if v <= got)
    return got in values and lo / n - tol <= q <= hi / n + tol


def test_approx_feature_quantiles_within_rank_error(spark, sf001):
    table = Q.wallet_features(spark, sf001)
    out = Q.approx_feature_quantiles(spark, sf001).collect()
    assert len(out) == 7
    for r in out:
        values = [x[0] for x in table.select(r["feature"]).collect()]
        assert r["wallets"] == len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok([float(v) for v in values], q, r[name]), (r["feature"], name)


def test_approx_band_profile_exact_parts_match_exact_profile(spark, sf001):
    approx = {(r["band"], r["feature"]): r for r in Q.approx_band_profile(spark, sf001).collect()}
    exact = {(r["band"], r["feature"]): r for r in Q.band_profile(spark, sf001).collect()}
    assert approx
    for key, r in approx.items():
        e = exact[key]
        assert r["count"] == e["count"] and r["min"] == e["min"] and r["max"] == e["max"]
        assert math.isclose(r["mean"], e["mean"], rel_tol=1e-9)


def test_ingestion_lag_quantiles_within_rank_error(spark, sf001):
    from ledgerlens.operators.activity import first_stored

    records = first_stored(wallet_txns(spark, sf001)).filter(F.col("timestamp").isNotNull())
    lags = defaultdict(list)
    for r in records.select(F.coalesce(F.col("actionData.type"), F.lit("nan")).alias("type"),
                            ((F.unix_micros("createdAt") - F.col("timestamp") * 1_000_000) / 1_000_000.0).alias("lag")).collect():
        lags[r["type"]].append(r["lag"])
    for r in Q.ingestion_lag_quantiles(spark, sf001).collect():
        assert r["records"] == len(lags[r["type"]])
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(lags[r["type"]], q, r[name]), (r["type"], name)


def test_approx_distinct_wallets_within_five_percent(spark, sf001):
    exact = {
        r["day"]: r["n"]
        for r in wallet_txns(spark, sf001)
        .filter(F.col("userWallet").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(F.to_date(F.timestamp_seconds("timestamp")).alias("day"))
        .agg(F.count_distinct("userWallet").alias("n"))
        .collect()
    }
    got = {r["day"]: r["wallets_estimate"] for r in Q.approx_distinct_wallets_daily(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_incremental_refresh_equals_full_recomputation(spark, sf001):
    got = {r["user"]: tuple(r)[1:] for r in Q.incremental_feature_refresh(spark, sf001).collect()}
    merged = Q.transactions_upsert(spark, sf001)
    full = {r["user"]: tuple(r)[1:] for r in refresh.record_totals(merged).collect()}
    assert set(got) == set(full)
    for user, row in got.items():
        assert row[:3] == full[user][:3] and row[4] == full[user][4]
        assert math.isclose(row[3], full[user][3], rel_tol=1e-9)


def test_upsert_keeps_latest_version_feed_first(spark):
    cols = "id string, user string, type string, timestamp timestamp, amountUSD double, version int, updated_at timestamp"
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    landed = spark.createDataFrame([("a", "u", "Deposit", t1, 1.0, 0, t1), ("b", "u", "Deposit", t1, 1.0, 0, t2)], cols)
    feed = spark.createDataFrame(
        [("a", "v", "Borrow", t1, 2.0, 1, t2, 7), ("b", "w", "Repay", t1, 3.0, 1, t2, 9), ("b", "x", "Repay", t1, 4.0, 1, t2, 8)],
        cols + ", feed_offset long",
    )
    merged = {r["id"]: (r["user"], r["source"]) for r in dedup.upsert_records(landed, feed).collect()}
    assert merged == {"a": ("v", "feed"), "b": ("x", "feed")}
    again = dedup.upsert_records(landed, feed.unionByName(feed))
    assert {r["id"]: (r["user"], r["source"]) for r in again.collect()} == merged


def test_band_date_profile(spark, sf001):
    scored = Q.scored_features(spark, sf001)
    out = stats.band_date_profile(scored, ["first_transaction_date", "last_transaction_date"]).collect()
    assert out and all(r["min"] <= r["p25"] <= r["p50"] <= r["p75"] <= r["max"] for r in out)


def test_selected_quantiles_equal_in_memory_percentile(spark):
    rnd = random.Random(11)
    rows = []
    sizes = {"a": 20_000, "b": 777, "c": 1, "d": 2, "e": 3, "f": 4, "g": 5, "same": 5_000}
    for g, n in sizes.items():
        for _ in range(n):
            # many ties (small integers) and a long tail
            rows.append((g, 7.0 if g == "same" else float(rnd.choice([rnd.randint(0, 50), rnd.random() * 1e6]))))
    long = spark.createDataFrame(rows, "g string, value double").repartition(7)
    qs = (0.0, 0.25, 0.5, 0.75, 0.99, 1.0)
    builtin = {r["g"]: r["_q"] for r in long.groupBy("g").agg(F.percentile("value", F.array(*map(F.lit, qs))).alias("_q")).collect()}
    for accuracy in (100, 10_000):
        sel = {r["g"]: r["_q"] for r in stats.describe_long(long, ["g"], qs, accuracy=accuracy).collect()}
        assert sel.keys() == builtin.keys() == set(sizes)
        for g in sizes:
            for x, y in zip(sel[g], builtin[g], strict=True):
                assert math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12), (g, sel[g], builtin[g])


def test_describe_equals_built_in_percentile_on_features(spark, sf001):
    table = Q.wallet_features(spark, sf001)
    cols = ["transaction_count", "total_volume_usd", "wallet_age_days", "repay_to_borrow_ratio"]
    selected = {r["feature"]: r for r in stats.describe(table, cols).collect()}
    for c in cols:
        wanted = table.agg(F.count(c), F.avg(c), F.stddev(c), F.min(c), *[F.percentile(c, F.lit(q)) for q in (0.25, 0.5, 0.75)], F.max(c)).first()
        for field, a in zip(("count", "mean", "std", "min", "p25", "p50", "p75", "max"), wanted, strict=True):
            b = selected[c][field]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12), (c, field, a, b)


def test_number_rows_is_consecutive_in_order(spark):
    from ledgerlens.operators.explore import number_rows, value_counts

    rnd = random.Random(5)
    rows = [(f"v{rnd.randrange(3000):05d}", rnd.randrange(40)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "v string, n int").repartition(9)
    got = number_rows(df, [F.desc("n"), F.asc("v")]).select("position", "n", "v").collect()
    positions = sorted(r["position"] for r in got)
    assert positions == list(range(1, len(rows) + 1))
    by_pos = [(r["n"], r["v"]) for r in sorted(got, key=lambda r: r["position"])]
    assert by_pos == sorted(((n, v) for v, n in rows), key=lambda x: (-x[0], x[1]))
    counts = value_counts(df, "v", "rows").collect()
    assert [r["position"] for r in counts] == list(range(1, len(counts) + 1))
