"""Profiles from stored sketches, and the most frequent of many values, against the whole data."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import frequent, profiles
from ledgerlens.session import reuse


def test_merged_profiles_describe_any_period(spark):
    rng = random.Random(3)
    rows = [(dt.date(2023, 1, 1) + dt.timedelta(i % 60), rng.choice([None, rng.gauss(0, 9)]), f"u{rng.randint(0, 3000)}", None, [i % 4])
            for i in range(20_000)]
    df = spark.createDataFrame(rows, "day date, x double, user string, none int, tags array<int>")
    stored = reuse(profiles.daily_profiles(df, F.col("day")))
    assert stored.count() == 60 * 5
    for month, period in ((1, stored.filter("day < '2023-02-01'")), (2, stored.filter("day >= '2023-02-01' and day < '2023-03-01'"))):
        own = [r for r in rows if r[0].month == month]
        found = {r["column_name"]: r for r in profiles.merged_profile(period).collect()}
        values = sorted(r[1] for r in own if r[1] is not None)
        assert (found["x"]["rows"], found["x"]["non_null"], found["none"]["non_null"]) == (len(own), len(values), 0)
        assert found["user"]["distinct_estimate"] == pytest.approx(len({r[2] for r in own}), rel=0.03)
        assert found["tags"]["distinct_estimate"] == 4 and found["none"]["distinct_estimate"] == 0 and found["none"]["p50"] is None
        for q in (0.25, 0.5, 0.75):
            below = sum(v < found["x"][f"p{int(100 * q)}"] for v in values) / len(values)
            assert below == pytest.approx(q, abs=0.015)
    monthly = profiles.merged_profile(stored, F.trunc("day", "month").alias("month"))
    assert monthly.count() == 3 * 5


@pytest.mark.parametrize("kept", [frequent.VALUES_KEPT, 60, 5])
def test_most_frequent_values_are_exact(spark, kept):
    rng = random.Random(9)
    values = [*(f"common {rng.randint(0, 30) ** 2 // 40}" for _ in range(6000)), *(f"rare {i // 2}" for i in range(6000)), None, None]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "`a.b` string").repartition(7)
    expected = sorted(((-n, v) for v, n in Counter(v for v in values if v is not None).items()))[:12]
    assert [tuple(r) for r in frequent.most_frequent(df, "a.b", 12, kept).orderBy("rank").collect()] == [
        (i + 1, v, -n) for i, (n, v) in enumerate(expected)
    ]


def test_fewer_values_than_asked_for(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "x string")
    assert [tuple(r) for r in frequent.most_frequent(df, "x", 5).collect()] == [(1, "a", 2), (2, "b", 1)]
    assert frequent.most_frequent(df.limit(0), "x", 5).collect() == []
