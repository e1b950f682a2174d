"""Counts of different wallets from stored bitmaps equal counts over the activity itself."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerlens.operators import audience
from ledgerlens.session import reuse

START = dt.date(2023, 1, 20)
SCHEMA = "user string, day date"


def made_up(seed: int, users: int) -> list[tuple]:
    """Invented activity with repeats, missing wallets and days without any."""
    rng = random.Random(seed)
    days = [d for d in range(45) if d % 9 > 2]
    return [(rng.choice([None, *[f"w{i}" for i in range(users)]]), START + dt.timedelta(rng.choice(days))) for _ in range(600)]


def stored(spark, rows, numbers=None):
    activity = spark.createDataFrame(rows, SCHEMA).repartition(5)
    new = audience.number_wallets(activity, numbers)
    numbers = reuse(new if numbers is None else new.unionByName(numbers))
    return numbers, reuse(audience.daily_bitmaps(activity, numbers))


def distinct(rows, first, last) -> int:
    return len({u for u, d in rows if u is not None and first <= d <= last})


def test_any_period_is_counted_exactly_after_new_days_arrive(spark):
    early, late = made_up(1, 90), made_up(2, 200)
    numbers, first = stored(spark, early)
    numbers, second = stored(spark, late, numbers)
    assert numbers.count() == numbers.select("number").distinct().count() == numbers.select("user").distinct().count()
    bitmaps, rows = reuse(audience.merge_bitmaps(first, second)), early + late
    for a, b in ((0, 0), (3, 20), (0, 44), (50, 60)):
        a, b = START + dt.timedelta(a), START + dt.timedelta(b)
        assert audience.distinct_wallets(bitmaps, a, b) == distinct(rows, a, b)
    assert audience.distinct_wallets(bitmaps) == distinct(rows, dt.date.min, dt.date.max)
    expected = spark.createDataFrame(rows, SCHEMA).groupBy(F.trunc("day", "month").alias("month")).agg(F.count_distinct("user").alias("wallets"))
    assert sorted(map(tuple, audience.distinct_by_month(bitmaps).collect())) == sorted(map(tuple, expected.collect()))


def test_rolling_counts_cover_every_day(spark):
    rows = made_up(3, 120)
    found = {r["day"]: tuple(r)[1:] for r in audience.rolling_wallets(stored(spark, rows)[1]).collect()}
    held = [d for u, d in rows if u is not None]
    days = [min(held) + dt.timedelta(i) for i in range((max(held) - min(held)).days + 1)]
    back = lambda day, n: distinct(rows, day - dt.timedelta(n - 1), day)
    assert found == {day: (back(day, 1), back(day, 7), back(day, 30), back(day, 999)) for day in days}
    assert audience.rolling_wallets(stored(spark, [])[1]).collect() == []
