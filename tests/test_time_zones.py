"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import queries as Q


def _instants(df):
    cols = [
        F.unix_micros(f.name).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return sorted(map(str, df.select(*cols).collect()))


@pytest.mark.parametrize("name", ["daily_activity", "late_arrivals", "monthly_cohorts", "wallet_totals"])
def test_same_result_in_any_session_zone(spark, sf001, name):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(_instants(getattr(Q, name)(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == results[1] == results[2]
