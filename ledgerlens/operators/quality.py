"""Data-quality reports: malformed numbers and wallet spelling variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import is_number_text
from ledgerlens.session import reuse


def malformed_numbers(raw: DataFrame, fields=("amount", "assetPriceUSD"), payload: str = "actionData") -> DataFrame:
    """Per payload field and distinct non-NULL text that is not a number: rows holding it.

    The fields are stacked into (field, raw_value) and grouped once; the
    group-by combines map-side, so a junk value repeated everywhere still
    shuffles one partial count per task.
    """
    stacked = raw.select(
        F.stack(F.lit(len(fields)), *[x for f in fields for x in (F.lit(f), F.col(f"{payload}.{f}"))]).alias(
            "field", "raw_value"
        )
    )
    bad = stacked.filter(F.col("raw_value").isNotNull() & ~is_number_text(F.col("raw_value")))
    return bad.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def canonical_wallet(wallet: Column | str) -> Column:
    """A wallet address without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(wallet, r"^\s+|\s+$", ""))


def case_variant_wallets(messages: DataFrame) -> DataFrame:
    """Canonical wallets (trimmed, lower case) written in two or more spellings.

    ``messages`` holds one row per valid JSON-object message with its raw
    ``user`` text.  Counting distinct spellings per canonical form is a
    group-by on the canonical form; partial aggregation dedups spellings
    map-side.
    """
    w = F.col("user")
    return (
        messages.filter(w.isNotNull())
        .groupBy(canonical_wallet(w).alias("canonical"))
        .agg(F.count_distinct(w).alias("variants"), F.count(F.lit(1)).alias("messages"))
        .filter(F.col("variants") >= 2)
    )


FIELD_FORMS = ("text", "number", "object", "null", "other")


def field_forms(counts: DataFrame) -> DataFrame:
    """Per field and day: messages carrying the field in each JSON form, and those without it.

    ``counts`` holds (day, field, form, messages), with the day's messages in rows
    without a field.  Every field has a row for every day that has messages.
    """
    forms = [F.sum(F.when(F.col("form") == f, F.col("messages")).otherwise(0)).alias(f"as_{f}") for f in FIELD_FORMS]
    # A row per day and field, read several times.
    daily = reuse(counts.groupBy("day", "field").agg(*forms, F.sum("messages").alias("_n")))
    per_day = daily.filter(F.col("field").isNull()).select("day", F.col("_n").alias("_messages"))
    days = [F.lit(row["day"]) for row in per_day.select("day").collect()]
    names = daily.filter(F.col("field").isNotNull()).select("field").distinct()
    grid = names.withColumn("day", F.explode(F.array(*days).cast("array<date>")))
    carried = [F.coalesce(F.col(f"as_{f}"), F.lit(0)).alias(f"as_{f}") for f in FIELD_FORMS]
    absent = F.col("_messages") - F.coalesce(F.col("_n"), F.lit(0))
    return grid.join(daily, ["day", "field"], "left").join(per_day, "day").select("day", "field", *carried, absent.alias("absent"))
