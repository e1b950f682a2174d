"""Loans: from the first borrowing of a wallet from a reserve until it is repaid or liquidated.

A debt depends on everything before it, so each wallet's records in a reserve are
followed in order.  Spark deals and sorts them; a task then keeps only the loan it is
at, however many records one wallet has.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import RISK_BANDS_3
from ledgerlens.functions.numbers import finite_or_zero, lenient_number
from ledgerlens.functions.times import from_epoch_seconds, utc_month
from ledgerlens.operators.stats import label_bands

# Times are epoch seconds until the loans are known.
LOANS = "user string, pool_id string, nth long, opened long, closed long, borrowed double, outcome string"
# What is left of a loan at most when it counts as paid, as a share of what was borrowed.
SETTLED = 1e-9


def debt_changes(records: DataFrame, reserves: DataFrame) -> DataFrame:
    """(user, pool_id, at, id, kind, tokens) of all records that raise or lower a debt in a listed reserve.

    ``records`` holds each record once.  Amounts are whole tokens; those that are no
    finite number, or negative, are 0.
    """
    payload = lambda field: F.col(f"actionData.{field}")
    kind, liquidated = payload("type"), payload("type") == "LiquidationCall"
    changes = records.filter(
        kind.isin("Borrow", "Repay", "LiquidationCall") & F.col("userWallet").isNotNull() & F.col("timestamp").isNotNull()
    ).select(
        F.col("userWallet").alias("user"),
        F.when(liquidated, payload("principalReserveId")).otherwise(payload("poolId")).alias("pool_id"),
        F.col("timestamp").alias("at"), F.col("_id").alias("id"), kind.alias("kind"),
        finite_or_zero(lenient_number(F.when(liquidated, payload("principalAmount")).otherwise(payload("amount")))).alias("units"),
    )
    tokens = F.greatest(F.col("units"), F.lit(0.0)) / F.pow(F.lit(10.0), F.col("decimals").cast("double"))
    return changes.join(reserves.select("pool_id", "decimals"), "pool_id").select("user", "pool_id", "at", "id", "kind", tokens.alias("tokens"))


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The loans behind sorted debt changes."""
    names = ["user", "pool_id", "nth", "opened", "closed", "borrowed", "outcome"]
    key, nth, opened, borrowed, debt = None, 0, None, 0.0, 0.0

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"opened": "Int64", "closed": "Int64"})

    for batch in batches:
        rows = []
        for user, pool, at, kind, tokens in zip(*(batch[c] for c in ("user", "pool_id", "at", "kind", "tokens"))):
            if key != (user, pool):
                if debt > 0:
                    rows.append((*key, nth, opened, None, borrowed, "open"))
                key, nth, debt = (user, pool), 0, 0.0
            if kind == "Borrow":
                if debt == 0 and tokens > 0:
                    nth, opened, borrowed = nth + 1, at, 0.0
                borrowed, debt = borrowed + tokens, debt + tokens
            elif debt > 0:
                debt -= tokens
                if debt <= SETTLED * borrowed:
                    rows.append((*key, nth, opened, at, borrowed, "repaid" if kind == "Repay" else "liquidated"))
                    debt = 0.0
        yield table(rows)
    if debt > 0:
        yield table([(*key, nth, opened, None, borrowed, "open")])


def loan_book(records: DataFrame, reserves: DataFrame) -> DataFrame:
    """One row per loan, numbered within wallet and reserve, with its outcome: repaid, liquidated or open."""
    changes = debt_changes(records, reserves).repartition("user", "pool_id")
    loans = changes.sortWithinPartitions("user", "pool_id", "at", "id").mapInPandas(_follow, LOANS)
    times = [from_epoch_seconds(c).alias(f"{c}_at") for c in ("opened", "closed")]
    return loans.select("user", "pool_id", "nth", *times, "borrowed", "outcome")


def outcomes_by_score(loans: DataFrame, history: DataFrame) -> DataFrame:
    """Per month of opening and risk band: loans and how they ended.

    The band is that of the wallet's latest score when the loan opened; later scores
    don't count.  A wallet has one score a run, so its scores stand in one row.
    """
    scored = history.filter(F.col("credit_score").isNotNull())
    scores = scored.groupBy(F.col("wallet").alias("user")).agg(F.collect_set(F.struct("scored_at", "credit_score")).alias("_scores"))
    known = F.array_max(F.filter("_scores", lambda score: score["scored_at"] <= F.col("opened_at")))["credit_score"]
    banded = loans.join(scores, "user", "left").select(
        utc_month("opened_at").alias("opened_month"), "outcome",
        F.coalesce(label_bands(known, RISK_BANDS_3, close_last=True), F.lit("Unscored")).alias("band"),
    )
    ended = lambda outcome, name: F.count(F.when(F.col("outcome") == outcome, 1)).alias(name)
    return banded.groupBy("opened_month", "band").agg(
        F.count(F.lit(1)).alias("loans"), ended("repaid", "repaid"), ended("liquidated", "liquidated"), ended("open", "still_open")
    )
