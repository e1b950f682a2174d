"""Wallet features for whatever transaction types the data holds.

The transactions are added up once per wallet and type.  That small table says
which types there are, and gives every one of them its count and USD column, so the
raw records are never read for the types alone.  The parts that types play in the
scorecard (repaying, borrowing, ...) are found by their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.names import distinct_names, quote
from ledgerlens.functions.times import whole_days_between
from ledgerlens.operators.features import TOTAL_COLUMNS, match_roles, usd_column
from ledgerlens.operators.scorecard import Term, terms_with
from ledgerlens.session import reuse

# More types than this are free text rather than types, and too many columns for a table.
MOST_TYPES = 10_000


@dataclass(frozen=True)
class TypeColumns:
    """A transaction type and the names of its two feature columns."""

    type: str
    count: str
    usd: str


def type_columns(types) -> list[TypeColumns]:
    """Column names for each type, in byte order of the types.

    A name that another column already has, in any letter case, gets a number at its end.
    """
    types = sorted(types)
    counts = distinct_names(types, taken=("user", *TOTAL_COLUMNS, "repay_to_borrow_ratio", "redeem_to_deposit_ratio"))
    sums = distinct_names(map(usd_column, types), taken=("user", *TOTAL_COLUMNS, *counts))
    return [TypeColumns(*names) for names in zip(types, counts, sums)]


def activity_by_type(txns: DataFrame) -> DataFrame:
    """Per wallet and type: transactions, USD sum, first and last time."""
    return txns.groupBy("user", "type").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amountUSD").alias("usd"),
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
    )


def found_types(activity: DataFrame) -> list[str]:
    """The distinct types of an activity table; more than ``MOST_TYPES`` are an error."""
    found = [row["type"] for row in activity.select("type").distinct().limit(MOST_TYPES + 1).collect()]
    if len(found) > MOST_TYPES:
        raise ValueError(f"more than {MOST_TYPES} transaction types: is the type column free text?")
    return found


def ratio(numerator: str | None, denominator: str | None):
    """One USD column over another plus 1; 0 where either is missing."""
    if numerator is None or denominator is None:
        return F.lit(0.0)
    return F.try_divide(F.col(quote(numerator)), F.col(quote(denominator)) + F.lit(1.0))


def with_ratios(features: DataFrame, usd_columns=None) -> DataFrame:
    """A feature table with both ratios, from the USD columns that their names call for.

    Among several columns for one part the last counts.  ``usd_columns`` limits the choice.
    """
    roles = match_roles(features.columns if usd_columns is None else usd_columns)
    return features.withColumns({
        "repay_to_borrow_ratio": ratio(roles["repay"], roles["borrow"]),
        "redeem_to_deposit_ratio": ratio(roles["redeem"], roles["deposit"]),
    })


def open_features(txns: DataFrame) -> tuple[DataFrame, list[TypeColumns]]:
    """One row per wallet with totals, a count and a USD column for every type found, and both ratios.

    Types are judged over the rows of real wallets.  Counts and sums are 0 where a wallet has none.
    """
    activity = reuse(activity_by_type(txns.filter(F.col("user").isNotNull())))
    columns = type_columns(found_types(activity))
    usd = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    own = lambda name, value: F.when(F.col("type") == name, F.col(value))
    table = activity.groupBy("user").agg(
        F.sum("transactions").alias("transaction_count"),
        F.min("first").alias("first_transaction_date"),
        F.max("last").alias("last_transaction_date"),
        usd("usd").alias("total_volume_usd"),
        *[F.coalesce(F.sum(own(c.type, "transactions")), F.lit(0)).alias(c.count) for c in columns],
        *[usd(own(c.type, "usd")).alias(c.usd) for c in columns],
    )
    age = F.coalesce(whole_days_between("first_transaction_date", "last_transaction_date"), F.lit(0).cast("long"))
    names = ["user", *TOTAL_COLUMNS, *[c.count for c in columns], *[c.usd for c in columns]]
    table = table.withColumn("wallet_age_days", age).select(*map(quote, names))
    return with_ratios(table, [c.usd for c in columns]), columns


def rows_by_type(table: DataFrame, columns: list[TypeColumns]) -> DataFrame:
    """(user, type, transactions, total_usd): a feature table's type columns as rows, one for every wallet and type."""
    cells = [
        F.struct(F.lit(c.type).alias("type"), F.col(quote(c.count)).alias("transactions"), F.col(quote(c.usd)).alias("total_usd"))
        for c in columns
    ]
    if not cells:
        return table.select("user", F.lit("").alias("type"), F.lit(0).cast("long").alias("transactions"), F.lit(0.0).alias("total_usd")).limit(0)
    return table.select("user", F.explode(F.array(*cells)).alias("_cell")).select("user", "_cell.*")


def scoring_terms(columns: list[TypeColumns]) -> list[Term]:
    """The scorecard for these types: the first liquidation type's count, the first deposit type's USD."""
    first = lambda part: next((c for c in columns if part in c.type.lower()), None)
    liquidation, deposit = first("liquidation"), first("deposit")
    return terms_with(liquidation and liquidation.count, deposit and deposit.usd)
