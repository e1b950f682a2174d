"""Per-wallet behavioural features.

All per-wallet totals, per-type counts and per-type USD sums come from ONE
``groupBy("user").agg(...)`` with conditional aggregates.  Every aggregate
is algebraic (count, sum, min, max), so Spark combines map-side before the
shuffle: a wallet holding a third of all rows still ships one partial row
per map task, and the shuffle carries one row per wallet per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import TRANSACTION_TYPES
from ledgerlens.functions.times import whole_days_between
from ledgerlens.operators.normalize import quote
from ledgerlens.session import reuse

TOTAL_COLUMNS = (
    "transaction_count",
    "first_transaction_date",
    "last_transaction_date",
    "total_volume_usd",
    "wallet_age_days",
)


def usd_column(type_name: str) -> str:
    return f"{type_name}_total_usd"


def wallet_activity(txns: DataFrame, types=TRANSACTION_TYPES, keys=("user",)) -> DataFrame:
    """One fused aggregate per wallet (or per ``keys``) over normalised transactions.

    Input columns: ``user``, ``type``, ``timestamp``, ``amountUSD``.  The
    NULL wallet keeps its group here so that type presence can be judged
    over every row; :func:`wallet_features` drops it.  Every row counts,
    repeats included.
    """
    t = F.col("type")
    usd = F.col("amountUSD")
    aggs = [
        F.count(F.lit(1)).alias("transaction_count"),
        F.min("timestamp").alias("first_transaction_date"),
        F.max("timestamp").alias("last_transaction_date"),
        F.sum(usd).alias("total_volume_usd"),
    ]
    aggs += [F.count(F.when(t == name, F.lit(1))).alias(name) for name in types]
    aggs += [F.sum(F.when(t == name, usd)).alias(usd_column(name)) for name in types]
    return txns.groupBy(*keys).agg(*aggs)


def type_presence(activity: DataFrame, types=TRANSACTION_TYPES) -> dict[str, bool]:
    """Which types occur anywhere in the data (NULL wallets included).

    A one-row aggregate over the per-wallet table: the only value brought
    to the driver is one flag per type.
    """
    if not types:
        return {}
    row = activity.agg(*[(F.sum(quote(name)) > 0).alias(name) for name in types]).first()
    return {name: bool(row[name]) for name in types}


def _ratio(numerator: str, denominator: str, active: bool):
    if not active:
        return F.lit(0.0)
    return F.try_divide(F.col(quote(numerator)), F.col(quote(denominator)) + F.lit(1.0))


def finish_features(
    activity: DataFrame, present: dict[str, bool] | None, types=TRANSACTION_TYPES, keep_null_user: bool = False
) -> DataFrame:
    """Zero-fill, add age and ratios, drop the NULL wallet, fix column order.

    With ``present=None`` both ratios are computed whatever types occur.
    """
    sums = {usd_column(name): F.coalesce(F.col(quote(usd_column(name))), F.lit(0.0)) for name in types}

    def has(name: str) -> bool:
        return name in types and (present is None or present.get(name, False))

    repay_active = has("Repay") and has("Borrow")
    redeem_active = has("RedeemUnderlying") and has("Deposit")
    rows = activity if keep_null_user else activity.filter(F.col("user").isNotNull())
    out = (
        rows.withColumns(
            {
                "total_volume_usd": F.coalesce(F.col("total_volume_usd"), F.lit(0.0)),
                "wallet_age_days": F.coalesce(
                    whole_days_between("first_transaction_date", "last_transaction_date"), F.lit(0).cast("long")
                ),
                **sums,
            }
        )
        .withColumns(
            {
                "repay_to_borrow_ratio": _ratio(usd_column("Repay"), usd_column("Borrow"), repay_active),
                "redeem_to_deposit_ratio": _ratio(usd_column("RedeemUnderlying"), usd_column("Deposit"), redeem_active),
            }
        )
    )
    ordered = ["user", *TOTAL_COLUMNS, *types, *[usd_column(n) for n in types], "repay_to_borrow_ratio", "redeem_to_deposit_ratio"]
    return out.select(*[quote(c) for c in ordered])


@dataclass
class WalletFeatures:
    """The feature table and which transaction types occur in the data."""

    table: DataFrame
    present: dict[str, bool]
    types: tuple[str, ...]
    input_stats: dict | None = None

    @property
    def present_types(self) -> set[str]:
        return {name for name, flag in self.present.items() if flag}


def build_wallet_features(txns: DataFrame, types=TRANSACTION_TYPES, fit_scorecard: bool = False) -> WalletFeatures:
    """Features of every non-NULL wallet, with type presence over all rows.

    The per-wallet aggregate is materialised once (a written table or a
    persist) because the presence check, the scorecard fit and the scoring
    pass all read it; the raw transactions are scanned once.  With
    ``fit_scorecard`` the presence check and the scorecard's min/max fit run
    as one aggregate.
    """
    return features_of_activity(reuse(wallet_activity(txns, types)), types, fit_scorecard)


def combined_activity(parts: DataFrame, types=TRANSACTION_TYPES) -> DataFrame:
    """One activity row per wallet from several, each over other transactions of that wallet."""
    sums = ["transaction_count", "total_volume_usd", *types, *[usd_column(name) for name in types]]
    merged = {c: F.sum for c in sums} | {"first_transaction_date": F.min, "last_transaction_date": F.max}
    return parts.groupBy("user").agg(*[merged[c](quote(c)).alias(c) for c in parts.columns if c in merged])


def features_of_activity(activity: DataFrame, types=TRANSACTION_TYPES, fit_scorecard: bool = False) -> WalletFeatures:
    """Features from per-wallet activity (:func:`wallet_activity`), which is read several times."""
    types = tuple(types)
    if fit_scorecard:
        from ledgerlens.operators.scorecard import fit_presence_and_inputs

        present, stats = fit_presence_and_inputs(activity, types)
        return WalletFeatures(finish_features(activity, present, types), present, types, stats)
    present = type_presence(activity, types)
    return WalletFeatures(finish_features(activity, present, types), present, types)


def wallet_totals(features: DataFrame) -> DataFrame:
    return features.select("user", *TOTAL_COLUMNS)


def type_counts(features: DataFrame, types=TRANSACTION_TYPES) -> DataFrame:
    return features.select("user", *[quote(n) for n in types])


def type_volumes(features: DataFrame, types=TRANSACTION_TYPES) -> DataFrame:
    return features.select("user", *[quote(usd_column(n)) for n in types])


def wallet_ratios(features: DataFrame) -> DataFrame:
    return features.select("user", "repay_to_borrow_ratio", "redeem_to_deposit_ratio")


def match_roles(columns) -> dict[str, str | None]:
    """Find ratio source columns by case-insensitive name match.

    A ``*total_usd`` column takes the first role that fits in the order
    repay, borrow, redeem, deposit; when several columns fit a role the
    last one wins.
    """
    roles: dict[str, str | None] = {"repay": None, "borrow": None, "redeem": None, "deposit": None}
    for name in columns:
        low = name.lower()
        if "total_usd" not in low:
            continue
        for role in ("repay", "borrow", "redeem", "deposit"):
            if role in low:
                roles[role] = name
                break
    return roles
