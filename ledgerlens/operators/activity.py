"""Protocol activity analytics over deduplicated landed records.

Inputs are raw landed records already reduced to their latest version
(:func:`ledgerlens.operators.dedup.latest_landed_records`).  Spark
picks the join with the reserve list by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import MISSING_TYPE
from ledgerlens.functions.numbers import lenient_number, usd_value
from ledgerlens.functions.times import from_epoch_seconds, seconds_between, utc_day, utc_month
from ledgerlens.operators import stats
from ledgerlens.operators.dedup import close_payload, open_payload
from ledgerlens.operators.normalize import quote
from ledgerlens.operators.sequences import next_at_or_after
from ledgerlens.session import reuse

POSITION_TYPES = ("Deposit", "RedeemUnderlying", "Borrow", "Repay")


def _base(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("_id").alias("id"),
        F.col("userWallet").alias("user"),
        F.coalesce(F.col("actionData.type"), F.lit(MISSING_TYPE)).alias("type"),
        F.col("actionData.type").alias("raw_type"),
        from_epoch_seconds("timestamp").alias("ts"),
        F.col("actionData.poolId").alias("pool_id"),
        lenient_number(F.col("actionData.amount")).alias("amount"),
        lenient_number(F.col("actionData.assetPriceUSD")).alias("price"),
        F.col("actionData.assetSymbol").alias("symbol"),
        F.col("actionData.assetPriceUSD").alias("price_text"),
        F.col("createdAt").alias("created_at"),
    )


def daily_activity(records: DataFrame) -> DataFrame:
    """Per UTC event day and type: records, distinct wallets, USD volume."""
    b = _base(records).filter(F.col("ts").isNotNull())
    usd = usd_value(F.col("amount"), F.col("price"))
    return b.groupBy(utc_day("ts").alias("day"), "type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("user").alias("wallets"),
        F.coalesce(F.sum(usd), F.lit(0.0)).alias("usd_volume"),
    )


def _scale(decimals: str):
    return F.pow(F.lit(10.0), F.col(decimals).cast("double"))


def asset_volume(records: DataFrame, reserves: DataFrame) -> DataFrame:
    """Per listed reserve and type: records, whole-token and USD volume."""
    b = _base(records).filter(F.col("pool_id").isNotNull())
    r = reserves.select("pool_id", F.col("symbol").alias("reserve_symbol"), "decimals")
    joined = b.join(r, "pool_id", "inner")
    scale = _scale("decimals")
    return joined.groupBy("pool_id", "type").agg(
        F.first("reserve_symbol").alias("symbol"),
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(F.col("amount") / scale), F.lit(0.0)).alias("token_volume"),
        F.coalesce(F.sum(usd_value(F.col("amount"), F.col("price")) / scale), F.lit(0.0)).alias("usd_volume"),
    )


def unknown_reserve_rows(records: DataFrame, reserves: DataFrame) -> DataFrame:
    """Records naming a reserve missing from the reserve list, per reserve id."""
    b = _base(records).filter(F.col("pool_id").isNotNull())
    r = reserves.select("pool_id")
    return (
        b.join(r, "pool_id", "left_anti")
        .groupBy("pool_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct("user").alias("wallets"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def wallet_asset_positions(records: DataFrame, reserves: DataFrame) -> DataFrame:
    """Net supplied and net borrowed whole tokens per wallet and listed reserve."""
    b = _base(records).filter(F.col("user").isNotNull() & F.col("raw_type").isin(*POSITION_TYPES))
    r = reserves.select("pool_id", F.col("symbol").alias("reserve_symbol"), "decimals")
    tokens = F.col("amount") / _scale("decimals")

    def total(kind: str):
        return F.coalesce(F.sum(F.when(F.col("raw_type") == kind, tokens)), F.lit(0.0))

    return (
        b.join(r, "pool_id", "inner")
        .groupBy("user", "pool_id")
        .agg(
            F.first("reserve_symbol").alias("symbol"),
            (total("Deposit") - total("RedeemUnderlying")).alias("net_supplied"),
            (total("Borrow") - total("Repay")).alias("net_borrowed"),
        )
    )


def top_by(df: DataFrame, k: int, order, columns) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans a per-partition top-k merged in one task, so
    only k rows per partition move; the rank window then sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def liquidation_daily(records: DataFrame, reserves: DataFrame) -> DataFrame:
    """Per UTC day: liquidations, wallets liquidated, liquidators, USD seized and repaid."""
    liq = records.filter((F.col("actionData.type") == "LiquidationCall") & F.col("timestamp").isNotNull())
    r = reserves.select("pool_id", "decimals")
    coll = r.select(F.col("pool_id").alias("collateralReserveId"), F.col("decimals").alias("coll_dec"))
    debt = r.select(F.col("pool_id").alias("principalReserveId"), F.col("decimals").alias("debt_dec"))
    flat = liq.select(
        utc_day(from_epoch_seconds("timestamp")).alias("day"),
        F.col("userWallet").alias("user"),
        F.col("actionData.liquidatorId").alias("liquidator"),
        F.col("actionData.collateralReserveId").alias("collateralReserveId"),
        F.col("actionData.principalReserveId").alias("principalReserveId"),
        usd_value(lenient_number(F.col("actionData.collateralAmount")), lenient_number(F.col("actionData.collateralAssetPriceUSD"))).alias("coll_usd"),
        usd_value(lenient_number(F.col("actionData.principalAmount")), lenient_number(F.col("actionData.borrowAssetPriceUSD"))).alias("debt_usd"),
    )
    joined = flat.join(coll, "collateralReserveId", "left").join(debt, "principalReserveId", "left")
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("liquidations"),
        F.count_distinct("user").alias("liquidated_wallets"),
        F.count_distinct("liquidator").alias("liquidators"),
        F.coalesce(F.sum(F.col("coll_usd") / _scale("coll_dec")), F.lit(0.0)).alias("collateral_usd"),
        F.coalesce(F.sum(F.col("debt_usd") / _scale("debt_dec")), F.lit(0.0)).alias("debt_usd"),
    )


def borrow_repay_latency(records: DataFrame) -> DataFrame:
    """For each borrow, the first repay of the same wallet and reserve at or after it."""
    keyed = F.col("user").isNotNull() & F.col("ts").isNotNull() & F.col("pool_id").isNotNull()
    # The look-up reads borrows and repays in several branches: keep the
    # narrow rows once instead of deduplicating the records per branch.
    b = reuse(
        _base(records)
        .filter(keyed & F.col("raw_type").isin("Borrow", "Repay"))
        .select("id", "user", "pool_id", "ts", "raw_type")
    )
    borrows = b.filter(F.col("raw_type") == "Borrow").select("id", "user", "pool_id", F.col("ts").alias("borrow_ts"))
    repays = b.filter(F.col("raw_type") == "Repay").select("user", "pool_id", F.col("ts").alias("repay_ts"))
    out = next_at_or_after(borrows, repays, ["user", "pool_id"], "borrow_ts", "repay_ts", "repay_ts")
    return out.withColumn("latency_seconds", F.floor(seconds_between("borrow_ts", "repay_ts")).cast("long"))


def monthly_cohorts(records: DataFrame) -> DataFrame:
    """Wallets per first-activity month, counted in each month they are active.

    One group-by per wallet collects its set of active months (at most the
    months in the data's time span, combined map-side, so a very active
    wallet stays small); the cohort is the set's minimum.
    """
    b = _base(records).filter(F.col("user").isNotNull() & F.col("ts").isNotNull())
    months = b.groupBy("user").agg(F.collect_set(utc_month("ts")).alias("months"))
    pairs = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("activity_month"))
    return pairs.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("wallets"))


def asset_daily_prices(records: DataFrame) -> DataFrame:
    """Per asset symbol and UTC day: observations, min, exact median and max USD price."""
    b = _base(records)
    p = F.col("price")
    valid = (
        F.col("symbol").isNotNull()
        & F.col("ts").isNotNull()
        & ~F.isnan(p)
        & (F.abs(p) != float("inf"))
        & (p > 0)
    )
    long = reuse(b.filter(valid).select("symbol", utc_day("ts").alias("day"), p.alias("value")))
    described = stats.describe_long(long, ["symbol", "day"], qs=(0.5,))
    return described.select(
        "symbol", "day", F.col("count").alias("observations"), F.col("min").alias("min_price"),
        F.col("_q")[0].alias("median_price"), F.col("max").alias("max_price"),
    )


def first_stored(raw: DataFrame) -> DataFrame:
    """Each record id once: its latest version, carrying the earliest createdAt of any version.

    One group-by on the id with ``max_by``/``min`` aggregates (combined
    map-side), so repeated copies of an id never gather in one task.
    """
    opened = open_payload(raw)
    latest = [F.max_by(quote(c), "updatedAt").alias(c) for c in opened.columns if c not in ("_id", "createdAt")]
    return close_payload(opened.groupBy("_id").agg(*latest, F.min("createdAt").alias("createdAt")), raw.columns)


def late_arrivals(records: DataFrame) -> DataFrame:
    """Per UTC event day: records, records stored over a day late, worst lag.

    ``records`` has one row per id with its earliest createdAt
    (:func:`first_stored`).
    """
    b = _base(records).filter(F.col("ts").isNotNull())
    lag_us = F.unix_micros("created_at") - F.unix_micros("ts")
    return b.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(lag_us > F.lit(86_400 * 1_000_000), F.lit(1))).alias("late_records"),
        F.max(F.floor(lag_us / F.lit(1_000_000)).cast("long")).alias("max_lag_seconds"),
    )


def ingestion_lag_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per type: records and approximate p50/p90/p99 of storage lag in seconds."""
    b = _base(records).filter(F.col("ts").isNotNull())
    lag = seconds_between("ts", "created_at")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return b.groupBy("type").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "type", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_wallets_daily(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC event day, a HyperLogLog++ estimate of distinct wallets."""
    b = raw.filter(F.col("userWallet").isNotNull() & F.col("timestamp").isNotNull())
    return b.groupBy(utc_day(from_epoch_seconds("timestamp")).alias("day")).agg(
        F.approx_count_distinct("userWallet", rsd).cast("double").alias("wallets_estimate")
    )


INFLOW_TYPES = ("Deposit", "Repay")
OUTFLOW_TYPES = ("Borrow", "RedeemUnderlying")


def reserve_daily_flows(records: DataFrame, reserves: DataFrame) -> DataFrame:
    """Per listed reserve and UTC day: whole tokens flowing in and out.

    Deposits and repayments bring liquidity into a reserve; borrows and
    redemptions take it out.  Records without a time or with an unlisted
    reserve are left out.
    """
    b = _base(records).filter(F.col("ts").isNotNull() & F.col("raw_type").isin(*INFLOW_TYPES, *OUTFLOW_TYPES))
    r = reserves.select("pool_id", F.col("symbol").alias("reserve_symbol"), "decimals")
    tokens = F.col("amount") / _scale("decimals")
    inflow = F.coalesce(F.sum(F.when(F.col("raw_type").isin(*INFLOW_TYPES), tokens)), F.lit(0.0))
    outflow = F.coalesce(F.sum(F.when(F.col("raw_type").isin(*OUTFLOW_TYPES), tokens)), F.lit(0.0))
    return (
        b.join(r, "pool_id", "inner")
        .groupBy("pool_id", utc_day("ts").alias("day"))
        .agg(
            F.first("reserve_symbol").alias("symbol"),
            F.count(F.lit(1)).alias("transactions"),
            inflow.alias("inflow_tokens"),
            outflow.alias("outflow_tokens"),
        )
        .withColumn("net_tokens", F.col("inflow_tokens") - F.col("outflow_tokens"))
    )
