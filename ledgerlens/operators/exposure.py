"""What wallets and reserves hold and owe: health factors, price falls and utilisation.

Every record moves amounts into or out of a reserve's supplied and owed totals.
The sums combine map-side, so a busy wallet or reserve ships one partial row a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.numbers import finite_or_zero, lenient_number
from ledgerlens.functions.times import from_epoch_seconds, utc_day

# USD values below this, and negative ones, count as nothing.
DUST_USD = 0.01
DROPS = (10, 20, 30, 40, 50)


def _number(field: str) -> Column:
    return finite_or_zero(lenient_number(F.col(f"actionData.{field}")))


def reserve_movements(records: DataFrame, *keep: Column) -> DataFrame:
    """The columns ``keep`` with (pool_id, supplied, owed) changes in base units.

    Deposits and redemptions change what is supplied, borrows and repayments
    what is owed.  A liquidation takes collateral from one reserve and pays debt
    in another, so it gives two rows.  Records that move nothing keep one row without reserve.
    """
    kind, zero = F.col("actionData.type"), F.lit(0.0)
    amount, pool = _number("amount"), F.col("actionData.poolId")

    def move(pool: Column, supplied: Column, owed: Column) -> Column:
        return F.struct(pool.alias("pool_id"), supplied.alias("supplied"), owed.alias("owed"))

    moves = (
        F.when(kind == "Deposit", F.array(move(pool, amount, zero)))
        .when(kind == "RedeemUnderlying", F.array(move(pool, -amount, zero)))
        .when(kind == "Borrow", F.array(move(pool, zero, amount)))
        .when(kind == "Repay", F.array(move(pool, zero, -amount)))
        .when(
            kind == "LiquidationCall",
            F.array(
                move(F.col("actionData.collateralReserveId"), -_number("collateralAmount"), zero),
                move(F.col("actionData.principalReserveId"), zero, -_number("principalAmount")),
            ),
        )
    )
    return records.select(*keep, F.explode_outer(moves).alias("_move")).select("*", "_move.*").drop("_move")


def latest_prices(records: DataFrame) -> DataFrame:
    """Each reserve's latest USD price above 0 (ties in time go to the largest record id)."""
    price = _number("assetPriceUSD")
    seen = records.select(
        F.col("actionData.poolId").alias("pool_id"), price.alias("price"), F.struct("timestamp", "_id").alias("_at")
    ).filter(F.col("pool_id").isNotNull() & F.col("_at.timestamp").isNotNull() & (F.col("price") > 0))
    return seen.groupBy("pool_id").agg(F.max_by("price", "_at").alias("price"))


def _tokens(units: str) -> Column:
    return F.col(units) / F.pow(F.lit(10.0), F.col("decimals").cast("double"))


def wallet_reserve_values(records: DataFrame, reserves: DataFrame, risk: DataFrame) -> DataFrame:
    """Per wallet and listed reserve: USD supplied and owed, and the reserve's liquidation threshold.

    ``records`` holds each record once.  A reserve without a price is worth 0,
    one without risk settings has threshold 0.
    """
    held = (
        reserve_movements(records, F.col("userWallet").alias("user"))
        .filter(F.col("user").isNotNull() & F.col("pool_id").isNotNull())
        .groupBy("user", "pool_id")
        .agg(F.sum("supplied").alias("supplied"), F.sum("owed").alias("owed"))
    )
    listed = (
        reserves.select("pool_id", "decimals")
        .join(latest_prices(records), "pool_id", "left")
        .join(risk.select("pool_id", "liquidation_threshold_bps"), "pool_id", "left")
    )

    def usd(units: str) -> Column:
        value = _tokens(units) * F.coalesce(F.col("price"), F.lit(0.0))
        return F.when(value >= DUST_USD, value).otherwise(0.0)

    return held.join(listed, "pool_id").select(
        "user", "pool_id", usd("supplied").alias("supplied_usd"), usd("owed").alias("owed_usd"),
        (F.coalesce(F.col("liquidation_threshold_bps"), F.lit(0)) / F.lit(10_000.0)).alias("threshold"),
    )


def health_factors(values: DataFrame) -> DataFrame:
    """Per indebted wallet: collateral, debt, and threshold-weighted collateral over debt."""
    totals = values.groupBy("user").agg(
        F.sum("supplied_usd").alias("collateral_usd"),
        F.sum("owed_usd").alias("debt_usd"),
        F.sum(F.col("supplied_usd") * F.col("threshold")).alias("_backing"),
    )
    return totals.filter(F.col("debt_usd") > 0).select(
        "user", "collateral_usd", "debt_usd", (F.col("_backing") / F.col("debt_usd")).alias("health_factor")
    )


def price_fall_losses(values: DataFrame, reserves: DataFrame, drops=DROPS) -> DataFrame:
    """Per reserve and fall of its price in percent: wallets that become liquidatable, and their debt.

    Only wallets with holdings in a reserve change with its price.  A wallet has
    at most one row a reserve, so its window stays as small as the reserve list.
    """
    wallet = Window.partitionBy("user")
    backing = F.col("supplied_usd") * F.col("threshold")
    exposed = values.select(
        "pool_id", "owed_usd", backing.alias("_own"), F.sum(backing).over(wallet).alias("_backing"),
        F.sum("owed_usd").over(wallet).alias("_debt"),
    ).filter((F.col("_debt") > 0) & (F.col("_backing") >= F.col("_debt")))
    fall = F.col("drop_pct") / F.lit(100.0)
    fallen = exposed.withColumn("drop_pct", F.explode(F.array(*[F.lit(d) for d in drops]))).select(
        "pool_id", "drop_pct", (F.col("_backing") - F.col("_own") * fall).alias("_backing"),
        (F.col("_debt") - F.col("owed_usd") * fall).alias("_debt"),
    )
    lost = fallen.filter(F.col("_backing") < F.col("_debt")).groupBy("pool_id", "drop_pct").agg(
        F.count(F.lit(1)).alias("wallets"), F.sum("_debt").alias("debt_usd")
    )
    grid = reserves.select("pool_id", "symbol", F.explode(F.array(*[F.lit(d) for d in drops])).alias("drop_pct"))
    return grid.join(lost, ["pool_id", "drop_pct"], "left").select(
        "pool_id", "drop_pct", "symbol", F.coalesce("wallets", F.lit(0)).alias("wallets"),
        F.coalesce("debt_usd", F.lit(0.0)).alias("debt_usd"),
    )


def daily_reserve_movements(records: DataFrame) -> DataFrame:
    """Per event day and reserve: changes of supplied and owed base units (days without changes too)."""
    dated = records.filter(F.col("timestamp").isNotNull())
    return reserve_movements(dated, utc_day(from_epoch_seconds("timestamp")).alias("day")).groupBy("day", "pool_id").agg(
        F.sum("supplied").alias("supplied"), F.sum("owed").alias("owed")
    )


def reserve_utilization(daily: DataFrame, reserves: DataFrame) -> DataFrame:
    """Per listed reserve and day: running supplied and owed whole tokens, and the share lent out.

    ``daily`` comes from :func:`daily_reserve_movements`, one row a day and reserve, and is read twice.
    """
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    grid = reserves.select("pool_id", "symbol", "decimals", F.explode(days).alias("day"))
    upto = Window.partitionBy("pool_id").orderBy("day")
    totals = grid.join(daily, ["pool_id", "day"], "left").select(
        "pool_id", "day", "symbol",
        F.coalesce(F.sum(_tokens("supplied")).over(upto), F.lit(0.0)).alias("supplied"),
        F.coalesce(F.sum(_tokens("owed")).over(upto), F.lit(0.0)).alias("owed"),
    )
    return totals.withColumn("utilization", F.when(F.col("supplied") > 0, F.col("owed") / F.col("supplied")))
