"""Declared schemas of the input tables and of a feed message.

Reading with a declared schema skips inference, fixes the column types the
jobs rely on, and lets Parquet prune unused (also nested) columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()

# Payload of a lending transaction; every field is nullable text.
ACTION_DATA = T.StructType(
    [
        T.StructField(name, S)
        for name in (
            "type",
            "amount",
            "assetSymbol",
            "assetPriceUSD",
            "poolId",
            "userId",
            "collateralAmount",
            "collateralAssetPriceUSD",
            "collateralReserveId",
            "principalAmount",
            "borrowAssetPriceUSD",
            "principalReserveId",
            "liquidatorId",
        )
    ]
)

WALLET_TXNS = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("userWallet", S),
        T.StructField("network", S),
        T.StructField("protocol", S),
        T.StructField("txHash", S),
        T.StructField("logId", S),
        T.StructField("timestamp", L),
        T.StructField("blockNumber", L),
        T.StructField("action", S),
        T.StructField("actionData", ACTION_DATA),
        T.StructField("__v", I),
        T.StructField("createdAt", TS),
        T.StructField("updatedAt", TS),
    ]
)

TXN_FEED = T.StructType(
    [
        T.StructField("feed_offset", L),
        T.StructField("feed_partition", I),
        T.StructField("received_at", TS),
        T.StructField("body", S),
    ]
)

ASSET_RESERVES = T.StructType(
    [
        T.StructField("pool_id", S),
        T.StructField("symbol", S),
        T.StructField("decimals", I),
        T.StructField("asset_name", S),
        T.StructField("listed_at", TS),
        T.StructField("is_frozen", T.BooleanType()),
    ]
)

RESERVE_RISK = T.StructType(
    [
        T.StructField("pool_id", S),
        T.StructField("collateral_factor_bps", I),
        T.StructField("liquidation_threshold_bps", I),
    ]
)

SCORE_HISTORY = T.StructType(
    [
        T.StructField("wallet", S),
        T.StructField("credit_score", I),
        T.StructField("scored_at", TS),
        T.StructField("model_version", S),
    ]
)

TABLES = {
    "wallet_txns": WALLET_TXNS,
    "txn_feed": TXN_FEED,
    "asset_reserves": ASSET_RESERVES,
    "reserve_risk": RESERVE_RISK,
    "score_history": SCORE_HISTORY,
}

# A feed message as parsed on the JVM.  Every scalar is read as text so that
# numbers, digit strings and ISO text can be told apart afterwards; the
# extended-JSON wrappers (_id, createdAt, updatedAt) arrive as their JSON text.
FEED_MESSAGE = T.StructType(
    [
        T.StructField("_id", S),
        T.StructField("userWallet", S),
        T.StructField("network", S),
        T.StructField("protocol", S),
        T.StructField("txHash", S),
        T.StructField("logId", S),
        T.StructField("timestamp", S),
        T.StructField("blockNumber", S),
        T.StructField("action", S),
        T.StructField("actionData", ACTION_DATA),
        T.StructField("__v", S),
        T.StructField("createdAt", S),
        T.StructField("updatedAt", S),
    ]
)
