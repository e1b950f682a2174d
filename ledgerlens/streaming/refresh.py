"""Per-wallet totals over records, as one full computation.

:class:`ledgerlens.streaming.wallets.WalletTables` keeps the same totals current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.times import whole_days_between

TOTALS_COLUMNS = ("user", "transaction_count", "first_transaction_date", "last_transaction_date", "total_volume_usd", "wallet_age_days")


def record_totals(records: DataFrame) -> DataFrame:
    """Per-wallet totals over records (id, user, timestamp, amountUSD)."""
    agg = records.filter(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.min("timestamp").alias("first_transaction_date"),
        F.max("timestamp").alias("last_transaction_date"),
        F.coalesce(F.sum("amountUSD"), F.lit(0.0)).alias("total_volume_usd"),
    )
    age = F.coalesce(whole_days_between("first_transaction_date", "last_transaction_date"), F.lit(0).cast("long"))
    return agg.withColumn("wallet_age_days", age).select(*TOTALS_COLUMNS)
