"""Readers for the Parquet tables of a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``base_dir`` (``<base>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table; known tables use their declared types.

    A declared column that the files lack stays away instead of reading as
    nulls, so that checks for required columns see what is really there.
    """
    found = spark.read.parquet(table_path(base_dir, name))
    schema = schemas.TABLES.get(name) if declared else None
    if schema is None:
        return found
    present = StructType([field for field in schema.fields if field.name in found.columns])
    return spark.read.schema(present).parquet(table_path(base_dir, name))


def wallet_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wallet_txns")


def txn_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "txn_feed")


def asset_reserves(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "asset_reserves")


def reserve_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reserve_risk")


def score_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "score_history")
