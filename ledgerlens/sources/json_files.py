"""Reading raw JSON transaction documents (arrays or JSON Lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_transactions_json(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load JSON transaction documents; malformed input is an error.

    ``multiline=True`` reads whole documents (one JSON array or object per
    file, one task per file); ``False`` reads splittable JSON Lines, the
    layout to prefer for large inputs.  A supplied ``schema`` skips the
    inference pass and is taken as the caller's statement of what exists.
    """
    reader = spark.read.option("multiLine", multiline).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
