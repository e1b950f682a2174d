"""Normalisation of raw transaction records into one flat row per transaction.

The steps are narrow projections: they pipeline with the scan, need no
shuffle, and keep Parquet column pruning intact (only the payload fields a
later step names are read).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.config import MISSING_TYPE, TRANSACTION_TYPES
from ledgerlens.functions.extjson import unwrap
from ledgerlens.functions.names import quote
from ledgerlens.functions.numbers import lenient_number, usd_value
from ledgerlens.functions.times import from_epoch_seconds, ntz_to_instant, parse_event_time
from ledgerlens.sources.payloads import read_payload

# Canonical renames: raw name -> name used by the scoring job.
CANONICAL_NAMES = {"userWallet": "user", "action": "original_action", "_id": "id"}

# Columns the scoring job needs after normalisation.
REQUIRED_COLUMNS = ("user", "type", "timestamp", "amount", "assetPriceUSD")

NORMALIZED_COLUMNS = ("id", "user", "type", "original_action", "timestamp", "amount", "assetPriceUSD", "amountUSD")


def _leaf_paths(struct: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    paths: list[tuple[str, ...]] = []
    for field in struct.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType) and field.dataType.fields:
            paths.extend(_leaf_paths(field.dataType, path))
        else:
            paths.append(path)
    return paths


def _path_column(path: tuple[str, ...]) -> Column:
    column = F.col(quote(path[0]))
    for part in path[1:]:
        column = column.getField(part)
    return column


def flatten_payload(df: DataFrame, payload: str = "actionData") -> DataFrame:
    """Lift the fields of column ``payload``, a struct or JSON text, to top-level columns.

    Top-level columns keep their order, then the payload leaves follow in
    payload order; nested structs become dotted names such as ``a.b`` and
    arrays stay whole.  A payload field whose name is already taken by a
    top-level column, in any letter case, is skipped, so the top-level value
    wins.  The keys of JSON text are found by reading all of it once.  A missing
    payload column leaves the table as it is.
    """
    if payload not in df.columns:
        return df
    if isinstance(df.schema[payload].dataType, T.StringType):
        df = read_payload(df, payload)
    field = df.schema[payload]
    if not isinstance(field.dataType, T.StructType):
        raise TypeError(f"column {payload!r} is {field.dataType.simpleString()}, not a struct")
    top = [c for c in df.columns if c != payload]
    taken = {c.lower() for c in top}
    selected = [F.col(quote(c)) for c in top]
    for path in _leaf_paths(field.dataType):
        name = ".".join(path)
        if name.lower() in taken:
            continue
        taken.add(name.lower())
        selected.append(_path_column((payload,) + path).alias(name))
    return df.select(*selected)


def unwrap_extended_json(df: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Replace wrapped ids and dates ({"$oid": x}, {"$date": x}) by plain text."""
    columns = columns or {"_id": "$oid", "createdAt": "$date", "updatedAt": "$date"}
    out = df
    for name, key in columns.items():
        if name not in out.columns:
            continue
        dtype = out.schema[name].dataType
        if isinstance(dtype, T.StructType):
            value = F.col(quote(name)).getField(key) if key in dtype.fieldNames() else F.to_json(quote(name))
        elif isinstance(dtype, T.StringType):
            value = unwrap(F.col(quote(name)), key)
        else:
            continue  # already a plain typed value, e.g. a stored timestamp
        out = out.withColumn(name, value)
    return out


def rename_canonical(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename raw columns to canonical names; absent columns are skipped.

    A renamed column replaces any column that already had the target name.
    """
    mapping = {k: v for k, v in (mapping or CANONICAL_NAMES).items() if k in df.columns}
    for target in mapping.values():
        if target in df.columns and target not in mapping:
            df = df.drop(target)
    return df.withColumnsRenamed(mapping)


def resolve_type(df: DataFrame) -> DataFrame:
    """Set the ``type`` column, choosing its source once for the whole table.

    The payload/top-level ``type`` column is used when it exists, even where
    its value is NULL; only a table without any ``type`` column falls back
    to ``original_action``.  Missing values become the text ``'nan'``.
    """
    if "type" in df.columns:
        source = F.col("type")
    elif "original_action" in df.columns:
        source = F.col("original_action")
    else:
        raise ValueError("no transaction type column: neither 'type' nor 'action'/'original_action' is present")
    return df.withColumn("type", F.coalesce(source.cast("string"), F.lit(MISSING_TYPE)))


def missing_columns(df: DataFrame, names=REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from the schema (values are not inspected)."""
    present = set(df.columns)
    return [n for n in names if n not in present]


def require_columns(df: DataFrame, names=REQUIRED_COLUMNS) -> DataFrame:
    """Fail before any job runs if a required column is missing, naming all of them."""
    missing = missing_columns(df, names)
    if missing:
        raise ValueError(f"missing required columns: {missing}; available: {df.columns}")
    return df


def event_time(df: DataFrame, column: str = "timestamp", unit: str = "s") -> Column:
    """Event time of each row as a timestamp, from the column's stored type.

    Integral epoch values use ``unit`` (s, ms or us); text is epoch-second
    digits or ISO-8601 with a zone; TIMESTAMP_NTZ is read as UTC wall clock.
    """
    dtype = df.schema[column].dataType
    c = F.col(quote(column))
    if isinstance(dtype, T.TimestampType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return ntz_to_instant(c)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        if unit == "s":
            return from_epoch_seconds(c)
        if unit == "ms":
            return F.timestamp_millis(c.cast("long"))
        if unit == "us":
            return F.timestamp_micros(c.cast("long"))
        raise ValueError(f"unknown epoch unit {unit!r}")
    if isinstance(dtype, T.StringType):
        return parse_event_time(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        scale = {"s": 1_000_000, "ms": 1_000, "us": 1}[unit]
        return F.timestamp_micros((c * scale).cast("long"))
    raise TypeError(f"cannot read {column!r} of type {dtype.simpleString()} as a time")


def value_transactions(df: DataFrame) -> DataFrame:
    """Read amount and price leniently and add ``amountUSD`` = amount x price."""
    return df.withColumns(
        {
            "amount": lenient_number("amount"),
            "assetPriceUSD": lenient_number("assetPriceUSD"),
        }
    ).withColumn("amountUSD", usd_value("amount", "assetPriceUSD"))


def normalize_transactions(df: DataFrame, unit: str = "s", keep_other: bool = False) -> DataFrame:
    """Flat normalised transactions: canonical names, type, numbers, USD, time.

    Steps: flatten the payload, unwrap extended-JSON ids and dates, rename
    to canonical names, resolve the type, check the required columns (an
    error names every missing one before any data is read), then value the
    transaction and convert its time.  Amounts are token base units, so
    ``amountUSD`` is not decimal-scaled.
    """
    flat = flatten_payload(df)
    flat = unwrap_extended_json(flat)
    flat = rename_canonical(flat)
    # The action can stand in for a missing type.
    require_columns(flat, [n for n in REQUIRED_COLUMNS if n != "type" or "original_action" not in flat.columns])
    flat = resolve_type(flat)
    if "original_action" not in flat.columns:
        flat = flat.withColumn("original_action", F.lit(None).cast("string"))
    out = value_transactions(flat).withColumn("timestamp", event_time(flat, "timestamp", unit))
    if "id" not in out.columns:
        # A surrogate id: it is only counted, so gaps are harmless.
        out = out.withColumn("id", F.monotonically_increasing_id().cast("string"))
    out = out.withColumn("id", F.col("id").cast("string"))
    if keep_other:
        rest = [quote(c) for c in out.columns if c not in NORMALIZED_COLUMNS]
        return out.select(*NORMALIZED_COLUMNS, *rest)
    return out.select(*NORMALIZED_COLUMNS)


def typed_by_action(txns: DataFrame) -> DataFrame:
    """Transactions whose type is an action name, in any letter case, with the protocol type of that name."""
    kinds = [F.when(F.lower("type") == name.lower(), F.lit(name)) for name in TRANSACTION_TYPES]
    return txns.withColumn("type", F.coalesce(*kinds, F.col("type")))


def scoring_input(df: DataFrame, unit: str = "s") -> DataFrame:
    """The four columns wallet features are built from: user, type, timestamp, amountUSD.

    A table without any type is typed by its actions, which name the same kinds in any letter case.
    """
    out = normalize_transactions(df, unit=unit).select("user", "type", "timestamp", "amountUSD")
    if "type" in flatten_payload(df).columns:
        return out
    return typed_by_action(out)
