"""Reference SQL (DuckDB dialect) stating what the queries return.

Each statement reads the raw tables as views named ``wallet_txns``,
``txn_feed``, ``asset_reserves`` and ``score_history`` and computes a
query's result directly from its definition, independently of the Spark
code.  Tests run both and compare.  Timestamps are returned as UTC
wall-clock TIMESTAMP values.
"""

from __future__ import annotations

TYPES = ("Borrow", "Deposit", "LiquidationCall", "RedeemUnderlying", "Repay")


def num(text: str) -> str:
    """Lenient number: decimal/exponent text or +-inf(inity); otherwise 0."""
    return (
        "coalesce(CASE "
        f"WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({text} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({text}), '[+-]?inf(inity)?') "
        f"THEN CASE WHEN {text} LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END "
        "END, 0.0)"
    )


def usd(amount: str, price: str) -> str:
    return f"CASE WHEN isnan(({amount}) * ({price})) THEN NULL ELSE ({amount}) * ({price}) END"


def finite(x: str) -> str:
    return f"(CASE WHEN ({x}) IS NULL OR isnan(({x})::DOUBLE) OR isinf(({x})::DOUBLE) THEN 0.0 ELSE ({x})::DOUBLE END)"


def log1p(x: str) -> str:
    return f"(CASE WHEN ({x}) > -1 THEN ln(1 + ({x})) ELSE 0.0 END)"


def epoch_ts(col: str) -> str:
    return f"make_timestamp(({col}) * 1000000)"


def mm(x: str, lo: str, hi: str) -> str:
    return f"(CASE WHEN {hi} > {lo} THEN ({x} - {lo}) / ({hi} - {lo}) ELSE 0.0 END)"


# Normalised landed transactions with the values the features need.
TX = f"""
tx AS (
  SELECT _id AS id, userWallet AS u, coalesce(actionData['type'], 'nan') AS type, action AS original_action,
         {epoch_ts('"timestamp"')} AS ts,
         {num("actionData['amount']")} AS amount, {num("actionData['assetPriceUSD']")} AS price
  FROM wallet_txns),
txv AS (SELECT *, {usd('amount', 'price')} AS usd FROM tx)"""

PRESENCE = """
pres AS (
  SELECT coalesce(bool_or(type = 'Borrow'), false) AS has_borrow,
         coalesce(bool_or(type = 'Deposit'), false) AS has_deposit,
         coalesce(bool_or(type = 'LiquidationCall'), false) AS has_liq,
         coalesce(bool_or(type = 'RedeemUnderlying'), false) AS has_redeem,
         coalesce(bool_or(type = 'Repay'), false) AS has_repay
  FROM txv)"""

_counts = ",\n    ".join(f"count(*) FILTER (WHERE type = '{t}')::BIGINT AS \"{t}\"" for t in TYPES)
_sums = ",\n    ".join(f"coalesce(sum(usd) FILTER (WHERE type = '{t}'), 0.0) AS \"{t}_total_usd\"" for t in TYPES)
_type_cols = ", ".join(f'"{t}"' for t in TYPES)
_usd_cols = ", ".join(f'"{t}_total_usd"' for t in TYPES)

FEATURES = f"""
agg AS (
  SELECT u AS "user", count(*)::BIGINT AS transaction_count,
    min(ts) AS first_transaction_date, max(ts) AS last_transaction_date,
    coalesce(sum(usd), 0.0) AS total_volume_usd,
    {_counts},
    {_sums}
  FROM txv WHERE u IS NOT NULL GROUP BY u),
wf AS (
  SELECT "user", transaction_count, first_transaction_date, last_transaction_date, total_volume_usd,
    coalesce(((epoch_us(last_transaction_date) - epoch_us(first_transaction_date)) // 86400000000)::BIGINT, 0)
      AS wallet_age_days,
    {_type_cols},
    {_usd_cols},
    CASE WHEN has_repay AND has_borrow THEN "Repay_total_usd" / ("Borrow_total_usd" + 1) ELSE 0.0 END
      AS repay_to_borrow_ratio,
    CASE WHEN has_redeem AND has_deposit THEN "RedeemUnderlying_total_usd" / ("Deposit_total_usd" + 1) ELSE 0.0 END
      AS redeem_to_deposit_ratio
  FROM agg, pres)"""

INPUTS = ("wallet_age_days", "transaction_count", "log_total_volume_usd", "repay_to_borrow_ratio", "LiquidationCall", "log_deposit_total_usd")
WEIGHTS = (0.15, 0.10, 0.15, 0.25, -0.35, 0.20)

SCORING = f"""
clean AS (
  SELECT "user",
    {finite('wallet_age_days')} AS "wallet_age_days",
    {finite('transaction_count')} AS "transaction_count",
    {log1p(finite('total_volume_usd'))} AS "log_total_volume_usd",
    {finite('repay_to_borrow_ratio')} AS "repay_to_borrow_ratio",
    CASE WHEN has_liq THEN {finite('"LiquidationCall"')} ELSE 0.0 END AS "LiquidationCall",
    CASE WHEN has_deposit THEN {log1p(finite('"Deposit_total_usd"'))} ELSE 0.0 END AS "log_deposit_total_usd"
  FROM wf, pres),
st AS (SELECT {", ".join(f'min("{c}") AS "lo_{c}", max("{c}") AS "hi_{c}"' for c in INPUTS)} FROM clean),
scaled AS (
  SELECT "user", {", ".join(mm(f'"{c}"', f'"lo_{c}"', f'"hi_{c}"') + f' AS "{c}"' for c in INPUTS)}
  FROM clean, st),
raw AS (
  SELECT "user", {" + ".join(f'"{c}" * ({w})::DOUBLE' for c, w in zip(INPUTS, WEIGHTS))} AS raw_score
  FROM scaled),
rst AS (SELECT min(raw_score) AS lo, max(raw_score) AS hi FROM raw),
scores AS (
  SELECT "user", CASE WHEN hi > lo THEN floor(((raw_score - lo) / (hi - lo)) * 1000.0)::INTEGER ELSE 0 END
    AS credit_score
  FROM raw, rst)"""

SCORED = f"WITH {TX},{PRESENCE},{FEATURES},{SCORING}"
FEATURED = f"WITH {TX},{PRESENCE},{FEATURES}"

CREDIT_SCORES = f'{SCORED}\nSELECT "user", credit_score FROM scores'
WALLET_TOTALS = f"""{FEATURED}
SELECT "user", transaction_count, first_transaction_date, last_transaction_date, total_volume_usd, wallet_age_days FROM wf"""
TYPE_COUNTS = f'{FEATURED}\nSELECT "user", {_type_cols} FROM wf'
TYPE_VOLUMES = f'{FEATURED}\nSELECT "user", {_usd_cols} FROM wf'
WALLET_FEATURES = f"{FEATURED}\nSELECT * FROM wf"
WALLET_RATIOS = f'{FEATURED}\nSELECT "user", repay_to_borrow_ratio, redeem_to_deposit_ratio FROM wf'
CLEAN_LOG_FEATURES = f"{SCORED}\nSELECT * FROM clean"
SCALED_FEATURES = f"{SCORED}\nSELECT * FROM scaled"
RAW_SCORES = f"{SCORED}\nSELECT * FROM raw"
RAW_SCORE_SUMMARY = f"{SCORED}\nSELECT min(raw_score) AS min_raw, max(raw_score) AS max_raw, avg(raw_score) AS mean_raw FROM raw"
BAND_MEMBERS = f"{SCORED}\nSELECT * FROM scores WHERE credit_score >= 200 AND credit_score < 800"
SCORED_FEATURES = f'{SCORED}\nSELECT wf.*, scores.credit_score FROM wf JOIN scores USING ("user")'
SCORE_OVERVIEW = f"""{SCORED}
SELECT count(*)::BIGINT AS wallets, avg(credit_score) AS mean_score, median(credit_score)::DOUBLE AS median_score,
       stddev_samp(credit_score) AS std_score, min(credit_score) AS min_score, max(credit_score) AS max_score
FROM scores"""
SCORE_HISTOGRAM = f"""{SCORED},
bins AS (SELECT range::INTEGER AS bin FROM range(20)),
counted AS (
  SELECT least(floor(credit_score / 50), 19)::INTEGER AS bin, count(*) AS n
  FROM scores WHERE credit_score BETWEEN 0 AND 1000 GROUP BY 1)
SELECT bins.bin, bins.bin * 50 AS lo, bins.bin * 50 + 50 AS hi, coalesce(n, 0)::BIGINT AS wallets
FROM bins LEFT JOIN counted USING (bin) ORDER BY bins.bin"""
RISK_BANDS_3 = f"""{SCORED},
bands(pos, band, lo, hi) AS (VALUES (0, 'High Risk', 0, 200), (1, 'Medium Risk', 200, 800), (2, 'Low Risk', 800, 1001)),
total AS (SELECT count(*) AS n FROM scores)
SELECT band, count(s.credit_score)::BIGINT AS wallets,
       CASE WHEN total.n > 0 THEN 100.0 * count(s.credit_score) / total.n ELSE 0.0 END AS pct
FROM bands CROSS JOIN total LEFT JOIN scores s ON s.credit_score >= bands.lo AND s.credit_score < bands.hi
GROUP BY band, pos, total.n ORDER BY pos"""
RISK_BANDS_4 = f"""{SCORED},
bands(pos, band, lo, hi) AS (VALUES (0, 'High Risk', 0, 200), (1, 'Medium-High Risk', 200, 500),
                                    (2, 'Medium Risk', 500, 800), (3, 'Low Risk', 800, 1000)),
total AS (SELECT count(*) AS n FROM scores)
SELECT band, lo, hi, count(s.credit_score)::BIGINT AS wallets,
       CASE WHEN total.n > 0 THEN 100.0 * count(s.credit_score) / total.n ELSE 0.0 END AS pct
FROM bands CROSS JOIN total LEFT JOIN scores s ON s.credit_score >= bands.lo AND s.credit_score < bands.hi
GROUP BY band, lo, hi, pos, total.n ORDER BY pos"""
SCORE_PERCENTILE_RANK = f"""{SCORED}
SELECT "user", credit_score,
       CASE WHEN count(*) OVER () > 1 THEN (rank() OVER (ORDER BY credit_score) - 1) / (count(*) OVER () - 1)
            ELSE 0.0 END::DOUBLE AS pct_rank
FROM scores"""
TOP_WALLETS_BY_VOLUME = f"""{FEATURED}
SELECT row_number() OVER (ORDER BY total_volume_usd DESC, "user")::INTEGER AS rank, "user", total_volume_usd, transaction_count
FROM wf ORDER BY total_volume_usd DESC, "user" LIMIT 100"""
SCORECARD_WEIGHTS = f"""{TX},{PRESENCE},
terms(position, feature, weight, active) AS (
  SELECT 1, 'wallet_age_days', 0.15, true UNION ALL SELECT 2, 'transaction_count', 0.10, true
  UNION ALL SELECT 3, 'total_volume_usd', 0.15, true UNION ALL SELECT 4, 'repay_to_borrow_ratio', 0.25, true
  UNION ALL SELECT 5, 'LiquidationCall', -0.35, (SELECT has_liq FROM pres)
  UNION ALL SELECT 6, 'Deposit_total_usd', 0.20, (SELECT has_deposit FROM pres))
SELECT row_number() OVER (ORDER BY position)::INTEGER AS position, feature, weight::DOUBLE AS weight
FROM terms WHERE active"""
SCORECARD_WEIGHTS = "WITH " + SCORECARD_WEIGHTS.strip()


def _describe(source: str, columns, keys=()) -> str:
    key_sel = "".join(f"{k}, " for k in keys)
    parts = [
        f"SELECT {key_sel}'{c}' AS feature, \"{c}\"::DOUBLE AS value FROM {source}" for c in columns
    ]
    unioned = "\n    UNION ALL ".join(parts)
    group = ", ".join([*keys, "feature"])
    return f"""stacked AS (
    {unioned})
SELECT {group}, count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM stacked GROUP BY {group}"""


FEATURE_DESCRIBE = f"""{FEATURED},
described AS (
  SELECT * FROM wf),
{_describe('described', ('wallet_age_days', 'transaction_count', 'total_volume_usd', 'repay_to_borrow_ratio'))}
UNION ALL
SELECT 'LiquidationCall', count(*)::BIGINT, avg("LiquidationCall"::DOUBLE), stddev_samp("LiquidationCall"::DOUBLE),
       min("LiquidationCall")::DOUBLE, quantile_cont("LiquidationCall"::DOUBLE, 0.25), quantile_cont("LiquidationCall"::DOUBLE, 0.5),
       quantile_cont("LiquidationCall"::DOUBLE, 0.75), max("LiquidationCall")::DOUBLE
FROM wf WHERE (SELECT has_liq FROM pres)
UNION ALL
SELECT 'Deposit_total_usd', count(*)::BIGINT, avg("Deposit_total_usd"), stddev_samp("Deposit_total_usd"),
       min("Deposit_total_usd"), quantile_cont("Deposit_total_usd", 0.25), quantile_cont("Deposit_total_usd", 0.5),
       quantile_cont("Deposit_total_usd", 0.75), max("Deposit_total_usd")
FROM wf WHERE (SELECT has_deposit FROM pres)"""

_PROFILE_COLUMNS = (
    "transaction_count", "total_volume_usd", "wallet_age_days", *TYPES, *(f"{t}_total_usd" for t in TYPES),
    "repay_to_borrow_ratio", "redeem_to_deposit_ratio", "credit_score",
)
BAND_PROFILE = f"""{SCORED},
banded AS (
  SELECT CASE WHEN credit_score < 200 THEN 'High Risk' WHEN credit_score >= 800 THEN 'Low Risk' END AS band, *
  FROM wf JOIN scores USING ("user")),
inband AS (SELECT * FROM banded WHERE band IS NOT NULL),
{_describe('inband', _PROFILE_COLUMNS, keys=('band',))}"""

# ---------------------------------------------------------------- normalisation and exploration

_PAYLOAD = (
    "type", "amount", "assetSymbol", "assetPriceUSD", "poolId", "userId", "collateralAmount",
    "collateralAssetPriceUSD", "collateralReserveId", "principalAmount", "borrowAssetPriceUSD",
    "principalReserveId", "liquidatorId",
)
_TOP = ("_id", "userWallet", "network", "protocol", "txHash", "logId", "timestamp", "blockNumber", "action", "__v")
_utc = "(({0}) AT TIME ZONE 'UTC')"

FLATTEN_PAYLOAD = (
    "SELECT "
    + ", ".join(f'"{c}"' for c in _TOP)
    + f", {_utc.format('createdAt')} AS createdAt, {_utc.format('updatedAt')} AS updatedAt, "
    + ", ".join(f"actionData['{f}'] AS \"{f}\"" for f in _PAYLOAD)
    + " FROM wallet_txns"
)
RESOLVE_TYPE = "SELECT _id, action AS original_action, coalesce(actionData['type'], 'nan') AS type FROM wallet_txns"
USD_VALUATION = f"""SELECT _id, {num("actionData['amount']")} AS amount, {num("actionData['assetPriceUSD']")} AS assetPriceUSD,
  {usd(num("actionData['amount']"), num("actionData['assetPriceUSD']"))} AS amountUSD
FROM wallet_txns"""
NORMALIZED_TRANSACTIONS = f"""WITH {TX.strip()}
SELECT id, u AS "user", type, original_action, ts AS "timestamp", amount, price AS assetPriceUSD, usd AS amountUSD FROM txv"""
REQUIRED_COLUMNS_CHECK = """SELECT * FROM (VALUES ('user', true), ('type', true), ('timestamp', true), ('amount', true),
  ('assetPriceUSD', true)) t(column_name, present)"""
DISTINCT_TYPES = "SELECT DISTINCT coalesce(actionData['type'], 'nan') AS type FROM wallet_txns"
WALLET_COUNT = "SELECT count(DISTINCT userWallet)::BIGINT AS wallets FROM wallet_txns"
ACTION_COUNTS = """SELECT row_number() OVER (ORDER BY count(*) DESC, action)::INTEGER AS position, action,
  count(*)::BIGINT AS transactions
FROM wallet_txns WHERE action IS NOT NULL GROUP BY action"""
PREVIEW = f"""SELECT _id, userWallet, action, "timestamp", {_utc.format('updatedAt')} AS updatedAt
FROM wallet_txns ORDER BY _id NULLS FIRST, updatedAt NULLS FIRST LIMIT 5"""

_spark_types = {
    "_id": "string", "userWallet": "string", "network": "string", "protocol": "string", "txHash": "string",
    "logId": "string", "timestamp": "bigint", "blockNumber": "bigint", "action": "string", "__v": "int",
    "createdAt": "timestamp", "updatedAt": "timestamp",
}
_flat_order = (*_TOP, "createdAt", "updatedAt", *_PAYLOAD)
TABLE_PROFILE = "WITH flat AS (" + FLATTEN_PAYLOAD + ")\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_spark_types.get(c, 'string')}' AS data_type, count(\"{c}\")::BIGINT AS non_null, "
    "count(*)::BIGINT AS rows FROM flat"
    for c in _flat_order
)
_raw_order = (*_TOP[:9], "actionData", "__v", "createdAt", "updatedAt")
_action_type = "struct<" + ",".join(f"{f}:string" for f in _PAYLOAD) + ">"
TRANSACTION_EXPLORATION = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_spark_types.get(c, _action_type)}' AS data_type, count(\"{c}\")::BIGINT AS non_null, "
    "count(*)::BIGINT AS rows FROM wallet_txns"
    for c in _raw_order
)

# ---------------------------------------------------------------- deduplicated activity

DEDUP = """
dd AS (SELECT * FROM wallet_txns QUALIFY row_number() OVER (PARTITION BY _id ORDER BY updatedAt DESC) = 1),
d AS (
  SELECT _id AS id, userWallet AS u, coalesce(actionData['type'], 'nan') AS type, actionData['type'] AS raw_type,
         make_timestamp("timestamp" * 1000000) AS ts, actionData['poolId'] AS pool_id,
         {amount} AS amount, {price} AS price, actionData['assetSymbol'] AS symbol,
         (createdAt AT TIME ZONE 'UTC') AS created_at, action, __v, (updatedAt AT TIME ZONE 'UTC') AS updated_at,
         actionData AS ad
  FROM dd)""".format(amount=num("actionData['amount']"), price=num("actionData['assetPriceUSD']"))

TRANSACTIONS_DEDUP = f"""WITH {DEDUP.strip()}
SELECT id, u AS "user", type, action AS original_action, ts AS "timestamp", {usd('amount', 'price')} AS amountUSD,
       __v AS version, updated_at FROM d"""
DAILY_ACTIVITY = f"""WITH {DEDUP.strip()}
SELECT ts::DATE AS day, type, count(*)::BIGINT AS transactions, count(DISTINCT u)::BIGINT AS wallets,
       coalesce(sum({usd('amount', 'price')}), 0.0) AS usd_volume
FROM d WHERE ts IS NOT NULL GROUP BY 1, 2"""
ASSET_VOLUME = f"""WITH {DEDUP.strip()}
SELECT r.pool_id, d.type, any_value(r.symbol) AS symbol, count(*)::BIGINT AS transactions,
       coalesce(sum(d.amount / pow(10, r.decimals)), 0.0) AS token_volume,
       coalesce(sum({usd('d.amount', 'd.price')} / pow(10, r.decimals)), 0.0) AS usd_volume
FROM d JOIN asset_reserves r ON d.pool_id = r.pool_id GROUP BY r.pool_id, d.type"""
UNKNOWN_RESERVE_ROWS = f"""WITH {DEDUP.strip()}
SELECT pool_id, count(*)::BIGINT AS transactions, count(DISTINCT u)::BIGINT AS wallets, min(ts) AS first_ts, max(ts) AS last_ts
FROM d WHERE pool_id IS NOT NULL AND pool_id NOT IN (SELECT pool_id FROM asset_reserves) GROUP BY pool_id"""
WALLET_ASSET_POSITIONS = f"""WITH {DEDUP.strip()},
t AS (SELECT d.u, r.pool_id, r.symbol, d.raw_type, d.amount / pow(10, r.decimals) AS tok
      FROM d JOIN asset_reserves r ON d.pool_id = r.pool_id
      WHERE d.u IS NOT NULL AND d.raw_type IN ('Deposit', 'RedeemUnderlying', 'Borrow', 'Repay'))
SELECT u AS "user", pool_id, any_value(symbol) AS symbol,
  coalesce(sum(tok) FILTER (WHERE raw_type = 'Deposit'), 0.0) - coalesce(sum(tok) FILTER (WHERE raw_type = 'RedeemUnderlying'), 0.0) AS net_supplied,
  coalesce(sum(tok) FILTER (WHERE raw_type = 'Borrow'), 0.0) - coalesce(sum(tok) FILTER (WHERE raw_type = 'Repay'), 0.0) AS net_borrowed
FROM t GROUP BY u, pool_id"""
LIQUIDATION_DAILY = f"""WITH {DEDUP.strip()},
l AS (
  SELECT ts::DATE AS day, u, ad['liquidatorId'] AS liquidator,
    {usd(num("ad['collateralAmount']"), num("ad['collateralAssetPriceUSD']"))} / pow(10, rc.decimals) AS coll,
    {usd(num("ad['principalAmount']"), num("ad['borrowAssetPriceUSD']"))} / pow(10, rd.decimals) AS debt
  FROM d LEFT JOIN asset_reserves rc ON ad['collateralReserveId'] = rc.pool_id
         LEFT JOIN asset_reserves rd ON ad['principalReserveId'] = rd.pool_id
  WHERE raw_type = 'LiquidationCall' AND ts IS NOT NULL)
SELECT day, count(*)::BIGINT AS liquidations, count(DISTINCT u)::BIGINT AS liquidated_wallets,
       count(DISTINCT liquidator)::BIGINT AS liquidators, coalesce(sum(coll), 0.0) AS collateral_usd,
       coalesce(sum(debt), 0.0) AS debt_usd
FROM l GROUP BY day"""
BORROW_REPAY_LATENCY = f"""WITH {DEDUP.strip()},
b AS (SELECT id, u, pool_id, ts FROM d WHERE raw_type = 'Borrow' AND u IS NOT NULL AND ts IS NOT NULL AND pool_id IS NOT NULL),
r AS (SELECT u, pool_id, ts FROM d WHERE raw_type = 'Repay' AND u IS NOT NULL AND ts IS NOT NULL AND pool_id IS NOT NULL),
m AS (SELECT b.id, b.u, b.pool_id, b.ts AS borrow_ts, min(r.ts) AS repay_ts
      FROM b LEFT JOIN r ON r.u = b.u AND r.pool_id = b.pool_id AND r.ts >= b.ts
      GROUP BY b.id, b.u, b.pool_id, b.ts)
SELECT id, u AS "user", pool_id, borrow_ts, repay_ts,
       ((epoch_us(repay_ts) - epoch_us(borrow_ts)) // 1000000)::BIGINT AS latency_seconds
FROM m"""
MONTHLY_COHORTS = f"""WITH {DEDUP.strip()},
a AS (SELECT DISTINCT u, date_trunc('month', ts)::DATE AS activity_month FROM d WHERE u IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT u, min(activity_month) AS cohort_month FROM a GROUP BY u)
SELECT cohort_month, activity_month, count(*)::BIGINT AS wallets FROM a JOIN c USING (u) GROUP BY 1, 2"""
ASSET_DAILY_PRICES = f"""WITH {DEDUP.strip()}
SELECT symbol, ts::DATE AS day, count(*)::BIGINT AS observations, min(price) AS min_price,
       median(price) AS median_price, max(price) AS max_price
FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND NOT isnan(price) AND NOT isinf(price) AND price > 0
GROUP BY 1, 2"""
LATE_ARRIVALS = f"""WITH {DEDUP.strip()},
first_created AS (SELECT _id AS id, min(createdAt AT TIME ZONE 'UTC') AS first_created_at FROM wallet_txns GROUP BY _id),
d2 AS (SELECT d.* REPLACE (first_created_at AS created_at) FROM d JOIN first_created USING (id))
SELECT ts::DATE AS day, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(ts) > 86400000000)::BIGINT AS late_records,
       max(floor((epoch_us(created_at) - epoch_us(ts)) / 1000000.0))::BIGINT AS max_lag_seconds
FROM d2 WHERE ts IS NOT NULL GROUP BY 1"""
MALFORMED_AMOUNTS = """
WITH v AS (
  SELECT 'amount' AS field, actionData['amount'] AS raw_value FROM wallet_txns
  UNION ALL SELECT 'assetPriceUSD', actionData['assetPriceUSD'] FROM wallet_txns)
SELECT field, raw_value, count(*)::BIGINT AS rows FROM v
WHERE raw_value IS NOT NULL
  AND NOT regexp_full_match(raw_value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND NOT regexp_full_match(lower(raw_value), '[+-]?inf(inity)?')
GROUP BY 1, 2"""

# ---------------------------------------------------------------- score history

LATEST_PRIOR_SCORES = """
SELECT wallet, credit_score, (scored_at AT TIME ZONE 'UTC') AS scored_at, model_version FROM score_history
WHERE credit_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY wallet ORDER BY scored_at DESC) = 1"""
_PRIOR = """prior AS (
  SELECT wallet, credit_score FROM score_history WHERE credit_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY wallet ORDER BY scored_at DESC) = 1)"""
SCORE_CHANGE = f"""{SCORED},
{_PRIOR}
SELECT p.wallet, p.credit_score AS prior_score, s.credit_score AS new_score, (s.credit_score - p.credit_score)::INTEGER AS change
FROM scores s JOIN prior p ON s."user" = p.wallet"""
_band3 = "CASE WHEN {0} < 200 THEN 'High Risk' WHEN {0} < 800 THEN 'Medium Risk' ELSE 'Low Risk' END"
BAND_TRANSITIONS = f"""{SCORED},
{_PRIOR},
ch AS (SELECT {_band3.format('p.credit_score')} AS prior_band, {_band3.format('s.credit_score')} AS new_band
       FROM scores s JOIN prior p ON s."user" = p.wallet),
names(pos, band) AS (VALUES (0, 'High Risk'), (1, 'Medium Risk'), (2, 'Low Risk')),
grid AS (SELECT a.band AS prior_band, b.band AS new_band, a.pos * 3 + b.pos AS pos FROM names a, names b)
SELECT grid.prior_band, grid.new_band, count(ch.prior_band)::BIGINT AS wallets
FROM grid LEFT JOIN ch ON ch.prior_band = grid.prior_band AND ch.new_band = grid.new_band
GROUP BY grid.prior_band, grid.new_band, grid.pos ORDER BY grid.pos"""
SCORE_HISTORY_BY_RUN = """
WITH h AS (SELECT DISTINCT wallet, credit_score, scored_at, model_version FROM score_history)
SELECT (scored_at AT TIME ZONE 'UTC')::DATE AS run_date, model_version, count(DISTINCT wallet)::BIGINT AS wallets,
       count(DISTINCT wallet) FILTER (WHERE credit_score IS NULL)::BIGINT AS failed,
       avg(credit_score) AS mean_score, median(credit_score)::DOUBLE AS median_score
FROM h GROUP BY 1, 2"""
SCORES_TABLE_MERGE = f"""{SCORED},
prior AS (
  SELECT wallet, credit_score, (scored_at AT TIME ZONE 'UTC') AS scored_at FROM score_history WHERE credit_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY wallet ORDER BY scored_at DESC) = 1)
SELECT coalesce(s."user", p.wallet) AS wallet,
       CASE WHEN s."user" IS NOT NULL THEN s.credit_score ELSE p.credit_score END AS credit_score,
       CASE WHEN s."user" IS NOT NULL THEN TIMESTAMP '2023-08-01 00:00:00' ELSE p.scored_at END AS scored_at,
       CASE WHEN s."user" IS NOT NULL THEN 'current' ELSE 'history' END AS source
FROM scores s FULL OUTER JOIN prior p ON s."user" = p.wallet"""

SCORE_CONTRIBUTIONS = f"""{SCORED},
pres_w AS (SELECT has_liq, has_deposit FROM pres)
SELECT scaled."user", scores.credit_score, raw.raw_score,
  scaled."wallet_age_days" * 0.15::DOUBLE AS "wallet_age_days",
  scaled."transaction_count" * 0.10::DOUBLE AS "transaction_count",
  scaled."log_total_volume_usd" * 0.15::DOUBLE AS "log_total_volume_usd",
  scaled."repay_to_borrow_ratio" * 0.25::DOUBLE AS "repay_to_borrow_ratio",
  CASE WHEN has_liq THEN scaled."LiquidationCall" * (-0.35)::DOUBLE ELSE 0.0 END AS "LiquidationCall",
  CASE WHEN has_deposit THEN scaled."log_deposit_total_usd" * 0.20::DOUBLE ELSE 0.0 END AS "log_deposit_total_usd"
FROM scaled JOIN raw USING ("user") JOIN scores USING ("user"), pres_w"""
RESERVE_DAILY_FLOWS = f"""WITH {DEDUP.strip()}
SELECT r.pool_id, d.ts::DATE AS day, any_value(r.symbol) AS symbol, count(*)::BIGINT AS transactions,
  coalesce(sum(d.amount / pow(10, r.decimals)) FILTER (WHERE d.raw_type IN ('Deposit', 'Repay')), 0.0) AS inflow_tokens,
  coalesce(sum(d.amount / pow(10, r.decimals)) FILTER (WHERE d.raw_type IN ('Borrow', 'RedeemUnderlying')), 0.0) AS outflow_tokens,
  coalesce(sum(d.amount / pow(10, r.decimals)) FILTER (WHERE d.raw_type IN ('Deposit', 'Repay')), 0.0)
  - coalesce(sum(d.amount / pow(10, r.decimals)) FILTER (WHERE d.raw_type IN ('Borrow', 'RedeemUnderlying')), 0.0) AS net_tokens
FROM d JOIN asset_reserves r ON d.pool_id = r.pool_id
WHERE d.ts IS NOT NULL AND d.raw_type IN ('Deposit', 'Repay', 'Borrow', 'RedeemUnderlying')
GROUP BY r.pool_id, 2"""

REFERENCE_SQL: dict[str, str] = {
    "score_contributions": SCORE_CONTRIBUTIONS,
    "reserve_daily_flows": RESERVE_DAILY_FLOWS,
    "credit_scores": CREDIT_SCORES,
    "wallet_totals": WALLET_TOTALS,
    "type_counts": TYPE_COUNTS,
    "type_volumes": TYPE_VOLUMES,
    "wallet_features": WALLET_FEATURES,
    "wallet_ratios": WALLET_RATIOS,
    "clean_log_features": CLEAN_LOG_FEATURES,
    "scaled_features": SCALED_FEATURES,
    "raw_scores": RAW_SCORES,
    "raw_score_summary": RAW_SCORE_SUMMARY,
    "band_members": BAND_MEMBERS,
    "scored_features": SCORED_FEATURES,
    "score_overview": SCORE_OVERVIEW,
    "score_histogram": SCORE_HISTOGRAM,
    "risk_bands_3": RISK_BANDS_3,
    "risk_bands_4": RISK_BANDS_4,
    "score_percentile_rank": SCORE_PERCENTILE_RANK,
    "top_wallets_by_volume": TOP_WALLETS_BY_VOLUME,
    "scorecard_weights": SCORECARD_WEIGHTS,
    "feature_describe": FEATURE_DESCRIBE,
    "band_profile": BAND_PROFILE,
    "flatten_payload": FLATTEN_PAYLOAD,
    "resolve_type": RESOLVE_TYPE,
    "usd_valuation": USD_VALUATION,
    "normalized_transactions": NORMALIZED_TRANSACTIONS,
    "required_columns_check": REQUIRED_COLUMNS_CHECK,
    "distinct_types": DISTINCT_TYPES,
    "wallet_count": WALLET_COUNT,
    "action_counts": ACTION_COUNTS,
    "preview": PREVIEW,
    "table_profile": TABLE_PROFILE,
    "transaction_exploration": TRANSACTION_EXPLORATION,
    "transactions_dedup": TRANSACTIONS_DEDUP,
    "daily_activity": DAILY_ACTIVITY,
    "asset_volume": ASSET_VOLUME,
    "unknown_reserve_rows": UNKNOWN_RESERVE_ROWS,
    "wallet_asset_positions": WALLET_ASSET_POSITIONS,
    "liquidation_daily": LIQUIDATION_DAILY,
    "borrow_repay_latency": BORROW_REPAY_LATENCY,
    "monthly_cohorts": MONTHLY_COHORTS,
    "asset_daily_prices": ASSET_DAILY_PRICES,
    "late_arrivals": LATE_ARRIVALS,
    "malformed_amounts": MALFORMED_AMOUNTS,
    "latest_prior_scores": LATEST_PRIOR_SCORES,
    "score_change": SCORE_CHANGE,
    "band_transitions": BAND_TRANSITIONS,
    "score_history_by_run": SCORE_HISTORY_BY_RUN,
    "scores_table_merge": SCORES_TABLE_MERGE,
}

# ---------------------------------------------------------------- JSON feed

_ISO = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)"


def _unwrap(path: str, key: str) -> str:
    return (
        f"CASE json_type(j, '{path}') WHEN 'OBJECT' THEN json_extract_string(j, '{path}.\"{key}\"') "
        f"WHEN 'NULL' THEN NULL ELSE json_extract_string(j, '{path}') END"
    )


def _iso(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_ISO}') THEN (TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END"


_TS_TEXT = "json_extract_string(j, '$.timestamp')"
_EVENT_TS = (
    f"CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT') OR regexp_full_match({_TS_TEXT}, '[0-9]+') "
    f"THEN make_timestamp({_TS_TEXT}::BIGINT * 1000000) "
    f"WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN {_iso(_TS_TEXT)} END"
)
_AMOUNT = "json_extract_string(j, '$.actionData.amount')"
_PRICE = "json_extract_string(j, '$.actionData.assetPriceUSD')"

FEED = f"""
msgs AS (
  SELECT feed_offset, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END, false) AS is_object
  FROM txn_feed),
fm AS (
  SELECT feed_offset, body, j,
    {_unwrap('$._id', '$oid')} AS id,
    {_unwrap('$.createdAt', '$date')} AS created_at_text,
    {_unwrap('$.updatedAt', '$date')} AS updated_at_text,
    json_extract_string(j, '$.userWallet') AS u,
    coalesce(json_extract_string(j, '$.actionData.type'), 'nan') AS type,
    json_extract_string(j, '$.action') AS original_action,
    {_EVENT_TS} AS ts,
    {num(_AMOUNT)} AS amount, {num(_PRICE)} AS price,
    TRY_CAST(json_extract_string(j, '$.__v') AS INTEGER) AS version,
    json_extract_string(j, '$.actionData.liquidatorId') AS liquidator
  FROM (SELECT feed_offset, body, body::JSON AS j FROM msgs WHERE is_object))"""


def _bad_number(field: str) -> str:
    path = f"'$.actionData.{field}'"
    text = f"json_extract_string(fm.j, {path})"
    return (
        f"(json_type(fm.j, {path}) IN ('BOOLEAN', 'OBJECT', 'ARRAY') OR (json_type(fm.j, {path}) = 'VARCHAR' AND NOT ("
        f"regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"OR regexp_full_match(lower({text}), '[+-]?inf(inity)?'))))"
    )


CHECKED = f"""{FEED},
checked AS (
  SELECT m.feed_offset, m.body,
    CASE WHEN NOT m.is_object THEN 'not_json'
         WHEN fm.id IS NULL OR fm.original_action IS NULL OR coalesce(json_type(fm.j, '$.actionData'), 'NULL') <> 'OBJECT'
              OR fm.updated_at_text IS NULL THEN 'missing_field'
         WHEN fm.u IS NULL OR trim(fm.u) = '' THEN 'missing_wallet'
         WHEN {_bad_number('amount')} OR {_bad_number('assetPriceUSD')} THEN 'bad_number'
    END AS reason
  FROM msgs m LEFT JOIN fm USING (feed_offset)),
acc AS (
  SELECT fm.*, {_iso('fm.updated_at_text')} AS updated_at, {usd('fm.amount', 'fm.price')} AS usd
  FROM fm JOIN checked USING (feed_offset) WHERE checked.reason IS NULL),
once AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY feed_offset) = 1),
latest AS (SELECT * FROM once QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, feed_offset) = 1)"""

PARSE_TIMESTAMPS = f"WITH {FEED.strip()}\nSELECT feed_offset, ts FROM fm"
UNWRAP_EXTENDED_JSON = f"WITH {FEED.strip()}\nSELECT feed_offset, id, created_at_text AS created_at, updated_at_text AS updated_at FROM fm"
CASE_VARIANT_WALLETS = f"""WITH {FEED.strip()}
SELECT lower(regexp_replace(u, '^\\s+|\\s+$', '', 'g')) AS canonical, count(DISTINCT u)::BIGINT AS variants,
       count(*)::BIGINT AS messages
FROM fm WHERE u IS NOT NULL GROUP BY 1 HAVING count(DISTINCT u) >= 2"""
FEED_VALIDATION_QUARANTINE = f"WITH {CHECKED.strip()}\nSELECT feed_offset, reason, body FROM checked WHERE reason IS NOT NULL"
JSON_CREDIT_SCORING = (
    "WITH "
    + FEED.strip()
    + ",\ntx AS (SELECT id, u, type, ts, amount, price FROM fm),\n"
    + f"txv AS (SELECT *, {usd('amount', 'price')} AS usd FROM tx),{PRESENCE},{FEATURES},{SCORING}\n"
    + 'SELECT "user", credit_score FROM scores'
)
FEED_INGEST_STREAM = f"""WITH {CHECKED.strip()}
SELECT id, updated_at, u AS "user", type, original_action, ts AS "timestamp", amount, price AS assetPriceUSD,
       usd AS amountUSD, version, feed_offset
FROM once"""
STREAMING_WALLET_FEATURES = f"""WITH {CHECKED.strip()}
SELECT u AS "user", count(*)::BIGINT AS transaction_count, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(sum(usd), 0.0) AS total_volume_usd
FROM latest WHERE u IS NOT NULL GROUP BY u"""
STREAMING_DAILY_VOLUME = f"""WITH {CHECKED.strip()}
SELECT ts::DATE AS day, type, count(*)::BIGINT AS transactions, coalesce(sum(usd), 0.0) AS usd_volume
FROM latest WHERE ts IS NOT NULL GROUP BY 1, 2"""
STREAMING_LIQUIDATION_ALERTS = f"""WITH {CHECKED.strip()}
SELECT id, u AS "user", liquidator, ts, row_number() OVER (PARTITION BY u ORDER BY ts, id)::BIGINT AS nth
FROM latest WHERE type = 'LiquidationCall' AND u IS NOT NULL AND ts IS NOT NULL"""
UPSERTED = f"""{CHECKED},
landed AS (
  SELECT _id AS id, userWallet AS u, coalesce(actionData['type'], 'nan') AS type, {epoch_ts('"timestamp"')} AS ts,
         {usd(num("actionData['amount']"), num("actionData['assetPriceUSD']"))} AS usd, __v AS version,
         (updatedAt AT TIME ZONE 'UTC') AS updated_at, 'landed' AS source, NULL::BIGINT AS feed_offset
  FROM wallet_txns),
both_sides AS (
  SELECT * FROM landed
  UNION ALL SELECT id, u, type, ts, usd, version, updated_at, 'feed', feed_offset FROM once),
merged AS (
  SELECT * FROM both_sides
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, (source = 'feed') DESC, feed_offset) = 1)"""
TRANSACTIONS_UPSERT = f"""WITH {UPSERTED.strip()}
SELECT id, u AS "user", type, ts AS "timestamp", usd AS amountUSD, version, updated_at, source FROM merged"""
INCREMENTAL_FEATURE_REFRESH = f"""WITH {UPSERTED.strip()}
SELECT u AS "user", count(*)::BIGINT AS transaction_count, min(ts) AS first_transaction_date,
       max(ts) AS last_transaction_date, coalesce(sum(usd), 0.0) AS total_volume_usd,
       coalesce(((epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000)::BIGINT, 0) AS wallet_age_days
FROM merged WHERE u IS NOT NULL GROUP BY u"""
LIQUIDATOR_COMPONENTS = """
WITH RECURSIVE edges AS (
  SELECT userWallet AS a, actionData['liquidatorId'] AS b FROM wallet_txns
  WHERE actionData['type'] = 'LiquidationCall' AND userWallet IS NOT NULL AND actionData['liquidatorId'] IS NOT NULL),
links AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges UNION SELECT a, a FROM edges UNION SELECT b, b FROM edges),
reach(v, r) AS (
  SELECT a, b FROM links
  UNION
  SELECT reach.v, links.b FROM reach JOIN links ON reach.r = links.a),
comp AS (SELECT v AS wallet, min(r) AS component FROM reach GROUP BY v)
SELECT wallet, component, count(*) OVER (PARTITION BY component)::BIGINT AS size FROM comp"""

REFERENCE_SQL.update(
    {
        "feed_validation_quarantine": FEED_VALIDATION_QUARANTINE,
        "json_credit_scoring": JSON_CREDIT_SCORING,
        "feed_ingest_stream": FEED_INGEST_STREAM,
        "streaming_wallet_features": STREAMING_WALLET_FEATURES,
        "streaming_daily_volume": STREAMING_DAILY_VOLUME,
        "streaming_liquidation_alerts": STREAMING_LIQUIDATION_ALERTS,
        "transactions_upsert": TRANSACTIONS_UPSERT,
        "incremental_feature_refresh": INCREMENTAL_FEATURE_REFRESH,
        "liquidator_components": LIQUIDATOR_COMPONENTS,
    }
)


# Scoring a feature table without wallet_age_days and without any
# liquidation column: age counts as 0, there is no liquidation term, and
# the deposit term applies because Deposit_total_usd is present.
SCORES_MISSING_FEATURES = (
    f"WITH {TX.strip()},{PRESENCE},{FEATURES},"
    + """
clean AS (
  SELECT "user",
    0.0 AS "wallet_age_days",
    """ + finite('transaction_count') + """ AS "transaction_count",
    """ + log1p(finite('total_volume_usd')) + """ AS "log_total_volume_usd",
    """ + finite('repay_to_borrow_ratio') + """ AS "repay_to_borrow_ratio",
    0.0 AS "LiquidationCall",
    """ + log1p(finite('"Deposit_total_usd"')) + """ AS "log_deposit_total_usd"
  FROM wf),"""
    + SCORING.split("),", 1)[1]
    + '\nSELECT "user", credit_score FROM scores'
)

REFERENCE_SQL.update(
    {
        "scores_missing_features": SCORES_MISSING_FEATURES,
        "wallet_credit_scoring": CREDIT_SCORES,
        "scores_csv_roundtrip": CREDIT_SCORES,
        "score_analysis_report": SCORE_OVERVIEW,
        "report_roundtrip": RISK_BANDS_3,
    }
)
