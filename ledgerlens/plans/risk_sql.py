"""Reference SQL (DuckDB dialect) for reserves, wallet risk and past scoring runs."""

from __future__ import annotations

from ledgerlens.plans.reference_sql import SCORED, epoch_ts, finite, num


def _n(field: str) -> str:
    return finite(num(f"actionData['{field}']"))


# Each record once in its latest version, then every change of a reserve's supplied and owed units.
MOVES = f"""
latest AS (
  SELECT DISTINCT ON (_id) _id, userWallet AS u, "timestamp" AS ts, actionData FROM wallet_txns ORDER BY _id, updatedAt DESC),
moves AS (
  SELECT u, ts, actionData['poolId'] AS pool_id,
         CASE actionData['type'] WHEN 'Deposit' THEN {_n('amount')} WHEN 'RedeemUnderlying' THEN -{_n('amount')} ELSE 0 END AS s,
         CASE actionData['type'] WHEN 'Borrow' THEN {_n('amount')} WHEN 'Repay' THEN -{_n('amount')} ELSE 0 END AS o
  FROM latest WHERE actionData['type'] IN ('Deposit', 'RedeemUnderlying', 'Borrow', 'Repay')
  UNION ALL SELECT u, ts, actionData['collateralReserveId'], -{_n('collateralAmount')}, 0
  FROM latest WHERE actionData['type'] = 'LiquidationCall'
  UNION ALL SELECT u, ts, actionData['principalReserveId'], 0, -{_n('principalAmount')}
  FROM latest WHERE actionData['type'] = 'LiquidationCall')"""

VALUES = f"""{MOVES},
prices AS (
  SELECT DISTINCT ON (pool_id) pool_id, price
  FROM (SELECT actionData['poolId'] AS pool_id, {_n('assetPriceUSD')} AS price, ts, _id FROM latest)
  WHERE pool_id IS NOT NULL AND ts IS NOT NULL AND price > 0 ORDER BY pool_id, ts DESC, _id DESC),
worth AS (
  SELECT u, pool_id, sum(s) / any_value(pow(10.0, decimals)) * coalesce(any_value(price), 0) AS s,
         sum(o) / any_value(pow(10.0, decimals)) * coalesce(any_value(price), 0) AS o,
         coalesce(any_value(liquidation_threshold_bps), 0) / 10000.0 AS thr
  FROM moves JOIN asset_reserves USING (pool_id) LEFT JOIN prices USING (pool_id) LEFT JOIN reserve_risk USING (pool_id)
  WHERE u IS NOT NULL GROUP BY u, pool_id),
held AS (
  SELECT u, pool_id, thr, CASE WHEN s >= 0.01 THEN s ELSE 0 END AS s, CASE WHEN o >= 0.01 THEN o ELSE 0 END AS o FROM worth),
health AS (
  SELECT u, sum(s) AS collateral, sum(o) AS debt, sum(s * thr) AS backing FROM held GROUP BY u HAVING sum(o) > 0)"""

WALLET_HEALTH_FACTOR = f"""WITH {VALUES.strip()}
SELECT u AS "user", collateral AS collateral_usd, debt AS debt_usd, backing / debt AS health_factor FROM health"""

LIQUIDATION_STRESS_TEST = f"""WITH {VALUES.strip()},
falls AS (SELECT unnest([10, 20, 30, 40, 50]) AS p),
hit AS (
  SELECT pool_id, p, debt - o * p / 100.0 AS left_debt
  FROM held JOIN health USING (u), falls
  WHERE backing / debt >= 1 AND (backing - s * thr * p / 100.0) / (debt - o * p / 100.0) < 1)
SELECT r.pool_id, p::INTEGER AS drop_pct, any_value(symbol) AS symbol, count(left_debt)::BIGINT AS wallets,
       coalesce(sum(left_debt), 0.0) AS debt_usd
FROM asset_reserves r CROSS JOIN falls LEFT JOIN hit USING (pool_id, p) GROUP BY r.pool_id, p"""

RESERVE_UTILIZATION_DAILY = f"""WITH {MOVES.strip()},
days AS (
  SELECT unnest(generate_series(min({epoch_ts('ts')})::DATE, max({epoch_ts('ts')})::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM latest WHERE ts IS NOT NULL),
daily AS (
  SELECT pool_id, {epoch_ts('ts')}::DATE AS day, sum(s) AS s, sum(o) AS o FROM moves WHERE ts IS NOT NULL GROUP BY ALL),
running AS (
  SELECT r.pool_id, day, symbol, coalesce(sum(s / pow(10.0, decimals)) OVER w, 0) AS supplied,
         coalesce(sum(o / pow(10.0, decimals)) OVER w, 0) AS owed
  FROM asset_reserves r CROSS JOIN days LEFT JOIN daily USING (pool_id, day)
  WINDOW w AS (PARTITION BY r.pool_id ORDER BY day))
SELECT *, CASE WHEN supplied > 0 THEN owed / supplied END AS utilization FROM running"""


def _run(month: int) -> str:
    """One past run: the whole scorecard over only the rows stored before the month began."""
    at = f"2023-{month:02d}-01"
    stored = f"FROM (SELECT * FROM wallet_txns WHERE updatedAt < TIMESTAMPTZ '{at} 00:00:00+00') AS stored"
    scored = SCORED.replace("FROM wallet_txns", stored, 1)
    return f'SELECT * FROM ({scored}\nSELECT TIMESTAMP \'{at}\' AS run_at, "user", credit_score FROM scores)'


SCORE_BACKFILL = "\nUNION ALL ".join(_run(month) for month in range(3, 8))

SCORECARD_BACKTEST = f"""WITH runs AS ({SCORE_BACKFILL}),
bands(band, lo, hi) AS (VALUES ('High Risk', 0, 200), ('Medium Risk', 200, 800), ('Low Risk', 800, 1001)),
run_ats AS (SELECT unnest(generate_series(TIMESTAMP '2023-03-01', TIMESTAMP '2023-06-01', INTERVAL 1 MONTH)) AS run_at),
judged AS (
  SELECT run_at, credit_score, EXISTS (
    SELECT 1 FROM wallet_txns t WHERE t.userWallet = runs."user" AND actionData['type'] = 'LiquidationCall'
    AND {epoch_ts('t."timestamp"')} >= run_at AND {epoch_ts('t."timestamp"')} < run_at + INTERVAL 30 DAY) AS hit
  FROM runs)
SELECT r.run_at, band, count(hit)::BIGINT AS wallets, count(*) FILTER (WHERE hit)::BIGINT AS liquidated,
       CASE WHEN count(hit) > 0 THEN 100.0 * count(*) FILTER (WHERE hit) / count(hit) END AS liquidated_pct
FROM run_ats r CROSS JOIN bands LEFT JOIN judged j ON j.run_at = r.run_at AND credit_score >= lo AND credit_score < hi
GROUP BY r.run_at, band"""

SCORE_DRIFT_BY_VERSION = f"""{SCORED},
earlier AS (
  SELECT DISTINCT ON (run_date, model_version, wallet) (scored_at AT TIME ZONE 'UTC')::DATE AS run_date, model_version, wallet, credit_score
  FROM score_history WHERE credit_score IS NOT NULL ORDER BY run_date, model_version, wallet, scored_at DESC),
alls AS (
  SELECT run_date, model_version, credit_score AS x FROM earlier
  UNION ALL SELECT DATE '2023-08-01', 'new', credit_score FROM scores),
runs AS (
  SELECT run_date, model_version, count(*) AS n, avg(x) AS mean, median(x)::DOUBLE AS med,
         row_number() OVER (ORDER BY run_date, model_version) AS i
  FROM alls GROUP BY run_date, model_version),
shares AS (
  SELECT i, v.x, count(*) FILTER (WHERE alls.x <= v.x) / any_value(n) AS share
  FROM alls JOIN runs USING (run_date, model_version) CROSS JOIN (SELECT DISTINCT x FROM alls) v GROUP BY i, v.x),
gaps AS (
  SELECT b.i, max(abs(b.share - a.share)) AS shift FROM shares a JOIN shares b ON b.i = a.i + 1 AND a.x = b.x GROUP BY b.i)
SELECT run_date, model_version, n::BIGINT AS wallets, mean AS mean_score, med AS median_score,
       mean - lag(mean) OVER (ORDER BY i) AS mean_change, shift
FROM runs LEFT JOIN gaps USING (i)"""

RISK_SQL: dict[str, str] = {
    "wallet_health_factor": WALLET_HEALTH_FACTOR,
    "liquidation_stress_test": LIQUIDATION_STRESS_TEST,
    "reserve_utilization_daily": RESERVE_UTILIZATION_DAILY,
    "score_backfill": SCORE_BACKFILL,
    "scorecard_backtest": SCORECARD_BACKTEST,
    "score_drift_by_version": SCORE_DRIFT_BY_VERSION,
}
