"""Reference SQL (DuckDB dialect) for features of open types and for active wallets."""

from __future__ import annotations

import re

from ledgerlens.plans.reference_sql import FEATURES, PRESENCE, SCORED, SCORING, TX, UPSERTED, epoch_ts

# Every wallet with every type that occurs among real wallets.
OPEN_TYPE_FEATURES = f"""WITH {TX.strip()},
kept AS (SELECT * FROM txv WHERE u IS NOT NULL)
SELECT w.u AS "user", t.type, count(k.u)::BIGINT AS transactions, coalesce(sum(k.usd), 0.0) AS total_usd
FROM (SELECT DISTINCT u FROM kept) w CROSS JOIN (SELECT DISTINCT type FROM kept) t
LEFT JOIN kept k ON k.u = w.u AND k.type = t.type GROUP BY w.u, t.type"""

_days_back = lambda days: f"(SELECT count(DISTINCT u)::BIGINT FROM active WHERE d > day - {days} AND d <= day)"
ACTIVE_WALLETS_ROLLING = f"""WITH active AS (
  SELECT DISTINCT userWallet AS u, {epoch_ts('"timestamp"')}::DATE AS d FROM wallet_txns
  WHERE userWallet IS NOT NULL AND "timestamp" IS NOT NULL),
days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day FROM active)
SELECT day, {_days_back(1)} AS wallets_1d, {_days_back(7)} AS wallets_7d, {_days_back(30)} AS wallets_30d,
       {_days_back(100_000)} AS wallets_so_far FROM days"""

BUSIEST_WALLETS = """SELECT row_number() OVER (ORDER BY count(*) DESC, userWallet)::INTEGER AS rank, userWallet AS "user", count(*)::BIGINT AS rows
FROM wallet_txns WHERE userWallet IS NOT NULL GROUP BY userWallet ORDER BY rank LIMIT 100"""

# Landed and fed records, each in its latest version, under one spelling of every address.
_ADDRESSED = """
txv AS (SELECT lower(regexp_replace(u, '^\\s+|\\s+$', '', 'g')) AS u, type, ts, usd FROM merged)"""
DAILY_RESCORING = f"""WITH {UPSERTED.strip()},{_ADDRESSED},{PRESENCE},{FEATURES},{SCORING}
SELECT "user" AS wallet, transaction_count, credit_score FROM scores JOIN wf USING ("user")"""

# The same features, measured on the scale (pres, st and rst) that the landed records alone give.
_live = re.sub(r"\b(txv|agg|wf|clean|st|scaled|raw|rst|scores)\b(?=[ ,)\n])", r"live_\1", f"{_ADDRESSED},{FEATURES},{SCORING}")
LIVE_CREDIT_SCORES = f"""{SCORED},{UPSERTED},{_live.replace("FROM live_clean, live_st", "FROM live_clean, st")}
SELECT "user" AS wallet,
       CASE WHEN hi > lo THEN floor(greatest(0, least(1, (raw_score - lo) / (hi - lo))) * 1000.0)::INTEGER ELSE 0 END AS credit_score
FROM live_raw, rst"""

WALLET_SQL: dict[str, str] = {
    "open_type_features": OPEN_TYPE_FEATURES,
    "active_wallets_rolling": ACTIVE_WALLETS_ROLLING,
    "busiest_wallets": BUSIEST_WALLETS,
    "daily_rescoring": DAILY_RESCORING,
    "live_credit_scores": LIVE_CREDIT_SCORES,
}
