"""Fixed vocabulary of the scoring model: types, weights, bands and bins."""

from __future__ import annotations

# Transaction types of the lending protocol, in the (sorted) column order
# used by the per-type feature columns.
TRANSACTION_TYPES = ("Borrow", "Deposit", "LiquidationCall", "RedeemUnderlying", "Repay")

# Text given to a transaction whose type is missing.
MISSING_TYPE = "nan"

# Scorecard weights: always-on terms, then the liquidation penalty and the
# deposit reward that apply only when those transaction types occur.
BASE_WEIGHTS = (
    ("wallet_age_days", 0.15),
    ("transaction_count", 0.10),
    ("total_volume_usd", 0.15),
    ("repay_to_borrow_ratio", 0.25),
)
LIQUIDATION_WEIGHT = -0.35
DEPOSIT_WEIGHT = 0.20

# Score scale.
SCORE_MAX = 1000

# Histogram of scores: 20 bins of width 50 over [0, 1000], last bin closed.
HISTOGRAM_BINS = 20
HISTOGRAM_WIDTH = 50

# Three risk bands of the report: (label, lo, hi), lo inclusive, hi exclusive,
# the last band also closed at the top so that 1000 belongs to it.
RISK_BANDS_3 = (
    ("High Risk", 0, 200),
    ("Medium Risk", 200, 800),
    ("Low Risk", 800, 1000),
)

# Four half-open risk bands of the run summary; a score of 1000 is in none.
RISK_BANDS_4 = (
    ("High Risk", 0, 200),
    ("Medium-High Risk", 200, 500),
    ("Medium Risk", 500, 800),
    ("Low Risk", 800, 1000),
)

# Bands described by the band profile.
PROFILE_BANDS = (("High Risk", None, 200), ("Low Risk", 800, None))

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000
