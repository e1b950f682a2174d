"""The weighted scorecard: clean-up, log, min-max scaling and rescaling.

Scores are relative to the scored population: each input is min-max scaled
over all wallets, the weighted sum is min-max scaled again to 0..1000 and
truncated.  Each fit is one global aggregate whose single row of minima and
maxima is brought to the driver and applied as literals, the way a fitted
scaler model is applied; the per-wallet work stays a narrow projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import BASE_WEIGHTS, DEPOSIT_WEIGHT, LIQUIDATION_WEIGHT, SCORE_MAX
from ledgerlens.functions.numbers import finite_or_zero, safe_log1p
from ledgerlens.operators.normalize import quote

# Scoring inputs as named in the clean, scaled and raw tables, in term order.
SCORING_INPUTS = (
    "wallet_age_days",
    "transaction_count",
    "log_total_volume_usd",
    "repay_to_borrow_ratio",
    "LiquidationCall",
    "log_deposit_total_usd",
)


@dataclass(frozen=True)
class Term:
    """One scorecard term: input name, source feature column, weight."""

    name: str
    source: str | None
    weight: float
    log: bool
    active: bool


def _is_money(column: str) -> bool:
    low = column.lower()
    return "total_usd" in low or "volume" in low


def scorecard_terms(columns, present_types=None) -> list[Term]:
    """The scorecard that applies to a feature table.

    The four base terms always apply (an absent feature counts as 0).  The
    liquidation penalty uses the first column whose name contains
    'liquidation' (in column order, so the count column when counts precede
    sums); the deposit reward uses the first column containing both
    'deposit' and 'total_usd'.  With ``present_types`` (types seen in the
    transactions) a term also needs its type to occur.  Weights are never
    renormalised.
    """
    columns = list(columns)
    terms = []
    for name, weight in BASE_WEIGHTS:
        source = name if name in columns else None
        out_name = f"log_{name}" if _is_money(name) else name
        terms.append(Term(out_name, source, weight, _is_money(name), True))
    liquidation = next((c for c in columns if "liquidation" in c.lower()), None)
    liq_active = liquidation is not None and (present_types is None or "LiquidationCall" in present_types)
    terms.append(
        Term("LiquidationCall", liquidation, LIQUIDATION_WEIGHT, bool(liquidation) and _is_money(liquidation), liq_active)
    )
    deposit = next((c for c in columns if "deposit" in c.lower() and "total_usd" in c.lower()), None)
    dep_active = deposit is not None and (present_types is None or "Deposit" in present_types)
    terms.append(Term("log_deposit_total_usd", deposit, DEPOSIT_WEIGHT, True, dep_active))
    return terms


def terms_with(liquidation: str | None, deposit: str | None) -> list[Term]:
    """The scorecard with named columns for the liquidation count and the USD deposited; without one its term is off."""
    return [
        *scorecard_terms([name for name, _ in BASE_WEIGHTS])[: len(BASE_WEIGHTS)],
        Term("LiquidationCall", liquidation, LIQUIDATION_WEIGHT, False, liquidation is not None),
        Term("log_deposit_total_usd", deposit, DEPOSIT_WEIGHT, True, deposit is not None),
    ]


def active_weights(terms: list[Term]) -> list[tuple[str, float]]:
    """(feature column, weight) of the terms that apply, in scorecard order."""
    return [(t.source or t.name, t.weight) for t in terms if t.active]


def _input_column(term: Term) -> Column:
    if term.source is None or not term.active:
        return F.lit(0.0)
    value = finite_or_zero(F.col(quote(term.source)))
    return safe_log1p(value) if term.log else value


def clean_log_inputs(features: DataFrame, terms: list[Term]) -> DataFrame:
    """Scoring inputs: non-finite values to 0, then ln(1+x) of money features."""
    return features.select("user", *[_input_column(t).alias(t.name) for t in terms])


def fit_min_max(df: DataFrame, columns) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column over all rows, in one aggregate."""
    columns = list(columns)
    aggs = []
    for c in columns:
        aggs += [F.min(quote(c)).alias(f"lo_{c}"), F.max(quote(c)).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in columns}


def min_max_scaled(column: Column, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo); a constant (or empty) column scales to 0."""
    if lo is None or hi is None or not hi > lo:
        return F.lit(0.0)
    return (column - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def scale_inputs(inputs: DataFrame, stats, columns=SCORING_INPUTS) -> DataFrame:
    """Min-max scale each scoring input to [0, 1] with fitted minima and maxima."""
    return inputs.select(
        "user", *[min_max_scaled(F.col(quote(c)), *stats[c]).alias(c) for c in columns]
    )


def raw_score_column(terms: list[Term]) -> Column:
    """Weighted sum of the scaled inputs, adding terms in scorecard order."""
    total = None
    for t in terms:
        if not t.active:
            continue
        part = F.col(quote(t.name)) * F.lit(t.weight)
        total = part if total is None else total + part
    return total if total is not None else F.lit(0.0)


def raw_scores(scaled: DataFrame, terms: list[Term]) -> DataFrame:
    return scaled.select("user", raw_score_column(terms).alias("raw_score"))


def rescale_to_score(raw: Column, lo: float | None, hi: float | None) -> Column:
    """floor(1000 * (raw - lo) / (hi - lo)) as int; 0 when all raw scores are equal."""
    if lo is None or hi is None or not hi > lo:
        return F.lit(0)
    fraction = (raw - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return F.floor(fraction * F.lit(float(SCORE_MAX))).cast("int")


@dataclass
class ScoredWallets:
    """Every stage of one scoring run, for reports that need the middle steps."""

    terms: list[Term]
    inputs: DataFrame
    scaled: DataFrame
    raw: DataFrame
    scores: DataFrame
    scored_features: DataFrame
    input_stats: dict
    raw_stats: tuple


def score_features(features: DataFrame, present_types=None, input_stats=None, terms: list[Term] | None = None) -> ScoredWallets:
    """Score every wallet of a feature table (one row per wallet).

    ``present_types`` are the transaction types seen in the data; leave it
    ``None`` to judge the optional terms by which columns the table has.
    ``input_stats`` are minima and maxima already fitted (see
    :func:`fit_presence_and_inputs`); without them they are fitted here.
    ``terms`` replaces the choice of terms by column names.
    """
    terms = terms or scorecard_terms(features.columns, present_types)
    inputs = clean_log_inputs(features, terms)
    if input_stats is None:
        input_stats = fit_min_max(inputs, SCORING_INPUTS)
    input_stats = {
        t.name: (input_stats[t.name] if t.active and t.source is not None else (0.0, 0.0)) for t in terms
    }
    scaled = scale_inputs(inputs, input_stats)
    raw = raw_scores(scaled, terms)
    raw_stats = fit_min_max(raw, ["raw_score"])["raw_score"]
    scores = raw.select("user", rescale_to_score(F.col("raw_score"), *raw_stats).alias("credit_score"))
    # The same sum straight from the feature columns, so scores need no join back to them.
    parts = [min_max_scaled(_input_column(t), *input_stats[t.name]) * F.lit(t.weight) for t in terms if t.active]
    scored_features = features.withColumn("credit_score", rescale_to_score(reduce(add, parts), *raw_stats))
    return ScoredWallets(terms, inputs, scaled, raw, scores, scored_features, input_stats, raw_stats)


def fit_presence_and_inputs(activity: DataFrame, types) -> tuple[dict[str, bool], dict]:
    """Type presence and scoring-input minima/maxima in ONE aggregate.

    ``activity`` is the per-wallet aggregate including the NULL-wallet
    group.  Presence is judged over every group; minima and maxima only
    over real wallets, from the inputs as they are when every term applies.
    Statistics of an input the data turns off (the repay ratio without
    both of its types) are those of an all-zero column; the optional terms
    are zeroed by :func:`score_features`.
    """
    from ledgerlens.operators.features import finish_features

    ungated = finish_features(activity, None, types, keep_null_user=True)
    terms = scorecard_terms(ungated.columns, None)
    real = F.col("user").isNotNull()
    presence = [(F.sum(F.col(f"count_{i}")) > 0).alias(f"has_{name}") for i, name in enumerate(types)]
    bounds = []
    for c in SCORING_INPUTS:
        value = F.when(real, F.col(f"in_{c}"))
        bounds += [F.min(value).alias(f"lo_{c}"), F.max(value).alias(f"hi_{c}")]
    row = ungated.select(
        "user",
        *[F.col(quote(n)).alias(f"count_{i}") for i, n in enumerate(types)],
        *[_input_column(t).alias(f"in_{t.name}") for t in terms],
    ).agg(*presence, *bounds).first()
    present = {name: bool(row[f"has_{name}"]) for name in types}
    stats = {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in SCORING_INPUTS}
    if not (present.get("Repay") and present.get("Borrow")):
        # the feature table then holds 0 for every wallet
        stats["repay_to_borrow_ratio"] = (0.0, 0.0)
    return present, stats


def term_contributions(scored: ScoredWallets) -> DataFrame:
    """Each term's weight x scaled input per wallet, beside raw and final score.

    The contributions of a wallet add up to its raw score; a term that does
    not apply contributes 0.
    """
    parts = [
        (F.col(quote(t.name)) * F.lit(t.weight) if t.active else F.lit(0.0)).alias(t.name) for t in scored.terms
    ]
    raw = raw_score_column(scored.terms)
    score = rescale_to_score(raw, *scored.raw_stats)
    return scored.scaled.select("user", score.alias("credit_score"), raw.alias("raw_score"), *parts)


@dataclass(frozen=True)
class Scale:
    """What scores are measured against: types that occur, and the range of each input and of the raw score."""

    present: dict[str, bool]
    inputs: dict[str, tuple[float | None, float | None]]
    raw: tuple[float | None, float | None]

    def score(self, features: DataFrame) -> Column:
        """A wallet's score on this scale, whatever other wallets do.  Only the score itself is limited to 0..1000."""
        terms = [t for t in scorecard_terms(features.columns, {t for t, found in self.present.items() if found}) if t.active]
        raw = reduce(add, [min_max_scaled(_input_column(t), *self.inputs[t.name]) * F.lit(t.weight) for t in terms])
        place = F.greatest(F.lit(0.0), F.least(F.lit(1.0), min_max_scaled(raw, *self.raw)))
        return F.floor(place * F.lit(float(SCORE_MAX))).cast("int")

    def to_rows(self) -> list[tuple]:
        """(part, name, lo, hi) rows, for storing."""
        types = [("type", name, float(found), None) for name, found in self.present.items()]
        return [*types, *[("input", name, lo, hi) for name, (lo, hi) in self.inputs.items()], ("raw", "raw_score", *self.raw)]

    @classmethod
    def from_rows(cls, rows) -> Scale:
        by_part = lambda part: {row["name"]: row for row in rows if row["part"] == part}
        ranges = lambda part: {name: (row["lo"], row["hi"]) for name, row in by_part(part).items()}
        return cls({name: bool(row["lo"]) for name, row in by_part("type").items()}, ranges("input"), ranges("raw")["raw_score"])


SCALE_SCHEMA = "part string, name string, lo double, hi double"
