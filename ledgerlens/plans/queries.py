"""Named queries over a table folder.

Each public function takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns a lazy DataFrame (a few small fitted values,
such as type presence and scorecard minima/maxima, are computed eagerly).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import __version__

from ledgerlens.config import TRANSACTION_TYPES
from ledgerlens.functions.times import utc_day
from ledgerlens.operators import activity, audience, dedup, explore, exposure, frequent, graph, history, loans, open_types, profiles, quality, stats
from ledgerlens.operators import features as feat
from ledgerlens.operators import normalize as norm
from ledgerlens.operators import scorecard as sc
from ledgerlens.operators.normalize import scoring_input
from ledgerlens.plans import jobs, runs
from ledgerlens.plans.outputs import VersionedOutput
from ledgerlens.session import join_path, new_run_id, output_root, reuse
from ledgerlens.sources.tables import asset_reserves, reserve_risk, score_history, table_path, txn_feed, wallet_txns
from ledgerlens.streaming.pipeline import FeedPipeline, feed_source
from ledgerlens.streaming.wallets import WalletTables


# ---------------------------------------------------------------- building blocks


def features_from_transactions(txns: DataFrame, types=TRANSACTION_TYPES) -> feat.WalletFeatures:
    """Wallet features from normalised transactions (user, type, timestamp, amountUSD)."""
    return feat.build_wallet_features(txns, types)


def score_transactions(txns: DataFrame, types=TRANSACTION_TYPES) -> DataFrame:
    """(user, credit_score) from normalised transactions."""
    return scoring_run(txns, types)[1].scores


def scoring_run(txns: DataFrame, types=TRANSACTION_TYPES) -> tuple[feat.WalletFeatures, sc.ScoredWallets]:
    """Features and every scoring stage from normalised transactions."""
    wf = feat.build_wallet_features(txns, types, fit_scorecard=True)
    return wf, sc.score_features(wf.table, wf.present_types, wf.input_stats)


def credit_scores_from_raw(raw: DataFrame, types=TRANSACTION_TYPES) -> DataFrame:
    """(user, credit_score) from raw landed transaction records."""
    return score_transactions(scoring_input(raw), types)


def landed_features(spark: SparkSession, base_dir: str) -> feat.WalletFeatures:
    return features_from_transactions(scoring_input(wallet_txns(spark, base_dir)))


def landed_scoring(spark: SparkSession, base_dir: str) -> tuple[feat.WalletFeatures, sc.ScoredWallets]:
    return scoring_run(scoring_input(wallet_txns(spark, base_dir)))


# ---------------------------------------------------------------- features


def landed_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-wallet columns that do not depend on which types occur.

    One scan and one shuffle, nothing materialised: totals, counts and sums
    are read once, and the presence-gated ratios are never selected.
    """
    activity = feat.wallet_activity(scoring_input(wallet_txns(spark, base_dir)))
    return feat.finish_features(activity, None)


def wallet_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wallet: transaction count, first/last time, USD volume, age in days."""
    return feat.wallet_totals(landed_activity(spark, base_dir))


def type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wallet: one count column per transaction type, zero-filled."""
    return feat.type_counts(landed_activity(spark, base_dir))


def type_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wallet: one USD-sum column per transaction type, zero-filled."""
    return feat.type_volumes(landed_activity(spark, base_dir))


def wallet_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full per-wallet feature table the scorecard reads."""
    return landed_features(spark, base_dir).table


def wallet_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wallet: repay-to-borrow and redeem-to-deposit USD ratios (+1 denominators)."""
    return feat.wallet_ratios(landed_features(spark, base_dir).table)


def open_type_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per wallet and transaction type found in the data: transactions and USD sum, 0 where there are none.

    The same values are written with one row a wallet and two columns a type.
    """
    table, columns = open_types.open_features(scoring_input(wallet_txns(spark, base_dir)))
    out = jobs.write_tables(spark, {"wallet_features": table}, job_output(spark, "open_type_features"))
    return open_types.rows_by_type(out.read_parquet("wallet_features"), columns)


# ---------------------------------------------------------------- scoring


def credit_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every wallet's credit score (0..1000) from the fixed six-weight scorecard."""
    return landed_scoring(spark, base_dir)[1].scores


def scorecard_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scorecard features and weights that apply, given the types that occur.

    Type presence is one aggregate over the payload type column (the only
    column read); the weights themselves are the scorecard's constants.
    """
    kind = F.col("actionData.type")
    row = wallet_txns(spark, base_dir).agg(
        *[F.max(F.coalesce(kind == t, F.lit(False))).alias(t) for t in TRANSACTION_TYPES]
    ).first()
    present = {t for t in TRANSACTION_TYPES if row[t]}
    columns = [
        "user", *feat.TOTAL_COLUMNS, *TRANSACTION_TYPES, *[feat.usd_column(t) for t in TRANSACTION_TYPES],
        "repay_to_borrow_ratio", "redeem_to_deposit_ratio",
    ]
    terms = sc.scorecard_terms(columns, present)
    rows = [(i + 1, name, float(w)) for i, (name, w) in enumerate(sc.active_weights(terms))]
    return spark.createDataFrame(rows, "position int, feature string, weight double")


def clean_log_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring inputs after non-finite clean-up and log of money features."""
    return landed_scoring(spark, base_dir)[1].inputs


def scaled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring inputs min-max scaled to [0, 1] over all wallets."""
    return landed_scoring(spark, base_dir)[1].scaled


def raw_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted sum of scaled inputs per wallet, before rescaling."""
    return landed_scoring(spark, base_dir)[1].raw


def raw_score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest, largest and mean raw score over all wallets."""
    raw = landed_scoring(spark, base_dir)[1].raw
    return raw.agg(
        F.min("raw_score").alias("min_raw"), F.max("raw_score").alias("max_raw"), F.avg("raw_score").alias("mean_raw")
    )


def scores_missing_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score a feature table lacking wallet age and every liquidation column.

    Absent features count as 0 and the liquidation penalty is dropped,
    because the optional terms are judged by the columns the table has.
    """
    table = landed_features(spark, base_dir).table
    dropped = [c for c in table.columns if c == "wallet_age_days" or "liquidation" in c.lower()]
    return sc.score_features(table.drop(*dropped)).scores


def scored_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each wallet's feature row with its credit score attached."""
    return landed_scoring(spark, base_dir)[1].scored_features


def band_members(spark: SparkSession, base_dir: str, lo: int = 200, hi: int = 800) -> DataFrame:
    """Wallets whose score lies in [lo, hi); scores are computed before the filter."""
    scores = credit_scores(spark, base_dir)
    return scores.filter((F.col("credit_score") >= lo) & (F.col("credit_score") < hi))


# ---------------------------------------------------------------- normalisation


def flatten_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows with the payload fields lifted to top-level columns."""
    return norm.flatten_payload(wallet_txns(spark, base_dir))


def resolve_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's type from the payload type field ('nan' if NULL), raw action kept."""
    flat = norm.rename_canonical(norm.flatten_payload(wallet_txns(spark, base_dir)), {"action": "original_action"})
    return norm.resolve_type(flat).select("_id", "original_action", "type")


def usd_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient amount and price, and their product in USD, per landed row."""
    flat = norm.flatten_payload(wallet_txns(spark, base_dir))
    return norm.value_transactions(flat).select("_id", "amount", "assetPriceUSD", "amountUSD")


def normalized_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flat normalised transaction table."""
    return norm.normalize_transactions(wallet_txns(spark, base_dir))


def required_columns_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the normalised table has each column the scoring job needs.

    Decided from the schema alone (an all-NULL column is present); no data
    is read.  The scoring job itself raises before reading when any is
    missing (:func:`ledgerlens.operators.normalize.require_columns`).
    """
    flat = norm.rename_canonical(norm.flatten_payload(wallet_txns(spark, base_dir)))
    columns = set(flat.columns)
    present = {name: name in columns for name in norm.REQUIRED_COLUMNS}
    present["type"] = "type" in columns or "original_action" in columns
    rows = [(name, present[name]) for name in norm.REQUIRED_COLUMNS]
    return spark.createDataFrame(rows, "column_name string, present boolean")


# ---------------------------------------------------------------- exploration


def distinct_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct resolved transaction types ('nan' for a missing type)."""
    return explore.distinct_values(resolve_type(spark, base_dir), "type")


def wallet_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct non-NULL wallets."""
    return explore.distinct_count(wallet_txns(spark, base_dir), "userWallet")


def action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of raw action values, most frequent first."""
    return explore.value_counts(wallet_txns(spark, base_dir), "action", "transactions")


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and non-NULL count of every column of the flattened table."""
    return explore.table_profile(flatten_payload(spark, base_dir))


def preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` landed records by (_id, updatedAt)."""
    return explore.preview(
        wallet_txns(spark, base_dir), ["_id", "updatedAt"], ["_id", "userWallet", "action", "timestamp", "updatedAt"], n
    )


def exploration_tables(spark: SparkSession, base_dir: str, n: int = 5) -> dict[str, DataFrame]:
    """Preview, column profile, distinct types and action frequencies of the raw table."""
    raw = wallet_txns(spark, base_dir)
    return {
        "preview": preview(spark, base_dir, n),
        "profile": explore.table_profile(raw),
        "types": distinct_types(spark, base_dir),
        "actions": explore.value_counts(raw, "action", "transactions"),
    }


def transaction_exploration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explore the raw table: write preview, profile, types and action counts; return the profile.

    In the profile a struct column counts as set when the struct itself is
    not NULL, whatever its fields hold.
    """
    out = jobs.write_tables(spark, exploration_tables(spark, base_dir), job_output(spark, "transaction_exploration"))
    return out.read_parquet("profile")


def monthly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and column of the normalised transactions: fill, distinct values and quartiles, estimated.

    Daily sketches are written, and the months are merged from them alone.
    """
    txns = normalized_transactions(spark, base_dir)
    daily = profiles.daily_profiles(txns, utc_day("timestamp"))
    stored = jobs.write_tables(spark, {"daily_profiles": daily}, job_output(spark, "monthly_profile")).read_parquet("daily_profiles")
    return profiles.merged_profile(stored, F.trunc("day", "month").alias("month"))


def busiest_wallets(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` wallets with most transaction rows, found without counting every wallet."""
    return frequent.most_frequent(wallet_txns(spark, base_dir), "userWallet", k).withColumnRenamed("value", "user")


# ---------------------------------------------------------------- deduplicated activity


def latest_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup.latest_landed_records(wallet_txns(spark, base_dir))


def transactions_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record id in its latest version."""
    return dedup.transactions_dedup(wallet_txns(spark, base_dir))


def daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.daily_activity(latest_records(spark, base_dir))


def asset_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.asset_volume(latest_records(spark, base_dir), asset_reserves(spark, base_dir))


def unknown_reserve_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.unknown_reserve_rows(latest_records(spark, base_dir), asset_reserves(spark, base_dir))


def wallet_asset_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.wallet_asset_positions(latest_records(spark, base_dir), asset_reserves(spark, base_dir))


def liquidation_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.liquidation_daily(latest_records(spark, base_dir), asset_reserves(spark, base_dir))


def borrow_repay_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.borrow_repay_latency(latest_records(spark, base_dir))


def monthly_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.monthly_cohorts(latest_records(spark, base_dir))


def asset_daily_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.asset_daily_prices(latest_records(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.late_arrivals(activity.first_stored(wallet_txns(spark, base_dir)))


def ingestion_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.ingestion_lag_quantiles(activity.first_stored(wallet_txns(spark, base_dir)))


def approx_distinct_wallets_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.approx_distinct_wallets_daily(wallet_txns(spark, base_dir))


def active_wallets_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: different wallets on it, in the 7 and 30 days that end with it, and so far."""
    raw = wallet_txns(spark, base_dir)
    dated = raw.filter(F.col("userWallet").isNotNull() & F.col("timestamp").isNotNull())
    days = dated.select(F.col("userWallet").alias("user"), utc_day(norm.event_time(raw)).alias("day"))
    return audience.rolling_wallets(jobs.write_daily_wallets(spark, days, job_output(spark, "active_wallets_rolling")))


def malformed_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.malformed_numbers(wallet_txns(spark, base_dir))


def top_wallets_by_volume(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` wallets with the largest total USD volume (ties by wallet)."""
    totals = feat.wallet_totals(landed_activity(spark, base_dir))
    order = [F.desc("total_volume_usd"), F.asc("user")]
    return activity.top_by(totals, k, order, ["user", "total_volume_usd", "transaction_count"])


# ---------------------------------------------------------------- score statistics


def feature_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """count/mean/std/min/quartiles/max of the scorecard features before clean-up."""
    wf = landed_features(spark, base_dir)
    terms = sc.scorecard_terms(wf.table.columns, wf.present_types)
    return stats.describe(wf.table, [name for name, _ in sc.active_weights(terms)])


def profile_columns(scored: DataFrame) -> list[str]:
    return [c for c in scored.columns if c not in ("user", "first_transaction_date", "last_transaction_date")]


def band_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact profile of every numeric feature in the High and Low Risk bands.

    The two date columns are profiled per band in a table of their own;
    both tables are written, and the numeric one is returned.
    """
    scored = scored_features(spark, base_dir)
    profile, date_profile = stats.band_profiles(scored, profile_columns(scored), jobs.DATE_COLUMNS)
    tables = {"band_profile": profile, "band_date_profile": date_profile}
    return jobs.write_tables(spark, tables, job_output(spark, "band_profile")).read_parquet("band_profile")


MONEY_COLUMNS = ("total_volume_usd",) + tuple(feat.usd_column(t) for t in TRANSACTION_TYPES)


def approx_band_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band profile of the money features with approximate quartiles."""
    return stats.approx_band_profile(scored_features(spark, base_dir), MONEY_COLUMNS)


def approx_feature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of money and activity features."""
    table = landed_activity(spark, base_dir)
    return stats.approx_quantiles(table, ("transaction_count",) + MONEY_COLUMNS, (0.25, 0.5, 0.75, 0.9, 0.99))


def score_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.score_overview(credit_scores(spark, base_dir))


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.score_histogram(credit_scores(spark, base_dir))


def risk_bands_3(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.risk_bands_3(credit_scores(spark, base_dir))


def risk_bands_4(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.risk_bands_4(credit_scores(spark, base_dir))


def score_percentile_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.percentile_rank(credit_scores(spark, base_dir))


# ---------------------------------------------------------------- score history


def latest_prior_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.latest_prior_scores(score_history(spark, base_dir))


def score_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.score_change(credit_scores(spark, base_dir), latest_prior_scores(spark, base_dir))


def band_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.band_transitions(score_change(spark, base_dir))


def score_history_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.score_history_by_run(score_history(spark, base_dir))


# ---------------------------------------------------------------- graph


def liquidator_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wallets linked by liquidations (liquidator - liquidated), as components."""
    raw = wallet_txns(spark, base_dir)
    edges = raw.filter(
        (F.col("actionData.type") == "LiquidationCall")
        & F.col("userWallet").isNotNull()
        & F.col("actionData.liquidatorId").isNotNull()
    ).select(F.col("userWallet").alias("src"), F.col("actionData.liquidatorId").alias("dst"))
    comps = graph.component_sizes(graph.connected_components(edges))
    return comps.select(F.col("vertex").alias("wallet"), "component", "size")


# ---------------------------------------------------------------- JSON feed


def feed_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected feed messages with the first failing check as reason (written, then read back).

    Accepted messages are written beside them for ingestion.
    """
    return jobs.route_feed(spark, txn_feed(spark, base_dir), job_output(spark, "feed_validation_quarantine"))


def json_credit_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit scores from raw JSON messages, written as CSV and read back."""
    result = jobs.json_credit_scoring(spark, txn_feed(spark, base_dir), job_output(spark, "json_credit_scoring"))
    return result.scores


# ---------------------------------------------------------------- whole jobs and sinks


def job_output(spark: SparkSession, name: str) -> str:
    """Output folder of a named job under the session's shared output root."""
    return join_path(output_root(spark), name)


def wallet_credit_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole scoring run; returns the scores read back from the written CSV."""
    return jobs.wallet_credit_scoring(spark, wallet_txns(spark, base_dir), job_output(spark, "wallet_credit_scoring"))


def score_analysis_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the report tables; return the overview table as written."""
    root = job_output(spark, "score_analysis_report")
    jobs.score_and_report(spark, scoring_input(wallet_txns(spark, base_dir)), root)
    return jobs.read_report_table(spark, root, "overview")


def report_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the report tables, then read back the three-band summary."""
    root = job_output(spark, "report_roundtrip")
    jobs.score_and_report(spark, scoring_input(wallet_txns(spark, base_dir)), root)
    return jobs.read_report_table(spark, root, "risk_bands_3")


def scores_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the scores as CSV (header, sorted by wallet) and read them back."""
    root = job_output(spark, "scores_csv_roundtrip")
    out = VersionedOutput(spark, root)
    run = out.start_run()
    run.write_csv(credit_scores(spark, base_dir).orderBy("user"), jobs.SCORES_TABLE)
    run.commit()
    return jobs.read_scores(spark, root)


def transactions_dedup_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the deduplicated landed records and return the written table."""
    return jobs.write_deduplicated(spark, wallet_txns(spark, base_dir), job_output(spark, "transactions_dedup"))


RUN_AT = dt.datetime(2023, 8, 1, tzinfo=dt.timezone.utc)


def scores_table_merge(spark: SparkSession, base_dir: str, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """Upsert this run's scores into the current-score table (and log them)."""
    root = job_output(spark, "scores_table_merge")
    return jobs.merge_scores(
        spark,
        credit_scores(spark, base_dir),
        score_history(spark, base_dir),
        run_at,
        root,
        join_path(root, "score_history"),
        model_version=f"ledgerlens-{__version__}",
    )


# ---------------------------------------------------------------- streaming feed


def run_feed_pipeline(spark: SparkSession, base_dir: str, name: str) -> FeedPipeline:
    """Stream the whole feed of ``base_dir`` through a fresh pipeline folder."""
    pipeline = FeedPipeline(spark, join_path(job_output(spark, name), new_run_id()))
    folder, pattern = feed_source(table_path(base_dir, "txn_feed"))
    pipeline.run(folder, pattern)
    return pipeline


INGESTED_COLUMNS = ("id", "updated_at", "user", "type", "original_action", "timestamp", "amount", "assetPriceUSD",
                    "amountUSD", "version", "feed_offset")


def feed_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted feed records ingested by the streaming pipeline (one per id and update)."""
    return run_feed_pipeline(spark, base_dir, "feed_ingest_stream").record_table().select(*INGESTED_COLUMNS)


def streaming_wallet_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-wallet totals kept current by the streaming pipeline."""
    return run_feed_pipeline(spark, base_dir, "streaming_wallet_features").wallet_totals()


def streaming_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily records and USD volume per type, late records in their own day."""
    return run_feed_pipeline(spark, base_dir, "streaming_daily_volume").daily_volume()


def streaming_liquidation_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per liquidation, numbered within its wallet by event time."""
    return run_feed_pipeline(spark, base_dir, "streaming_liquidation_alerts").liquidation_alerts()


def transactions_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed records merged with accepted feed records, latest version per id."""
    feed = run_feed_pipeline(spark, base_dir, "transactions_upsert_feed").record_table()
    merged = dedup.upsert_records(dedup.landed_record_view(wallet_txns(spark, base_dir)), feed)
    out = VersionedOutput(spark, job_output(spark, "transactions_upsert"))
    run = out.start_run()
    run.write_parquet(merged, "transactions")
    run.commit()
    return out.read_parquet("transactions")


def incremental_feature_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored wallet totals kept current with the feed: only wallets with new or changed records are refreshed."""
    totals = lambda activity: feat.wallet_totals(feat.finish_features(activity, None))
    tables = WalletTables(spark, join_path(job_output(spark, "incremental_feature_refresh"), new_run_id()), totals)
    tables.start(dedup.landed_record_view(wallet_txns(spark, base_dir)))
    tables.run(*feed_source(table_path(base_dir, "txn_feed")))
    return tables.results()


# ---------------------------------------------------------------- learned models


# ---------------------------------------------------------------- explanations and flows


def score_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each wallet's score broken into the weighted contribution of every term."""
    return sc.term_contributions(landed_scoring(spark, base_dir)[1])


def reserve_daily_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed reserve and day: tokens deposited or repaid versus borrowed or redeemed."""
    return activity.reserve_daily_flows(latest_records(spark, base_dir), asset_reserves(spark, base_dir))


# ---------------------------------------------------------------- reserves and risk


def reserve_values(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """USD supplied and owed per wallet and listed reserve, written for the job ``name`` and read back."""
    # Movements and prices both read the latest records: keep their few columns once.
    fields = ["type", "poolId", "amount", "assetPriceUSD", "collateralReserveId", "collateralAmount",
              "principalReserveId", "principalAmount"]
    payload = F.struct(*[F.col(f"actionData.{f}").alias(f) for f in fields]).alias("actionData")
    records = reuse(latest_records(spark, base_dir).select("_id", "userWallet", "timestamp", payload))
    values = exposure.wallet_reserve_values(records, asset_reserves(spark, base_dir), reserve_risk(spark, base_dir))
    return jobs.write_tables(spark, {"reserve_values": values}, job_output(spark, name)).read_parquet("reserve_values")


def wallet_health_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each indebted wallet's threshold-weighted collateral over its debt; below 1 it can be liquidated."""
    return exposure.health_factors(reserve_values(spark, base_dir, "wallet_health_factor"))


def liquidation_stress_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reserve and price fall: wallets that become liquidatable, and what they owe."""
    values = reserve_values(spark, base_dir, "liquidation_stress_test")
    return exposure.price_fall_losses(values, asset_reserves(spark, base_dir))


def reserve_utilization_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each listed reserve is lent out at the end of every day."""
    daily = reuse(exposure.daily_reserve_movements(latest_records(spark, base_dir)))
    return exposure.reserve_utilization(daily, asset_reserves(spark, base_dir))


def loan_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loan from its first borrowing until it is repaid or liquidated (written, then read back)."""
    book = loans.loan_book(latest_records(spark, base_dir), asset_reserves(spark, base_dir))
    return jobs.write_tables(spark, {"loans": book}, job_output(spark, "loan_book")).read_parquet("loans")


def loan_outcomes_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per opening month and risk band at that time: loans repaid, liquidated and still open."""
    return loans.outcomes_by_score(loan_book(spark, base_dir), score_history(spark, base_dir))


# ---------------------------------------------------------------- past and recurring runs

MONTHLY_RUNS = [dt.datetime(2023, month, 1, tzinfo=dt.timezone.utc) for month in range(3, 8)]


def score_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly runs of March to July 2023, each from only what was stored by then."""
    return runs.backfill_scores(spark, wallet_txns(spark, base_dir), MONTHLY_RUNS, job_output(spark, "score_backfill"))


def scorecard_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monthly run and risk band: wallets scored, and those liquidated within 30 days.

    The last monthly run is left out: the data end before its 30 days do.
    """
    raw, run_ats = wallet_txns(spark, base_dir), MONTHLY_RUNS[:-1]
    return runs.liquidations_after_scoring(runs.scores_as_of(raw, run_ats), raw, run_ats)


def daily_rescoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the newly arrived feed into the stored records, then score every wallet address.

    The merged records are written, and rejected messages go to the feed pipeline's quarantine.
    """
    return runs.rescore_addresses(spark, transactions_upsert(spark, base_dir), job_output(spark, "daily_rescoring"))


def live_credit_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every wallet address's score after following the whole feed, on the scale of the landed records."""
    root = join_path(job_output(spark, "live_credit_scores"), new_run_id())
    scores = runs.live_scores(spark, wallet_txns(spark, base_dir), root)
    scores.run(*feed_source(table_path(base_dir, "txn_feed")))
    return scores.results().withColumnRenamed("user", "wallet")


def score_drift_by_version(spark: SparkSession, base_dir: str, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """How the score distribution moves from run to run, up to this run's scores."""
    new = credit_scores(spark, base_dir).select(
        F.col("user").alias("wallet"), "credit_score", F.lit(run_at).cast("timestamp").alias("scored_at"),
        F.lit("new").alias("model_version"),
    )
    # A row per run and score, read several times.
    return history.score_drift(reuse(history.run_score_counts(score_history(spark, base_dir).unionByName(new))))
