"""The text operators as named queries: ``(spark, base_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import (
    boilerplate,
    divergence,
    language,
    language_model,
    merge_rounds,
    mixing,
    near_duplicates,
    near_vectors,
    sharding,
    tokenization,
    top_matches,
    toxicity,
    whitening,
)
from ledgerlens.sources.tables import read_table


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"))


def site_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every web page's text without the lines that its host repeats on many pages."""
    return boilerplate.clean_pages(read_table(spark, base_dir, "pages"))


def kd_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and place in it, for 40 shards of near-equal bytes."""
    return sharding.shard_documents(read_table(spark, base_dir, "documents"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text they decode to."""
    return tokenization.token_digests(read_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from those whose language is known."""
    return language.identify_languages(read_table(spark, base_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"))


def top_vector_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    return top_matches.top_matches(read_table(spark, base_dir, "embeddings"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's number of near duplicates, its group, and whether it is the one to keep."""
    return near_vectors.near_vectors(read_table(spark, base_dir, "embeddings"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability under word frequencies and under a hidden Markov model."""
    return language_model.score_texts(read_table(spark, base_dir, "documents"))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each source's words differ from the other sources of its language, and its most unusual words."""
    return divergence.source_divergence(read_table(spark, base_dir, "documents"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's 32 leading components, uncorrelated and with variance 1."""
    return whitening.whitened_components(read_table(spark, base_dir, "embeddings"))


def ranked_token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's count of multilingual tokens, with digests of their ids and of the bytes they decode to."""
    return merge_rounds.ranked_digests(read_table(spark, base_dir, "documents"))
