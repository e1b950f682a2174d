"""Clean and encode a document collection, stage by stage.

Each stage takes (spark, docs, base_dir) and works on all that the stage before
it kept.  ``run`` writes every stage's rows as Parquet and reads them again, so
a stop loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import boilerplate, mixing, near_duplicates, tokenization, toxicity
from ledgerlens.session import reuse
from ledgerlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out the documents that the labelled examples show to be toxic."""
    index = toxicity.fit_toxicity(docs, read_table(spark, base_dir, "labels"))
    return docs.filter(toxicity.toxicity(index, docs, F.col("text")) < toxicity.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave passages that many documents share in one of them; documents with nothing left leave."""
    # A source holds many sites, so a line's share of it says little.
    cleaned = boilerplate.drop_shared_passages(docs, F.col("text"))
    changed = F.col("n_dropped") > 0
    emptied = changed & (F.trim("text") == "")
    # n_chars changes only with the text, so other rows stay exactly as they are.
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("document.n_chars")).cast("long") if "n_chars" in docs.columns else None
    own = {"text": F.col("text"), "n_chars": n_chars}
    return cleaned.filter(~F.coalesce(emptied, F.lit(False))).select(
        *[(own[c] if c in own else F.col(f"document.`{c}`")).alias(c) for c in docs.columns]
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document as often as the target mix of sources takes it."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """doc_id, the document's token ids, their number and digests of both directions."""
    encoded = tokenization.encode_documents(docs)
    ids = F.when(F.col("_ids") != "", F.split("_ids", ",").cast("array<int>")).otherwise(F.array().cast("array<int>"))
    return encoded.select(
        "doc_id", F.col("_n_tokens").alias("n_tokens"), ids.alias("ids"),
        F.sha2("_ids", 256).alias("ids_sha256"), F.sha2("_decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = reuse(stage(spark, docs, base_dir))
    return docs
