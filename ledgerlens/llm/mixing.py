"""Mix sources to target weights, by words.

Each source gets a share of the mix in proportion to its weight, but never
more than a few times its own size; what a capped source cannot give is
shared among the others.  Documents are taken in a repeatable random order
until the source's budget is used up, starting again when it runs out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.ordering import running_totals
from ledgerlens.session import reuse

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    Sources in code-point order, null last, take ``weights`` in turn.  Sorted by
    how soon they reach their cap, the sources before a point are capped and the
    rest share what is left at one level per weight; the highest such level is
    the one where nobody exceeds the cap.  Works on one row per source, so one
    task holds it.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(by_name)
    capped = sizes.withColumn("_place", place).withColumn(
        "_weight", F.element_at(cycle, ((F.col("_place") - 1) % len(weights) + 1).cast("int"))
    ).withColumn("_cap", F.col("source_size") * float(max_repeats))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), "_place")
    used = F.coalesce(F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    wanted = F.sum("source_size").over(everything) * float(share)
    level = capped.withColumn("_level", (wanted - used) / open_weight)
    target = F.least(F.col("_cap"), F.col("_weight") * F.max("_level").over(everything))
    return level.select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken): the words the mix takes of each document.

    ``documents`` has doc_id, text and source; other columns are ignored.  Every
    row is returned.  A document's ``taken`` is its size times the source's whole
    passes, plus its part of the last pass; the one document across the budget
    gives just the words that fit, so a source's ``taken`` adds up to its rounded
    target.  Null or empty texts have size 0 and give nothing.  Rows with equal
    doc_id are separate documents.  No rows give no rows.
    """
    sized = reuse(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats)

    # A null source is a group of its own, so joins use a name that is never null.
    named = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    placed = running_totals(sized.withColumn("_group", named), "_group", ["doc_id", "size"], F.col("size"), "_before", seed)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    rest = budget - passes * F.col("source_size") - F.col("_before")
    taken = F.col("size") * passes + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.join(targets.withColumn("_group", named).drop("source"), "_group").select(
        "doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with its own columns.

    ``taken / size`` is rounded to whole copies, because a training set wants whole
    texts.  Texts without words leave.  doc_id must tell documents apart; rows that
    repeat a doc_id share the copies of the first by size.
    """
    copies = F.round(F.try_divide("taken", "size")).cast("int")
    plan = (
        mix_sources(documents, **options)
        .filter(F.col("size") > 0)
        .groupBy("doc_id", "source", "size")
        .agg(F.max(copies).alias("_copies"))
        .select(F.struct("doc_id", "source", "size").alias("_of"), "_copies")
    )
    of = F.struct(F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size"))
    return (
        documents.withColumn("_of", of)
        .join(plan.filter("_copies > 0"), "_of")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*[F.col(f"`{c}`") for c in documents.columns])
    )
