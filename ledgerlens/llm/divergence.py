"""How far the sources of a language differ from each other in their words.

Every source has one column of counts over its language's vocabulary.  The
vocabulary is put in an order that lets equal counts stand together, each column is
kept as runs, and two columns are compared run by run: the difference of one pair of
counts times the number of terms that share it.  All arithmetic is on whole numbers,
so results don't depend on how the work was dealt out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import reuse

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
BYTES_AT_ONCE = 4_000_000
ENTRIES_KEPT = 300_000
CELLS_PER_BLOCK = 400_000

# Letters A-Z become lower case, other ASCII characters but letters separate terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()

COUNTS = "lang string, source string, term string, n long, docs long"
VALUES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded length."""
    text, start = text.translate(TERM_BYTES), 0
    while len(text) - start > BYTES_AT_ONCE:
        end = text.find(b" ", start + BYTES_AT_ONCE)
        if end < 0:
            break
        yield text[start:end].split()
        start = end
    yield text[start:].split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per group, added up as far as memory allows.

    Every group also gives a row without term, so that one whose texts have none is known.
    """
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in groups.items():
            terms = pa.array([None, *n], pa.binary()).cast(pa.string())
            counts = [pa.array([0, *n.values()], pa.int64()), pa.array([0, *map(docs.__getitem__, n)], pa.int64())]
            names = [pa.array([x] * len(terms), pa.string()) for x in (lang, source)]
            yield pa.RecordBatch.from_arrays([*names, terms, *counts], ["lang", "source", "term", "n", "docs"])
        groups.clear()

    for batch in batches:
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, text in zip(langs, sources, batch.column("text")):
            n, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            seen: set[bytes] = set()
            for words in _words(text.as_buffer().to_pybytes()):
                n.update(words)
                seen.update(words)
            docs.update(seen)
        if sum(len(n) for n, _ in groups.values()) > ENTRIES_KEPT:
            yield from flush()
    yield from flush()


def vocabulary(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, term, cells): the terms that enough of a language's documents hold, with their count in each source.

    A row without term lists all sources of the language.  A term has at most one cell a source.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    partial = documents.select(*map(empty, ("lang", "source", "text"))).mapInArrow(_count_terms, COUNTS)
    # Dealt out by term once: both sums below stay in place.
    cells = partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = cells.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("cells"))
    return terms.filter(F.col("term").isNull() | (F.col("docs") >= min_documents)).drop("docs")


class Runs:
    """A column of counts as runs of equal values: where each starts, and its share of all counts."""

    def __init__(self, counts: np.ndarray, total: int, terms: int):
        self.starts = np.flatnonzero(np.r_[len(counts) > 0, counts[1:] != counts[:-1]])
        self.counts = counts[self.starts]
        different, place = np.unique(self.counts, return_inverse=True)
        # Plain integers: a billion times a count may pass 64 bits.
        shares = [1 + SCALE * (int(c) + 2) // (total + 2 * terms) for c in different]
        self.shares = np.array(shares, np.int64)[place]


def stretches(a: Runs, b: Runs, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches over which both columns stay the same: their lengths, and the run of each column there."""
    starts = np.union1d(a.starts, b.starts)
    in_a, in_b = (np.searchsorted(x.starts, starts, "right") - 1 for x in (a, b))
    return np.diff(np.r_[starts, terms]), in_a, in_b


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _top_terms(own: Runs, whole: Runs, terms: np.ndarray, top: int) -> list[tuple[str, int]]:
    """The ``top`` terms that a source uses more than its language, largest difference first, then by bytes."""
    lengths, i, j = stretches(own, whole, len(terms))
    p, q = own.shares[i], whole.shares[j]
    value = np.repeat(np.where((own.counts[i] > 0) & (p > q), difference(p, q), -1), lengths)
    places = np.flatnonzero(value >= 0)
    if len(places) > top:
        places = places[value[places] >= np.partition(value[places], -top)[-top]]
    return sorted(((terms[i], int(value[i])) for i in places), key=lambda x: (-x[1], x[0].encode()))[:top]


def _compare_block(kept: pa.Table, listed: pa.Table, top: int) -> pa.Table:
    """What one block of the vocabulary adds to every pair of sources, and each source's top terms in it."""
    names, sizes = listed["source"].to_pylist(), listed["size"].to_pylist()
    lang, size = listed["lang"][0].as_py(), listed["terms"][0].as_py()
    counts = np.zeros((len(kept), len(names)), np.int64)
    if len(kept):
        cells = kept["cells"].combine_chunks()
        held = cells.flatten()
        source = pc.index_in(held.field("source"), pa.array(names, held.field("source").type)).to_numpy(zero_copy_only=False)
        counts[np.repeat(np.arange(len(kept)), cells.value_lengths()), source] = held.field("n")
    terms = np.array(kept["term"].to_pylist(), object)
    # Equal rows stand together; columns with most zeros vary slowest, which leaves the longest runs.
    order = np.lexsort(counts[:, np.argsort((counts == 0).sum(0), kind="stable")].T)
    counts, terms = counts[order], terms[order]

    runs = [Runs(counts[:, i], total, size) for i, total in enumerate(sizes)]
    whole = Runs(counts.sum(1), sum(sizes), size)
    rows = []
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i]):
            lengths, in_a, in_b = stretches(runs[i], runs[j], len(terms))
            value = int((difference(runs[i].shares[in_a], runs[j].shares[in_b]) * lengths).sum())
            rows += [(lang, a, "pair", b, value), (lang, b, "pair", a, value)]
        rows += [(lang, a, "term", term, value) for term, value in _top_terms(runs[i], whole, terms, top)]
    return pa.Table.from_pylist([dict(zip(VALUES.names, row)) for row in rows], VALUES)


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language differs from the others.

    Part ``pair`` has a row for every other source of the language, the most different
    first; part ``term`` the ``top`` terms that the source uses more than its language.
    Null text, language and source count as empty.  A source whose texts hold no kept
    term takes part with counts of 0; a language without kept terms gives pairs of
    value 0.  Repeated rows are separate documents.  Since every pair of sources is a
    row of the result, a language's list of sources is taken to fit one task.
    """
    kept = reuse(vocabulary(documents, min_documents))
    cells = kept.select("lang", F.explode("cells").alias("_c")).select("lang", "_c.source", "_c.n")
    languages = kept.groupBy("lang").agg(F.count("term").alias("terms"))
    sources = reuse(cells.groupBy("lang", "source").agg(F.sum("n").alias("size")).join(languages, "lang"))
    most = sources.groupBy("lang").agg((F.count(F.lit(1)) * F.max("terms")).alias("_cells")).agg(F.max("_cells")).first()[0]
    blocks = max(1, math.ceil((most or 0) / CELLS_PER_BLOCK))

    dealt = kept.filter(F.col("term").isNotNull()).withColumn("_block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
    lists = sources.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    compared = (
        dealt.groupBy("lang", "_block")
        .cogroup(lists.groupBy("lang", "_block"))
        .applyInArrow(lambda left, right: _compare_block(left, right, top), "lang string, source string, part string, item string, value long")
    )
    # A pair adds up over all blocks; a term is in one block only.
    values = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    in_order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = values.withColumn("rank", F.row_number().over(in_order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top))
