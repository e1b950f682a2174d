"""Language identification by prediction by partial matching.

For each language a tree of byte contexts counts which byte follows.  A byte
seen after its context costs its share there; one never seen costs an escape
and is looked for after the next shorter context.  With the counts frozen, a
text's exact code length is a sum of table entries, and the language with the
shortest code is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 3
TEXTS_PER_LANGUAGE = 300
LEAST_COUNT = 3
POSITIONS_AT_ONCE = 1 << 18


@dataclass
class ContextTrees:
    """Frozen code lengths in bits: ``costs[state, symbol, language]``."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol; 0 stands before a text, 1 for bytes never learned
    width: int
    states: np.ndarray  # the last ORDER symbols as one number -> the longest learned context
    costs: np.ndarray

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language's tree needs for ``text``."""
        total = np.zeros(len(self.languages))
        line = np.concatenate([np.zeros(ORDER, np.int64), self.symbols[np.frombuffer(text, np.uint8)]])
        for start in range(0, len(text), POSITIONS_AT_ONCE):
            part = line[start : start + POSITIONS_AT_ONCE + ORDER]
            context = np.zeros(len(part) - ORDER, np.int64)
            for i in range(ORDER):
                context = context * self.width + part[i : i + len(context)]
            at = self.states[context].astype(np.int64) * self.width + part[ORDER:]
            total += self.costs.take(at, axis=0).sum(axis=0, dtype=np.float64)
        return total

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and its probability with equal priors; ``und`` and 0 without any letter."""
        if not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        bits = self.code_lengths(text.encode("utf-8", "surrogatepass"))
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum())


def learn_trees(texts: dict[str, list[str]], least_count: int = LEAST_COUNT) -> ContextTrees:
    """Trees of contexts of up to three bytes from sample texts by language."""
    languages = sorted(texts)
    raw = {k: [t.encode("utf-8", "surrogatepass") for t in texts[k]] for k in languages}
    seen = np.unique(np.frombuffer(b"".join(b for k in languages for b in raw[k]), np.uint8))
    symbols = np.ones(256, np.int64)
    symbols[seen] = np.arange(2, len(seen) + 2)
    width = len(seen) + 2
    lines = [
        np.concatenate([x for b in raw[k] for x in (np.zeros(ORDER, np.int64), symbols[np.frombuffer(b, np.uint8)])] or [np.zeros(ORDER, np.int64)])
        for k in languages
    ]

    # A context is its symbols as one number plus an offset for its order, so shorter ones come first.
    def contexts(line: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        after = line[ORDER:]
        number = np.zeros(len(after), np.int64)
        for i in range(ORDER - order, ORDER):
            number = number * width + line[i : i + len(after)]
        real = after > 0
        return number[real], after[real]

    levels = []
    for order in range(ORDER + 1):
        found = [np.unique(contexts(line, order)[0], return_counts=True) for line in lines]
        common = [n[c >= least_count] for n, c in found] if order > 1 else [n for n, _ in found]
        levels.append(np.unique(np.concatenate(common)) if order else np.zeros(1, np.int64))
    begins = np.cumsum([0, *map(len, levels)])
    costs = np.zeros((begins[-1], width, len(languages)), np.float32)
    shorter = np.full((1, width, len(languages)), np.log2(width), np.float32)
    for order, level in enumerate(levels):
        if order:
            suffix = level % width ** (order - 1)
            parent = np.searchsorted(levels[order - 1], suffix)
            parent = np.minimum(parent, len(levels[order - 1]) - 1)
            known = levels[order - 1][parent] == suffix
            shorter = costs[np.where(known, begins[order - 1] + parent, 0)]
        here = costs[begins[order] : begins[order + 1]]
        for k, line in enumerate(lines):
            number, after = contexts(line, order)
            row = np.minimum(np.searchsorted(level, number), len(level) - 1)
            kept = level[row] == number
            counts = np.bincount(row[kept] * width + after[kept], minlength=len(level) * width).reshape(-1, width)
            total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                found = -np.log2(counts / (total + kinds))
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0) + shorter[..., k]
            here[..., k] = np.where(counts > 0, found, escape)

    states = np.zeros(width**ORDER, np.int32)
    every = np.arange(width**ORDER)
    for order in range(1, ORDER + 1):
        number = every % width**order
        row = np.minimum(np.searchsorted(levels[order], number), len(levels[order]) - 1)
        hit = levels[order][row] == number
        states[hit] = (begins[order] + row)[hit]
    return ContextTrees(languages, symbols, width, states, costs.reshape(-1, len(languages)))


def sample_texts(documents: DataFrame, most: int = TEXTS_PER_LANGUAGE) -> dict[str, list[str]]:
    """Up to ``most`` whole texts of each language, chosen by a hash of doc_id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = documents.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    chosen = known.select("doc_id", "lang").withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= most)
    texts: dict[str, list[str]] = {}
    # At most ``most`` ids a language, so the join's small side is bounded.
    ids = F.broadcast(chosen.select("doc_id").distinct())
    for row in known.select("doc_id", "lang", "text").join(ids, "doc_id").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return texts


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept out of learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def identify_languages(documents: DataFrame, parts: int = 3, part: int = 1, most: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for documents (doc_id, text, lang).

    Learns from a sample of ``most`` texts a language, of the rows that are not held
    out, and reads every text whole.  ``score`` is the chosen language's probability.
    Texts that are null or have no letter get ``und`` and 0, and so does every text
    if no language is known.  Ties go to the language first by name.  Every row is
    returned, repeated rows too.
    """
    own = documents.select("doc_id", "text", "lang", held_out(F.col("doc_id"), parts, part).alias("held_out"))
    texts = sample_texts(own.filter(~F.col("held_out")), most)
    if not texts:
        return own.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    trees = documents.sparkSession.sparkContext.broadcast(learn_trees(texts))

    @F.pandas_udf("lang_pred string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([trees.value.classify(t) for t in batch], columns=["lang_pred", "score"])

    return own.select("doc_id", "held_out", classify(F.col("text")).alias("_c")).select("doc_id", "held_out", "_c.*")
