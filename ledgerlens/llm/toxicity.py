"""Toxicity by the nearest labelled examples.

Texts become TF-IDF vectors over the words, and beginnings of words, that tell
toxic examples from others.  The examples with the highest cosine vote, each
with its cosine as weight, and a curve fitted on the examples themselves turns
the vote into a probability.  The examples lie in blocks with each term's
largest weight, so a search opens only blocks that can still hold a neighbour.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.language import held_out

EXAMPLES_PER_CLASS = 4000
TERMS = 512
NEIGHBOURS = 15
BLOCK = 64
EVIDENCE = 20.0
BEGINNING = 4
THRESHOLD = 0.7


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, without outer punctuation."""
    return [w.strip(b".,;:!?\"'()[]") for w in (text or "").encode("utf-8", "surrogatepass").lower().split()]


def beginning(word: bytes) -> bytes | None:
    """The first letters of a longer word, marked as such: compounds share them."""
    start = word.decode("utf-8", "replace")[: BEGINNING + 1]
    return start[:BEGINNING].encode("utf-8", "surrogatepass") + b"*" if len(start) > BEGINNING else None


def term_counts(text: str | None, terms: dict[bytes, int] | None = None) -> Counter:
    """How often each term occurs; with ``terms``, only those, by number."""
    words = Counter(words_of(text))
    found: Counter = Counter()
    for word, n in words.items():
        for term in (word, beginning(word)):
            if term is not None and (terms is None or term in terms):
                found[term if terms is None else terms[term]] += n
    return found


@dataclass
class ToxicityIndex:
    """The examples, their votes and the curve from vote to probability."""

    terms: dict[bytes, int]
    idf: np.ndarray
    vectors: np.ndarray  # examples by terms, of length 1, in blocks
    toxic: np.ndarray
    ids: np.ndarray
    curve: tuple[float, float] = (0.0, 0.0)
    highest: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        blocks = [self.vectors[i : i + BLOCK].max(0) for i in range(0, len(self.vectors), BLOCK)]
        self.highest = np.array(blocks, np.float32).reshape(len(blocks), len(self.terms))

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        at = np.fromiter(counts, np.int64, len(counts))
        weight = (1 + np.log(np.fromiter(counts.values(), np.float64, len(counts)))) * self.idf[at]
        return at, weight / np.sqrt((weight**2).sum())

    def nearest(self, at: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the k most similar examples, exactly; ties go to the earlier example."""
        bounds = self.highest[:, at] @ weight
        best, scores = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) >= k and bounds[block] < scores[-1] - 1e-6:
                break
            start = block * BLOCK
            cosine = self.vectors[start : start + BLOCK, at] @ weight
            near = np.flatnonzero(cosine > 0)
            near = near[near + start != leave_out]
            best, scores = np.concatenate([best, near + start]), np.concatenate([scores, cosine[near]])
            order = np.lexsort((best, -scores))[:k]
            best, scores = best[order], scores[order]
        return best, scores

    def vote(self, counts: Counter, leave_out: int = -1) -> float:
        """The neighbours' toxic share by cosine; a text without any term gets 0."""
        if not counts:
            return 0.0
        best, cosine = self.nearest(*self.vector(counts), leave_out=leave_out)
        # One vote of weight 1 for a harmless text keeps thin evidence from deciding.
        return float((cosine * self.toxic[best]).sum() / (cosine.sum() + 1))

    def score(self, text: str | None) -> float:
        a, b = self.curve
        return float(1 / (1 + np.exp(-(a * self.vote(term_counts(text, self.terms)) + b))))

    def evidence(self, text: str | None) -> list[tuple[int, float]]:
        """doc_id and cosine of the examples that decide a text's score."""
        counts = term_counts(text, self.terms)
        if not counts:
            return []
        best, cosine = self.nearest(*self.vector(counts))
        return [(int(self.ids[i]), float(c)) for i, c in zip(best, cosine)]


def _curve(votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the vote, by Newton steps with a small penalty."""
    x = np.stack([votes, np.ones_like(votes)], 1)
    beta = np.zeros(2)
    penalty = np.diag([0.01, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weights * (toxic - p)) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def _telling_terms(examples: DataFrame, per_class: dict[int, int]) -> list[bytes]:
    """The terms most clearly tied to toxic examples, by the log-likelihood ratio of their document counts."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[toxic].update(term_counts(text).keys())
            terms = list(counts[0].keys() | counts[1].keys())
            yield pd.DataFrame({"term": terms, "clean": [counts[0][t] for t in terms], "bad": [counts[1][t] for t in terms]})

    n0, n1 = (float(max(1, per_class.get(c, 0))) for c in (0, 1))
    sums = examples.select("text", "toxic").mapInPandas(spread, "term binary, clean long, bad long")
    sums = sums.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad"))
    both = (F.col("clean") + F.col("bad")) / (n0 + n1)
    ratio = sum(2 * F.col(c) * F.log(F.greatest(F.col(c), F.lit(1)) / (n * both)) for c, n in (("clean", n0), ("bad", n1)))
    telling = sums.filter((F.col("bad") / n1 > 4 * F.col("clean") / n0) & (F.length("term") > 0)).withColumn("_ratio", ratio)
    best = telling.filter(F.col("_ratio") > EVIDENCE).orderBy(F.desc("_ratio"), "term").limit(TERMS)
    return [bytes(r["term"]) for r in best.select("term").collect()]


def _document_counts(documents: DataFrame, terms: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """In how many of all documents each term occurs, and how many there are."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[list(term_counts(text, terms))] += 1
            seen[-1] += len(batch)
        yield pd.DataFrame({"term": np.arange(len(seen)), "n": seen})

    found = np.zeros(len(terms) + 1, np.int64)
    for row in documents.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        found[row[0]] = row[1]
    return found[:-1], int(found[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, parts: int = 3, part: int = 1, most: int = EXAMPLES_PER_CLASS) -> ToxicityIndex:
    """Learn from up to ``most`` examples of each class, chosen by a hash of doc_id, that are not held out.

    Document frequencies come from all documents.  Null labels don't count; a
    document with several labels is toxic if one says so.
    """
    known = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), parts, part))
    known = known.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    rates = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = [known.filter(F.col("toxic") == c).orderBy(*order).limit(most) for c in (0, 1)]
    # At most ``most`` ids a class, so the join's small side is bounded.
    examples = documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").persist()
    per_class = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    terms = {t: i for i, t in enumerate(_telling_terms(examples, per_class))}

    df, n = _document_counts(documents, terms)
    index = ToxicityIndex(terms, np.log((n + 1) / (df + 1)) + 1, np.zeros((0, len(terms)), np.float32), np.zeros(0), np.zeros(0, np.int64))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [term_counts(t, terms) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "at": [list(c) for c in found], "n": [list(c.values()) for c in found]})

    rows = examples.mapInPandas(counted, "doc_id long, toxic int, at array<int>, n array<int>").collect()
    examples.unpersist()
    # Examples with the same leading term share blocks, which keeps the blocks' bounds low.
    rows = sorted(rows, key=lambda r: (sorted(r["at"]), r["doc_id"]))
    full = [r for r in rows if r["at"]]
    vectors = np.zeros((len(full), len(terms)), np.float32)
    for i, r in enumerate(full):
        at, weight = index.vector(Counter(dict(zip(r["at"], r["n"]))))
        vectors[i, at] = weight
    index = ToxicityIndex(terms, index.idf, vectors, np.array([r["toxic"] for r in full], float), np.array([r["doc_id"] for r in full], np.int64))
    votes = [index.vote(Counter(dict(zip(r["at"], r["n"]))), i) for i, r in enumerate(full)] + [0.0] * (len(rows) - len(full))
    toxic = np.array([r["toxic"] for r in full] + [r["toxic"] for r in rows if not r["at"]], float)
    # Both classes are sampled up to the same size; weights restore their true rates.
    weight = [rates.get(c, 0) / max(1, per_class.get(c, 0)) for c in (0, 1)]
    index.curve = _curve(np.array(votes), toxic, np.where(toxic > 0, weight[1], weight[0])) if rows else (0.0, 0.0)
    return index


def toxicity(index: ToxicityIndex, documents: DataFrame, text: Column) -> Column:
    """The probability that ``text`` is toxic; null and empty texts get that of texts without any evidence."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(t) for t in batch], dtype="float64")

    return score(text)


def score_toxicity(documents: DataFrame, labels: DataFrame, parts: int = 3, part: int = 1) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document, repeated rows too.

    Without any label the score is 0.5 for all.
    """
    index = fit_toxicity(documents, labels, parts, part)
    scored = documents.select("doc_id", held_out(F.col("doc_id"), parts, part).alias("held_out"), toxicity(index, documents, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
