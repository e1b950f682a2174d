"""A hidden Markov language model, learned from and applied to whole texts.

Every token is given off by a latent state, which moves on from token to token.
A state chooses a word class (a short word itself, or the ending of a longer
one), and within its class a word comes up by its frequency in the corpus.  So
states can stand for languages or kinds of text, the model has a fixed size, and
word counts cover every word of the corpus.

Texts are packed into chunks with a dictionary each.  Counts are added up over
all chunks' dictionaries and brought back to them, instead of joining every
token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.language import held_out
from ledgerlens.llm.words import mix, words
from ledgerlens.session import reuse

STATES = 8
CLASSES = 1 << 15
ROUNDS = 2
SAMPLE_ROUNDS = 30
SAMPLE_RUNS = 4000
RUN = 128
TOKENS_PER_CHUNK = 1_000_000
UNSEEN = 0.1
PRIOR = 20.0
END = np.uint64(1)


def tokens(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and classes of a text's words and of the end after them."""
    found, low, starts, ends = words(text)
    tail = np.zeros(len(found), np.uint64)
    for back in range(1, 4):
        inside = ends - back >= starts
        tail = tail * np.uint64(257) + np.where(inside, low[ends - back] + np.uint64(1), np.uint64(0))
    tail = tail * np.uint64(2) + (ends - starts > 3)
    kind = mix(tail) % np.uint64(CLASSES - 1) + np.uint64(1)
    return np.r_[found, END], np.r_[kind, np.uint64(0)].astype(np.int32)


def _pack(documents: DataFrame) -> DataFrame:
    """Chunks of texts: their token numbers, and a dictionary (words, classes, training counts)."""

    def packed(rows: list[tuple]) -> dict:
        found, inverse = np.unique(np.concatenate([r[2] for r in rows]), return_inverse=True)
        kinds = np.zeros(len(found), np.int32)
        kinds[inverse] = np.concatenate([r[3] for r in rows])
        lengths = np.array([len(r[2]) for r in rows])
        learns = np.repeat(np.array([not r[1] for r in rows]), lengths)
        return {
            "docs": [r[0] for r in rows], "held_out": [bool(r[1]) for r in rows], "lengths": lengths.tolist(),
            "tokens": inverse.astype(np.int32).tobytes(), "words": found.astype(np.int64),
            "kinds": kinds, "counts": np.bincount(inverse[learns], minlength=len(found)),
        }

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for batch in batches:
            ids = [None if pd.isna(x) else int(x) for x in batch["doc_id"]]
            for doc, out, text in zip(ids, batch["held_out"], batch["text"]):
                rows.append((doc, out, *tokens(text)))
                size += len(rows[-1][2])
                if size >= TOKENS_PER_CHUNK:
                    yield pd.DataFrame([packed(rows)])
                    rows, size = [], 0
        if rows:
            yield pd.DataFrame([packed(rows)])

    kinds = "docs array<long>, held_out array<boolean>, lengths array<int>, tokens binary, words array<long>, kinds array<int>, counts array<long>"
    return documents.mapInPandas(pack, kinds).withColumn("chunk", F.monotonically_increasing_id())


class StateModel:
    """Start, transition and class probabilities, with their expected counts from texts."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def first(cls, classes: np.ndarray, states: int = STATES) -> StateModel:
        """States that differ by chance around the corpus' class probabilities."""
        noise = np.exp(np.random.default_rng(7).standard_normal((len(classes), states)))
        emit = classes[:, None] * noise
        stay = np.eye(states) * 0.9 + 0.1 / states
        return cls(np.full(states, 1 / states), stay, emit / emit.sum(0))

    def expect(self, runs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Baum-Welch counts: a row for each class, then one for each state left and one for starts.

        ``runs`` has a row of classes for each run, filled up after its length.
        """
        n, steps = runs.shape
        forward = np.empty((steps, n, len(self.start)))
        scale = np.ones((steps, n))
        for t in range(steps):
            now = (forward[t - 1] @ self.move if t else self.start) * self.emit[runs[:, t]]
            scale[t] = now.sum(1)
            forward[t] = now / scale[t][:, None]
        counts = np.zeros((len(self.emit) + len(self.start) + 1, len(self.start)))
        moves = np.zeros_like(self.move)
        back = np.ones((n, len(self.start)))
        for t in range(steps - 1, -1, -1):
            here = t < lengths
            share = forward[t] * back * here[:, None]
            forward[t] = share  # from here on, each state's share of the token
            if t:
                ahead = self.emit[runs[:, t]] * back / scale[t][:, None]
                before = forward[t - 1] * here[:, None]
                moves += self.move * (before.T @ ahead)
                back = np.where(here[:, None], ahead @ self.move.T, 1.0)
        kinds = runs.T.ravel()
        for k in range(len(self.start)):
            counts[: len(self.emit), k] = np.bincount(kinds, forward[:, :, k].ravel(), len(self.emit))
        counts[len(self.emit) : -1] = moves
        counts[-1] = forward[0].sum(0)
        return counts

    def learned(self, counts: np.ndarray, classes: np.ndarray) -> StateModel:
        """The model that fits the counts best, drawn a little towards the corpus' class probabilities."""
        emit = counts[: len(self.emit)] + PRIOR * classes[:, None]
        move, start = counts[len(self.emit) : -1] + 0.1, counts[-1] + 0.1
        return StateModel(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def log_likelihoods(self, kinds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 probability of each text's classes, by the scaled forward recursion over its whole length."""
        order = np.argsort(-lengths, kind="stable")
        begins = (np.cumsum(lengths) - lengths)[order]
        longest = lengths[order]
        total = np.zeros(len(lengths))
        state = np.tile(self.start, (len(lengths), 1))
        active = np.searchsorted(-longest, -np.arange(1, longest[0] + 1), side="right") if len(lengths) else []
        for t, n in enumerate(active):
            state = (state[:n] @ self.move if t else state) * self.emit[kinds[begins[:n] + t]]
            scale = state.sum(1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(lengths))
        out[order] = total
        return out


def training_runs(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Classes of a chunk's training texts in runs of bounded length, with the runs' lengths."""
    kinds = np.asarray(row["kinds"])[np.frombuffer(row["tokens"], np.int32)]
    lengths = np.asarray(row["lengths"])
    begins = np.cumsum(lengths) - lengths
    learns = ~np.asarray(row["held_out"], bool)
    pieces = -(-lengths[learns] // RUN)
    offset = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * RUN
    size = np.minimum(RUN, np.repeat(lengths[learns], pieces) - offset)
    at = (np.repeat(begins[learns], pieces) + offset)[:, None] + np.arange(RUN)
    return kinds[np.minimum(at, max(0, len(kinds) - 1))], size


def _train(chunks: DataFrame, classes: np.ndarray, rounds: int) -> StateModel:
    """Settle the states on a bounded sample first, then learn them from every training text."""
    model = StateModel.first(classes)
    for row in chunks.select("tokens", "kinds", "lengths", "held_out").limit(1).toPandas().iloc:
        runs, size = training_runs(row)
        some = np.random.default_rng(1).permutation(len(runs))[:SAMPLE_RUNS]
        for _ in range(SAMPLE_ROUNDS if len(some) else 0):
            model = model.learned(model.expect(runs[some], size[some]), classes)

    names = [f"s{k}" for k in range(len(model.start))]
    kinds = "symbol int, " + ", ".join(f"{c} double" for c in names)
    for _ in range(rounds):
        shared = chunks.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            counts = 0.0
            for batch in batches:
                for row in batch.iloc:
                    runs, size = training_runs(row)
                    for i in range(0, len(runs), 2048):
                        counts = counts + shared.value.expect(runs[i : i + 2048], size[i : i + 2048])
            if isinstance(counts, np.ndarray):
                some = np.flatnonzero(counts.any(1))
                yield pd.DataFrame(counts[some], columns=names).assign(symbol=some)

        sums = chunks.select("tokens", "kinds", "lengths", "held_out").mapInPandas(expect, kinds)
        found = sums.groupBy("symbol").agg(*[F.sum(c).alias(c) for c in names]).toPandas()
        counts = np.zeros((len(classes) + len(names) + 1, len(names)))
        counts[found["symbol"]] = found[names]
        model = model.learned(counts, classes)
    return model


def score_texts(documents: DataFrame, parts: int = 10, part: int = 0, rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for documents (doc_id, text).

    A text's tokens are its words and one end; null counts as empty.  ``base_score``
    is the log10 probability with tokens drawn by their training frequency, and
    ``score`` that of the hidden Markov model.  Both leave room for unseen words.
    Every row is returned, repeated rows too.
    """
    rows = documents.select("doc_id", "text", held_out(F.col("doc_id"), parts, part).alias("held_out"))
    chunks = reuse(_pack(rows))
    entries = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "kinds", "counts")).alias("at", "e"))
    entries = entries.select("chunk", "at", F.col("e.words").alias("word"), F.col("e.kinds").alias("kind"), F.col("e.counts").alias("n"))
    counts = reuse(entries.groupBy("word").agg(F.sum("n").alias("c"), F.min("kind").alias("kind")).filter("c > 0"))
    sums = counts.groupBy("kind").agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("v")).toPandas()
    n, v = int(sums["c"].sum()), int(sums["v"].sum())
    room = n + UNSEEN * (v + 1)
    # Each class has room for one unseen word, so a word's share of its class adds up to 1.
    mass = np.full(CLASSES, UNSEEN)
    mass[sums["kind"].to_numpy(int)] += sums["c"] + UNSEEN * sums["v"]
    model = _train(chunks, mass / mass.sum(), rounds)
    shared = documents.sparkSession.sparkContext.broadcast((model, np.log10(mass / room)))

    known = entries.select("chunk", "at", "word").join(counts.select("word", "c"), "word")
    known = known.groupBy("chunk").agg(F.collect_list("at").alias("at"), F.collect_list("c").alias("c"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, log_mass = shared.value
        for batch in batches:
            for row in batch.iloc:
                token, kinds = np.frombuffer(row["tokens"], np.int32), np.asarray(row["kinds"])
                count = np.zeros(len(kinds))
                if row["at"] is not None:
                    count[np.asarray(row["at"], int)] = row["c"]
                lengths = np.asarray(row["lengths"], np.int64)
                begins = np.cumsum(lengths) - lengths
                base = np.log10((count + UNSEEN) / room)
                total = lambda x: np.add.reduceat(x[token], begins)
                hidden = model.log_likelihoods(kinds[token], lengths)
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row["docs"]], dtype="Int64"),
                    "held_out": row["held_out"], "n_tokens": lengths, "n_known": total((count > 0).astype(np.int64)),
                    "base_score": total(base), "score": total(base - log_mass[kinds]) + hidden,
                })

    payload = chunks.select("chunk", "docs", "held_out", "lengths", "tokens", "kinds").join(known, "chunk", "left")
    scored = payload.drop("chunk").mapInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
