"""Byte-level BPE with a file of ranked tokens, many words at a time.

Words of similar length stand as rows of one padded matrix.  In each round every
row merges its leftmost pair of lowest rank, found by one hashed look-up for all
rows, and closes the gap.  Only words not met before are encoded this way, so the
matrices stay small beside the texts.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RANKS = "byte_bpe_multi_50k.tiktoken"
# How texts are cut before merging: contractions, letters, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WORDS_KEPT = 500_000
CHARACTERS_AT_ONCE = 1_000_000
CELLS_PER_MATRIX = 1 << 20
LONGEST_ROW = 1_024
ID_BITS = 20
NO_TOKEN = (1 << ID_BITS) - 1
NO_PAIR = np.int64(1 << 40)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Open-addressing hash table from two neighbouring tokens to the token they merge into."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_PAIR, np.int64)
        slot = self._slot(keys)
        while len(keys):
            taken = self.keys[slot] >= 0
            _, first = np.unique(np.where(taken, -1 - np.arange(len(slot)), slot), return_index=True)
            placed = np.zeros(len(slot), bool)
            placed[first] = True
            placed &= ~taken
            self.keys[slot[placed]], self.values[slot[placed]] = keys[placed], values[placed]
            keys, values, slot = keys[~placed], values[~placed], self._next(slot[~placed])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * SPREAD) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & ((1 << self.bits) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, NO_PAIR where there is none."""
        keys = (left << ID_BITS | right).ravel()
        slot = self._slot(keys)
        found = np.full(len(keys), NO_PAIR, np.int64)
        open_ = np.arange(len(keys))
        while len(open_):
            there = self.keys[slot]
            hit = there == keys[open_]
            found[open_[hit]] = self.values[slot[hit]]
            on = ~hit & (there >= 0)
            open_, slot = open_[on], self._next(slot[on])
        return found.reshape(left.shape)


class RankedBpe:
    """Encodes and decodes with a file of base64 tokens and their ranks; a token's rank is its id."""

    def __init__(self, path: str, words_kept: int = WORDS_KEPT):
        with open(path, "rb") as file:
            self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.bytes_of = {i: token for token, i in self.ids.items()}
        self.text_of = {i: str(i) for i in self.bytes_of}
        self.first = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        pairs = [
            (self.ids[token[:cut]] << ID_BITS | self.ids[token[cut:]], i)
            for token, i in self.ids.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ids and token[cut:] in self.ids
        ]
        self.pairs = PairTable(*np.array(pairs, np.int64).T)
        self.pieces = regex.compile(PATTERN).findall
        self.border = regex.compile(r"(?<=\S) (?=\S)").search
        self.words_kept = words_kept
        self.known: dict[str, str] = {}
        self.altered: dict[str, bytes] = {}

    # ------------------------------------------------------------ merging

    def _merge_rows(self, words: list[bytes], width: int) -> list[list[int]]:
        """Token ids of words of at most ``width`` bytes."""
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        sizes = np.array([len(w) for w in words])
        tokens = np.where(np.arange(width) < sizes[:, None], self.first[raw], NO_TOKEN)
        # Two spare columns keep every shift and every right neighbour inside the matrix.
        tokens = np.pad(tokens, ((0, 0), (0, 2)), constant_values=NO_TOKEN)
        merged = np.pad(self.pairs.find(tokens[:, :-1], tokens[:, 1:]), ((0, 0), (0, 1)), constant_values=NO_PAIR)
        found: list[list[int]] = [[]] * len(words)
        left = np.arange(len(words))
        while len(left):
            at = merged.argmin(1)
            rows = np.arange(len(left))
            best = merged[rows, at]
            done = best == NO_PAIR
            for word, row in zip(left[done], tokens[done].tolist()):
                found[word] = row[: row.index(NO_TOKEN)]
            going = ~done
            left, tokens, merged, at, best = left[going], tokens[going], merged[going], at[going], best[going]
            if not len(left):
                break
            rows, columns = np.arange(len(left)), np.arange(tokens.shape[1] - 1)
            tokens[rows, at] = best
            keep = columns + (columns > at[:, None])
            tokens = np.take_along_axis(tokens, keep, 1)
            merged = np.take_along_axis(merged, keep, 1)
            tokens = np.pad(tokens, ((0, 0), (0, 1)), constant_values=NO_TOKEN)
            merged = np.pad(merged, ((0, 0), (0, 1)), constant_values=NO_PAIR)
            merged[rows, at] = self.pairs.find(tokens[rows, at], tokens[rows, at + 1])
            before = rows[at > 0]
            merged[before, at[before] - 1] = self.pairs.find(tokens[before, at[before] - 1], tokens[before, at[before]])
        return found

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges for one very long word, with a queue in place of whole rounds."""
        token: list[int | None] = self.first[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(token):
                a, b = token[i], token[after[i]]
                rank = self.ids.get(self.bytes_of[a] + self.bytes_of[b])
                if rank is not None:
                    heapq.heappush(queue, (rank, i, a, b))

        for i in range(len(token) - 1):
            offer(i)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if token[i] != a or j >= len(token) or token[j] != b:
                continue
            token[i], token[j], after[i] = rank, None, after[j]
            if after[j] < len(token):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [t for t in token if t is not None]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word; a word that is a token stays whole."""
        found = [[self.ids[w]] if w in self.ids else [] for w in words]
        rest = sorted([i for i, ids in enumerate(found) if not ids and words[i]], key=lambda i: len(words[i]))
        start = 0
        while start < len(rest):
            # One bucket: lengths within a quarter of its shortest, and a bounded matrix.
            most = len(words[rest[start]]) * 5 // 4
            if most > LONGEST_ROW:
                found[rest[start]] = self._merge_long(words[rest[start]])
                start += 1
                continue
            end = start
            while end < len(rest) and len(words[rest[end]]) <= most and (end - start) * most < CELLS_PER_MATRIX:
                end += 1
            bucket = [words[i] for i in rest[start:end]]
            for i, ids in zip(rest[start:end], self._merge_rows(bucket, len(bucket[-1]))):
                found[i] = ids
            start = end
        return found

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    # ------------------------------------------------------------ texts

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of each word, and what they decode to where that isn't the word."""
        new = list(words.difference(self.known))
        if len(self.known) + len(new) > self.words_kept:
            self.known = {w: self.known[w] for w in words & self.known.keys()}
            self.altered = {w: b for w, b in self.altered.items() if w in self.known}
        raw = [w.encode("utf-8", "surrogatepass") for w in new]
        text = self.text_of.__getitem__
        for word, own, ids in zip(new, raw, self.encode_words(raw)):
            self.known[word] = ",".join(map(text, ids))
            decoded = self.decode(ids)
            if decoded != own:
                self.altered[word] = decoded

    def _parts(self, text: str) -> Iterator[str]:
        """A text in parts of bounded length where it has spaces; a word never goes on past a space after a sign."""
        start = 0
        while len(text) - start > CHARACTERS_AT_ONCE:
            border = self.border(text, start + CHARACTERS_AT_ONCE)
            if border is None:
                break
            yield text[start : border.start()]
            start = border.start()
        yield text[start:] if start else text

    def encode_texts(self, texts: Iterable[str | None]) -> Iterator[tuple[int, str, bytes]]:
        """(text number, ids as decimal text with commas, the bytes they decode to) of every part of every text.

        Parts of a text come in order; null is empty.
        """
        group: list[tuple[int, str, list[str]]] = []
        size = 0
        for number, text in enumerate(texts):
            for part in self._parts(text or ""):
                group.append((number, part, self.pieces(part)))
                size += len(part)
                if size >= CHARACTERS_AT_ONCE:
                    yield from self._encoded(group)
                    group, size = [], 0
        yield from self._encoded(group)

    def _encoded(self, group: list[tuple[int, str, list[str]]]) -> Iterator[tuple[int, str, bytes]]:
        self._learn(set().union(*[words for _, _, words in group]))
        for number, part, words in group:
            if self.altered and not self.altered.keys().isdisjoint(words):
                decoded = b"".join([self.altered.get(w) or w.encode("utf-8", "surrogatepass") for w in words])
            else:
                # Every word's ids decode to the word, so all ids decode to the part.
                decoded = part.encode("utf-8", "surrogatepass")
            yield number, ",".join(map(self.known.__getitem__, words)), decoded


_loaded: dict[str, RankedBpe] = {}


def load(path: str) -> RankedBpe:
    """The ranks at ``path``, read once in each Python worker."""
    if path not in _loaded:
        _loaded[path] = RankedBpe(path)
    return _loaded[path]


def ranks_path(path: str | None = None) -> str:
    """``path``, or the multilingual ranks in the folder TOKENIZER_DIR; every executor needs the file there."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def _encoding(path: str, schema: str, row) -> Column:
    """A column made of each text's parts by ``row``: (ids, decoded bytes) of all parts, in order, to one tuple."""
    names = StructType.fromDDL(schema).names

    @F.pandas_udf(schema)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = load(path)
        for texts in batches:
            rows = []
            number, parts = 0, []
            for at, ids, decoded in bpe.encode_texts(texts):
                if at != number:
                    rows.append(row(parts))
                    number, parts = at, []
                parts.append((ids, decoded))
            if len(texts):
                rows.append(row(parts))
            yield pd.DataFrame(rows, columns=names)

    return encode


def encode_ranked(documents: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """``documents`` with a column ``_tokens``: the text's ``ids`` and the bytes ``decoded`` from them.

    Null and empty texts have no tokens.  Marks such as an end-of-text token are
    ordinary text.  Every row is returned, repeated rows too; a column of that name is replaced.
    """

    def row(parts: list[tuple[str, bytes]]) -> tuple:
        ids = ",".join([i for i, _ in parts if i])
        return [int(i) for i in ids.split(",")] if ids else [], b"".join([d for _, d in parts])

    encode = _encoding(ranks_path(path), "ids array<int>, decoded binary", row)
    return documents.withColumn("_tokens", encode(F.col(f"`{text}`")))


def ranked_digests(documents: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): what identifies each document's encoding and its way back.

    Digests are taken where the text is encoded, so ids never leave the worker.
    """

    def row(parts: list[tuple[str, bytes]]) -> tuple:
        count, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()
        for ids, decoded in parts:
            if ids:
                ids_hash.update((("," if count else "") + ids).encode())
                count += ids.count(",") + 1
                text_hash.update(decoded)
        return count, ids_hash.hexdigest(), text_hash.hexdigest()

    digest = _encoding(ranks_path(path), "n_tokens long, ids_sha256 string, decoded_sha256 string", row)
    return documents.select("doc_id", digest(F.col("text")).alias("_d")).select("doc_id", "_d.*")
