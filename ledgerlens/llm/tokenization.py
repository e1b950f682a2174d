"""Byte-level BPE encoding and decoding over distinct words.

Encoding a prefix of a word ends in one token, and that token together with
the encoding of what stands before it is the whole encoding.  So the state of
a prefix is just its last token.  Words of similar length stand as rows of one
matrix, and a step finds the state of all their prefixes of one length.

Long words go one by one.  A sorted word list is the words' trie in depth-first
order: moving to the next word keeps the states of the common prefix and computes
only the rest.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.merge_rounds import ID_BITS, NO_PAIR, NO_TOKEN, SPREAD, PairTable

VOCABULARY = "byte_bpe_50k.json"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORDS_KEPT = 200_000
PAIR_BITS = 20
LONGEST_ROW = 64
CELLS_PER_MATRIX = 1 << 18
CHARACTERS_AT_ONCE = 1_000_000
LAST = float("inf")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes, in order,
    for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes and decodes with a byte-level BPE vocabulary file of the tokenizers library."""

    def __init__(self, path: str, words_kept: int = WORDS_KEPT):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.ids = {raw(t): i for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text in self.special:
            self.ids.pop(text.encode(), None)
        self.bytes_of = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.longest = max(map(len, self.ids))

        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {(self.ids[raw(a)], self.ids[raw(b)]): n for n, (a, b) in enumerate(pairs)}
        # The first merge that makes each token; it shares its pair with ``rank``.
        self.made: dict[int, tuple[int, int]] = {}
        for pair in self.rank:
            self.made.setdefault(self.ids[self.bytes_of[pair[0]] + self.bytes_of[pair[1]]], pair)
        reached = {t: i for t, i in self.ids.items() if i not in self.made or self._forms(*self.made[i])}
        self.ids = reached
        self.endings, self.token_at = self._endings()

        self.words_kept = words_kept
        # Whether two tokens stand together, each pair at the place its hash gives; a new pair takes the place over.
        self.fits_of = np.full(1 << PAIR_BITS, -1, np.int64)
        self.fits = np.zeros(1 << PAIR_BITS, bool)
        self.known: dict[str, str] = {}
        self.altered: dict[str, bytes] = {}
        self.pieces = regex.compile(SPLIT).findall
        self.space = regex.compile(r"\s").match
        self.marked = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge while ``token`` is merged, each with the merge that uses it up.

        Found anew each time: kept for every token, these lists would be a third of
        what a vocabulary takes in each Python worker.
        """
        found = [(token, LAST)]
        pair = self.made.get(token)
        while pair is not None:
            token = pair[side]
            found.append((token, self.rank[pair]))
            pair = self.made.get(token)
        return found

    def _forms(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` meet and merge, rather than lose an edge to an earlier merge across their border."""
        own = self.rank[a, b]
        after = self._edge(b, 0)
        for x, x_used in self._edge(a, 1):
            for y, y_used in after:
                rank = self.rank.get((x, y), LAST)
                if rank < min(x_used, own) and rank <= y_used:
                    return False
        return True

    def _stand_together(self, a: int, b: int) -> bool:
        """Whether merging leaves ``a`` and ``b`` side by side: no merge across their border comes first."""
        after = self._edge(b, 0)
        for x, x_used in self._edge(a, 1):
            for y, y_used in after:
                rank = self.rank.get((x, y))
                if rank is not None and rank < x_used and rank <= y_used:
                    return False
        return True

    def _endings(self) -> tuple[PairTable, np.ndarray]:
        """The tokens read from their last byte on, as a trie: from node and byte to node, and each node's token or -1."""
        nodes: dict[tuple[int, int], int] = {}
        token_at = {}
        for token, i in self.ids.items():
            node = 0
            for byte in reversed(token):
                node = nodes.setdefault((node, byte), len(nodes) + 1)
            token_at[node] = i
        steps = np.array([(node << ID_BITS | byte, to) for (node, byte), to in nodes.items()], np.int64)
        return PairTable(*steps.T), np.array([token_at.get(n, -1) for n in range(len(nodes) + 1)], np.int64)

    def _all_stand_together(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_stand_together`` for many pairs."""
        pair = a << ID_BITS | b
        place = ((pair.astype(np.uint64) * SPREAD) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        good = self.fits[place]
        new = np.flatnonzero(self.fits_of[place] != pair)
        if len(new):
            pairs, first, which = np.unique(pair[new], return_index=True, return_inverse=True)
            found = np.array([self._stand_together(p >> ID_BITS, p & NO_TOKEN) for p in pairs.tolist()])
            good[new] = found[which]
            # One at a time, so that two pairs with one place don't mix.
            for at, p, fit in zip(place[new[first]].tolist(), pairs.tolist(), found.tolist()):
                self.fits_of[at], self.fits[at] = p, fit
        return good

    def _encode_rows(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word; ``words`` are in order of length, longest first, and not empty."""
        width = len(words[0])
        raw = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8).reshape(-1, width).T.astype(np.int64)
        length = np.array([len(w) for w in words])
        last, size = np.zeros((2, width + 1, len(words)), np.int64)
        for end in range(1, width + 1):
            # Exactly one token can end here; most are short.
            left = np.arange(np.searchsorted(-length, -end, side="right"))
            node = np.zeros(len(left), np.int64)
            for start in range(end - 1, -1, -1):
                node = self.endings.find(node, raw[start, left])
                there = node != NO_PAIR
                left, node = left[there], node[there]
                token = self.token_at[node]
                good = token >= 0
                if start:
                    good[good] = self._all_stand_together(last[start, left[good]], token[good])
                last[end, left[good]], size[end, left[good]] = token[good], end - start
                left, node = left[~good], node[~good]
                if not len(left):
                    break
        # From the end back to the start, one token of every word at a time.
        found, left, end = [], np.arange(len(words)), length
        count = np.zeros(len(words), np.int64)
        while len(left):
            found.append(np.zeros(len(words), np.int64))
            found[-1][left] = last[end, left]
            count[left] += 1
            end = end - size[end, left]
            left, end = left[end > 0], end[end > 0]
        most = len(found)
        return [row[most - n :] for row, n in zip(np.stack(found[::-1], 1).tolist(), count.tolist())]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word; ``words`` are distinct and not empty."""
        order = sorted(range(len(words)), key=lambda i: len(words[i]), reverse=True)
        found: list[list[int]] = [[]] * len(words)
        long = sorted([i for i in order if len(words[i]) > LONGEST_ROW], key=words.__getitem__)
        for i, ids in zip(long, self.encode_sorted([words[i] for i in long])):
            found[i] = ids
        start = len(long)
        while start < len(order):
            rows = order[start : start + max(1, CELLS_PER_MATRIX // len(words[order[start]]))]
            for i, ids in zip(rows, self._encode_rows([words[i] for i in rows])):
                found[i] = ids
            start += len(rows)
        return found

    def encode_sorted(self, words: list[bytes]) -> Iterator[list[int]]:
        """Token ids of each word; ``words`` are distinct, sorted and not empty."""
        ids, longest = self.ids.get, self.longest
        fits: dict[int, bool] = {}
        last: list[int] = [-1]
        size: list[int] = [0]
        before = b""
        for word in words:
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :], size[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                # Exactly one token can end here; most are short.
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    token = ids(word[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = last[start] << ID_BITS | token
                        good = fits.get(pair)
                        if good is None:
                            good = fits[pair] = self._stand_together(last[start], token)
                        if not good:
                            continue
                    last.append(token)
                    size.append(end - start)
                    break
            found, end = [], len(word)
            while end:
                found.append(last[end])
                end -= size[end]
            yield found[::-1]
            before = word

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def _encoded(self, pieces: set[str]) -> tuple[dict[str, str], dict[str, bytes]]:
        """The ids of each piece of the split pattern as decimal text, and what they decode to where that isn't the piece."""
        marks = pieces & self.special.keys()
        rest = list(pieces - marks)
        raw = [p.encode("utf-8", "surrogatepass") for p in rest]
        ids, altered = {p: str(self.special[p]) for p in marks}, {}
        for piece, own, found in zip(rest, raw, self.encode_words(raw)):
            ids[piece] = ",".join(map(str, found))
            decoded = self.decode(found)
            if decoded != own:
                altered[piece] = decoded
        return ids, altered

    def _cut(self, text: str) -> list[str]:
        """The pieces that are encoded on their own."""
        parts = self.marked.split(text) if self.marked else [text]
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self.pieces(part))]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of each word with a space before it; no word starts with white space."""
        pieces = self.pieces(" " + " ".join(words)) if words else []
        ids, altered = self._encoded(set(pieces))
        # Only a word's first piece starts with a space.
        lines = {p: ("\n" if p[0] == " " else ",") + i for p, i in ids.items()}
        self.known.update(zip(words, "".join(map(lines.__getitem__, pieces)).split("\n")[1:]))
        if altered:
            for word in words:
                own = self.pieces(" " + word)
                if not altered.keys().isdisjoint(own):
                    self.altered[word] = self._decoded(own, altered)

    def _decoded(self, pieces: list[str], altered: dict[str, bytes]) -> bytes:
        return b"".join([altered[p] if p in altered else p.encode("utf-8", "surrogatepass") for p in pieces])

    def forget(self) -> None:
        """Give back the memory of the words met so far; a Python worker lives on and does other work."""
        self.known, self.altered = {}, {}

    def encode_texts(self, texts: list[str]) -> list[tuple[str, bytes]]:
        """Each text's ids as decimal text with commas, and the bytes they decode to.

        A piece never goes on past a space with a letter or sign after it, so texts
        fall apart there, and each distinct word is encoded and decoded once.  Texts
        with other runs of white space, or special tokens, are cut as a whole.
        """
        split = [t.split(" ") for t in texts]
        words = set().union(*[s[1:] for s in split])
        new = [w for w in words.difference(self.known) if w and not w[0].isspace()]
        if len(self.known) + len(new) > self.words_kept:
            self.known = {w: self.known[w] for w in words & self.known.keys()}
            self.altered = {w: b for w, b in self.altered.items() if w in self.known}
        self._learn(new)

        cut = []
        for text, (first, *rest) in zip(texts, split):
            try:
                ids = None if any(mark in text for mark in self.special) else list(map(self.known.__getitem__, rest))
            except KeyError:
                ids = None
            cut.append((self._cut(text if ids is None else first), ids))
        own, altered = self._encoded(set().union(*[head for head, _ in cut]))
        found = []
        for text, (_, *rest), (head, ids) in zip(texts, split, cut):
            rest = rest if ids else []
            if altered.keys().isdisjoint(head) and (not self.altered or self.altered.keys().isdisjoint(rest)):
                # Every piece's ids decode to the piece, so all ids decode to the text.
                decoded = text.encode("utf-8", "surrogatepass")
            else:
                words_after = [self.altered[w] if w in self.altered else (" " + w).encode("utf-8", "surrogatepass") for w in rest]
                decoded = b"".join([self._decoded(head, altered), *words_after])
            found.append((",".join([*map(own.__getitem__, head), *(ids or ())]), decoded))
        return found


def grouped(texts: Iterator[str | None], most: int = CHARACTERS_AT_ONCE) -> Iterator[list[str]]:
    """Texts in groups of bounded length; null is empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


_loaded: dict[str, ByteBpe] = {}


def load(path: str) -> ByteBpe:
    """The vocabulary at ``path``, read once in each Python worker."""
    if path not in _loaded:
        _loaded[path] = ByteBpe(path)
    return _loaded[path]


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the standard vocabulary in the folder TOKENIZER_DIR; every executor needs the file there."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_frames(bpe: ByteBpe, texts: Iterator[str | None], most: int = CHARACTERS_AT_ONCE) -> Iterator[pd.DataFrame]:
    """(ids, n_tokens, decoded) of each text, a frame for each group, so a batch's ids never stand in memory all at once."""
    for group in grouped(texts, most):
        ids, decoded = zip(*bpe.encode_texts(group))
        yield pd.DataFrame({"ids": ids, "n_tokens": [i.count(",") + bool(i) for i in ids], "decoded": decoded})


def encode_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``documents`` with ``_ids``, ``_n_tokens`` and ``_decoded``.

    ``_ids`` holds the whole text's token ids as decimal text with commas;
    ``_decoded`` the bytes those ids stand for.  Null and empty texts have no
    tokens.  A special token's own text counts as that token.  Every row is
    returned, repeated rows too.
    """

    path = tokenizer_path(path)

    @F.pandas_udf("ids string, n_tokens long, decoded binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = load(path)
        for texts in batches:
            yield from encoded_frames(bpe, texts)
        bpe.forget()

    done = documents.withColumn("_encoded", encode(F.col("text")))
    return done.withColumns(
        {"_ids": F.col("_encoded.ids"), "_n_tokens": F.col("_encoded.n_tokens"), "_decoded": F.col("_encoded.decoded")}
    ).drop("_encoded")


def token_digests(documents: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): what identifies each document's encoding and its way back.

    Digests are taken where the text is encoded, so ids never leave the worker.
    """

    path = tokenizer_path(path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = load(path)
        for texts in batches:
            rows = []
            for ids, decoded in (r for group in grouped(texts) for r in bpe.encode_texts(group)):
                shown = decoded.decode("utf-8", "replace").encode()
                rows.append((ids.count(",") + bool(ids), hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(shown).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
        bpe.forget()

    return documents.select("doc_id", digest(F.col("text")).alias("_d")).select("doc_id", "_d.*")
