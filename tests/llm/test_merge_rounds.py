"""Ranked byte-level BPE against the tiktoken library."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest
import tiktoken

from ledgerlens.llm import merge_rounds

SCHEMA = "doc_id long, text string, n_tokens string, _tokens string"


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    with open(merge_rounds.ranks_path(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=merge_rounds.PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts() -> list[str]:
    """Made-up texts: mixed scripts, very long words and white space, and a mark that is plain text here."""
    rng = random.Random(6)
    mixed = ["".join(rng.choices("abcdefgh etaoin éèöüñ中文字🙂 12.,!'\n\t \x1c", k=rng.randint(1, 900))) for _ in range(120)]
    long = ["ab" * 3000, " " * 3000 + "x", "x" * 900, "The words go on. " * 20_000, "don't <|endoftext|> stop", "e" * 70 + "́"]
    return ["", "a", *long, *mixed]


def test_ids_and_bytes_equal_the_library(spark, library):
    rows = [(i, t, "x", None) for i, t in enumerate(texts())] + [(900, None, None, None), (3, texts()[3], "x", None)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    expected = {i: library.encode_ordinary(t or "") for i, t, *_ in rows}
    encoded = merge_rounds.encode_ranked(documents).collect()
    assert len(encoded) == len(rows)
    for row in encoded:
        assert row["_tokens"]["ids"] == expected[row["doc_id"]] and row["_tokens"]["decoded"] == (row["text"] or "").encode()
    digest = lambda raw: hashlib.sha256(raw).hexdigest()
    wanted = [(i, len(expected[i]), digest(",".join(map(str, expected[i])).encode()), digest((t or "").encode())) for i, t, *_ in rows]
    assert sorted(map(tuple, merge_rounds.ranked_digests(documents).collect())) == sorted(wanted)


def test_small_limits_change_no_token(monkeypatch, library):
    for name, value in (("CHARACTERS_AT_ONCE", 200), ("CELLS_PER_MATRIX", 64), ("LONGEST_ROW", 12)):
        monkeypatch.setattr(merge_rounds, name, value)
    bpe = merge_rounds.RankedBpe(merge_rounds.ranks_path(), words_kept=50)
    found: dict[int, list[int]] = {}
    for number, ids, _ in bpe.encode_texts(texts()):
        found.setdefault(number, []).extend(map(int, ids.split(",")) if ids else [])
    assert list(found.values()) == [library.encode_ordinary(t) for t in texts()]


def test_empty_tables_give_no_rows(spark):
    assert merge_rounds.ranked_digests(spark.createDataFrame([], SCHEMA)).collect() == []
