"""Differences between sources against plain Python over whole vocabularies."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, _block int"
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def made_up() -> list[tuple]:
    """Invented words, sources of very different size, nulls, empty texts, repeats and one long text."""
    rng = random.Random(4)
    words = ["Äther", "ätHER", "Zu", "zU", "中文", "a b", *["w" * i + chr(97 + i) for i in range(20)]]
    rows = []
    for i in range(240):
        source = rng.choices(["s0", "s1", "S1", "é", None], [9, 3, 2, 1, 1])[0]
        text = "1 ".join(rng.choices(words, [1 / (j + 1) for j in range(len(words))], k=rng.randint(0, 30)))
        rows.append((i, text, rng.choice(["en", "en", "xx", None]), source, "x", 7, 0))
    rows += [(900, None, "en", "quiet", None, None, None), (901, "", "zz", "s0", None, 1, 1), (902, "rare", "zz", "s1", None, 1, 1)]
    return rows + rows[:3] + [(903, "Zu äther-" * 40_000, "xx", "s0", "x", 7, 0)]


def expected(rows: list[tuple], least: int = 10, top: int = 10) -> list[tuple]:
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    result = []
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= least]
        own = {s: [c[t] for t in kept] for (x, s), c in counts.items() if x == lang}
        share = lambda column: [1 + 10**9 * (c + 2) // (sum(column) + 2 * len(kept)) for c in column]
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        p = {s: share(c) for s, c in own.items()}
        q = share([sum(c) for c in zip(*own.values())])
        for s in own:
            pairs = [(-sum(map(apart, p[s], p[o])), o.encode()) for o in own if o != s]
            terms = [(-apart(a, b), t.encode()) for t, c, a, b in zip(kept, own[s], p[s], q) if c > 0 and a > b]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(result)


@pytest.mark.parametrize("cells", [divergence.CELLS_PER_BLOCK, 30])
def test_equals_plain_python(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS_PER_BLOCK", cells)
    documents = spark.createDataFrame(made_up(), SCHEMA).repartition(5)
    assert sorted(map(tuple, divergence.source_divergence(documents).collect())) == expected(made_up())


def test_long_texts_and_full_memory_change_no_count(monkeypatch, spark):
    monkeypatch.setattr(divergence, "BYTES_AT_ONCE", 50)
    words = [w for part in divergence._words("Ab-cd éÉ 1x ".encode() * 40) for w in part]
    assert words == ["ab".encode(), b"cd", "éÉ".encode(), b"x"] * 40


def test_languages_without_kept_terms_and_empty_tables(spark):
    rows = [(1, "one", "en", "a", None, None, None), (2, None, "en", "b", None, None, None)]
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
