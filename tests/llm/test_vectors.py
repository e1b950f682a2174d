"""Vector operators on small made-up vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import near_vectors, top_matches

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up() -> list[tuple]:
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(rng.standard_normal((300, 20)).astype(np.float32))]
    for i in range(60):
        near = np.array(rows[i % 7][1]) + rng.standard_normal(20) * 0.25
        rows.append((500 + i, near.astype(np.float32).tolist(), 1))
    rows += [(600 + i, rows[3][1], 0) for i in range(5)]
    return rows + [(700, None, 0), (701, [0.0] * 20, 0), (702, [float("nan")] * 20, 0), (703, [None] * 20, 0), (704, [], 0)]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(made_up(), SCHEMA)


def usable() -> list[tuple]:
    return [(i, np.array(v, float)) for i, v, _ in made_up()[:-5]]


def test_links_match_all_pairs(vectors, monkeypatch):
    rows = usable()
    unit = np.stack([v / np.linalg.norm(v) for _, v in rows])
    close = unit @ unit.T >= 0.9
    low = np.arange(len(rows))
    for _ in rows:
        low = np.array([low[c].min() for c in close])
    expected = [(rows[i][0], int(close[i].sum()) - 1, rows[low[i]][0], low[i] == i) for i in range(len(rows))]
    expected += [(i, 0, i, True) for i in range(700, 705)]
    assert sorted(map(tuple, near_vectors.near_vectors(vectors).collect())) == sorted(expected)
    monkeypatch.setattr(near_vectors, "ROWS_PER_SLAB", 60)
    assert sorted(map(tuple, near_vectors.near_vectors(vectors).collect())) == sorted(expected)


def test_unrelated_vectors_are_hardly_ever_compared_in_full(monkeypatch):
    vectors = near_vectors.unit(np.random.default_rng(8).standard_normal((1500, 64)))
    compared = []
    whole = np.einsum
    monkeypatch.setattr(near_vectors.np, "einsum", lambda how, a, b: compared.append(len(a)) or whole(how, a, b))
    for block in range(len(near_vectors.blocks(64))):
        assert not any(len(p) for p, _ in near_vectors.links_in_block(vectors, None, block, 0.9))
    assert sum(compared) < len(vectors) ** 2 / 2 / 500


@pytest.mark.parametrize("size", [1, 2, 3, 5, 9])
def test_links_of_short_vectors(size):
    vectors = near_vectors.unit(np.random.default_rng(size).standard_normal((90, size)))
    close = np.triu(vectors @ vectors.T >= 0.9, 1)
    found = [
        (int(i), int(j))
        for block in range(len(near_vectors.blocks(size)))
        for p, q in near_vectors.links_in_block(vectors, None, block, 0.9)
        for i, j in zip(p, q)
    ]
    assert sorted(found) == [(int(i), int(j)) for i, j in np.argwhere(close)]


def test_top_matches_equal_a_full_ranking(vectors, monkeypatch):
    monkeypatch.setattr(top_matches, "VECTORS_PER_BLOCK", 90)
    rows = [*usable(), (701, np.zeros(20))]
    whole = [(i, np.floor(v * 1024)) for i, v in rows]
    expected = []
    for q, a in whole:
        if q % 100 == 0:
            best = sorted((-int(a @ b), i) for i, b in whole if i != q)[:10]
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, top_matches.top_matches(vectors).collect())) == sorted(expected)


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_vectors(none).collect() == []
    assert top_matches.top_matches(none).collect() == []
