"""Text operators on small made-up documents, with odd rows, against plain Python."""

from __future__ import annotations

import gc
import hashlib
import os
import random
import re
import tracemalloc

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import boilerplate, language, language_model, mixing, near_duplicates, sharding, tokenization, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, taken string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed: int = 3) -> list[tuple]:
    """Invented words, near copies, and rows with nulls, nothing, repeats and one long text."""
    rng = random.Random(seed)
    stems = {"en": ["th", "ing", "ow", "er", "st"], "xx": ["zu", "kä", "öq", "ji", "vu"]}
    word = lambda k: "".join(rng.choices(stems[k], k=rng.randint(1, 4)))
    rows = []
    for i in range(60):
        k = "en" if i % 2 else "xx"
        rows.append((i, " ".join(word(k) for _ in range(rng.randint(1, 90))) + f"\nshared end {i % 2}", k, f"s{i % 4}", 1, "x"))
    base = rows[7][1].split(" ")
    rows += [(100 + j, " ".join([*base[:-4], "new", str(j)]), "en", "s0", 1, "x") for j in range(3)]
    rows += [(200, None, None, None, None, None), (201, "", "en", "s1", 0, None), (202, " \n\t", None, "s1", 3, None), (203, "word", "en", None, 4, "")]
    rows += [rows[5], (204, rows[9][1], "en", "s2", 1, "x"), (205, "lang " * 30_000, "en", "s3", 1, "x")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None) -> frozenset:
    words = [w.lower() for w in WORD.findall(text or "")]
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_mix_takes_each_sources_budget_exactly(docs):
    rows = mixing.mix_sources(docs).collect()
    assert sorted((r["doc_id"], r["size"]) for r in rows) == sorted((d[0], len(WORD.findall(d[1] or ""))) for d in made_up())
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    taken, target = {}, {}
    for r in rows:
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
        assert r["target"] <= 3 * r["source_size"] + 1e-6
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()), key=str)


def test_excess_of_capped_sources_is_shared_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(120.0), "c": pytest.approx(60.0), None: 0.0}


def test_mixed_documents_keep_their_columns(docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {r["text"] for r in mixed.collect()} <= {d[1] for d in made_up()}


def test_site_lines_leave_only_where_a_site_repeats_them(spark):
    rows = [(i, f"http://A.example/{i}", f"<p>text {i}</p><p>menu</p><script>x</script>") for i in range(30)]
    rows += [(99, "http://b.example/", "<p>menu</p>"), (98, None, None)] + [(97, "http://a.example/x", "<p>copy</p>")] * 20
    got = {r["page_id"]: r for r in boilerplate.clean_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert "menu" not in got[3]["text"] and "text 3" in got[3]["text"] and got[3]["n_dropped"] == 1
    assert "menu" in got[99]["text"] and "copy" in got[97]["text"]
    assert got[98]["text"] is None and got[98]["n_lines"] == 0


def test_small_sites_lose_their_repeated_lines_too(spark):
    rows = [(i, f"http://small.example/{i}", f"<p>own text {i}</p><p>menu</p>" + "<p>twice</p>" * (i < 2)) for i in range(5)]
    rows += [(10 + i, f"http://middle.example/{i}", f"<p>own text {i}</p>" + "<p>footer</p>" * (i < 4)) for i in range(30)]
    got = {r["page_id"]: r for r in boilerplate.clean_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all("menu" not in got[i]["text"] and f"own text {i}" in got[i]["text"] for i in range(5))
    assert all("twice" in got[i]["text"] for i in range(2))
    assert all("footer" not in got[10 + i]["text"] and f"own text {i}" in got[10 + i]["text"] for i in range(30))


def test_a_passage_in_a_small_share_of_a_large_source_stays_once(spark):
    # Made-up documents: 12 of 1,200 share a passage, 9 share another, and 15 are near copies.
    common, rare, story = (" ".join(f"{name}{i}" for i in range(13)) for name in ("shared", "rare", "story"))
    rows = [(i, f"own text {i}" + f"\n{common}" * (i % 100 == 0) + f"\n{rare}" * (i % 100 == 1 and i < 900)) for i in range(1200)]
    rows += [(2000 + i, f"{story}\nits second part\n\nedition {i}") for i in range(15)] + [(3000, None), (3001, "")]
    rows += [(4000, common), (4001, f"own end\n{common}"), (4001, f"own end\n{common}")]
    docs = spark.createDataFrame([(*r, "web", 1) for r in rows], "doc_id long, text string, _text string, n_dropped int")
    cleaned = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert cleaned.columns == docs.columns
    got = [(r["doc_id"], r["text"]) for r in cleaned.collect()]
    # A document that is nothing but a repeated passage leaves, unless it is the one that keeps it.
    assert {r[0] for r in rows} - {d for d, _ in got} <= {4000} and len(got) >= len(rows) - 1
    assert {t for d, t in got if d == 3000} == {None} and {t for d, t in got if d == 3001} == {""}
    assert all(f"own text {d}" in t.split("\n") for d, t in got if d < 1200)
    having = lambda line: {t for _, t in got if line in (t or "").split("\n")}
    assert len(having(common)) == 1 and len(having(rare)) == 9 and len(having(story)) == 1
    assert len(having("its second part")) == 15


def test_texts_are_cleaned_once(spark, capsys):
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string")
    corpus_pipeline.drop_repeated_lines(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_short_lines_stay_in_every_document(spark):
    # Made-up code and dialogue.
    code = [f"int f{i}(int n) {{\n  int sum = 0;\n  for (int i = 0; i < n; i++) {{\n    sum += i * {i};\n  }}\n  return sum;\n}}" for i in range(30)]
    talk = [f"Are you coming?\nYes.\nWhen will that be, in {i} days?\nYes." for i in range(30)]
    rows = list(enumerate(code + talk))
    got = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, got)) == rows


def test_passages_equal_plain_python():
    rng = random.Random(8)
    for _ in range(200):
        lines = [" ".join(rng.choices(["a", "B", "}", "7", "é"], k=rng.randrange(5))) for _ in range(rng.randrange(9))]
        text = "\n".join(lines)
        expected = []
        for i, line in enumerate(lines):
            ends = [j for j in range(i, len(lines)) if sum(w.isalpha() for w in " ".join(lines[i : j + 1]).split()) >= 3]
            if line and ends:
                expected.append((" ".join(lines[i : ends[0] + 1]).lower().split(), i, ends[0]))
        found, first, last = boilerplate.passages(text, 3)
        assert list(zip(first, last)) == [e[1:] for e in expected]
        assert len(set(found)) == len({tuple(e[0]) for e in expected})


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(1)
    rows = [(i, "x" * rng.randint(0, 400), rng.choice("ab"), rng.choice("cd")) for i in range(2000)]
    rows += [(9000 + i, "the same text " * 10, "a", "c") for i in range(700)] + [(None, None, None, None)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 10).collect()
    assert len(got) == len(rows)
    bytes_, slots = {}, {}
    for r in got:
        bytes_[r["shard"]] = bytes_.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(bytes_) == set(range(10)) and max(bytes_.values()) < 1.25 * min(bytes_.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies_share_a_shard_that_can_hold_them(spark):
    # Made-up texts: groups of copies up to nine tenths of a shard, one group of several shards, and long texts.
    rng = random.Random(4)
    rows = [f"{i} " + "x" * rng.randint(0, 300) for i in range(1500)] + ["y" * 9000, "z" * 15_000]
    rows += [t for n in (20, 60, 150, 240) for t in [f"copied {n} times " * 5] * n] + ["everywhere " * 8] * 1500
    table = spark.createDataFrame([(i, t, "a", "c") for i, t in enumerate(rows)], "doc_id long, text string, lang string, source string")
    got = sharding.shard_documents(table, 20).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(rows)))
    even = sum(r["size"] for r in got) / 20
    shards, sizes, bytes_ = {}, {}, [0] * 20
    for r in got:
        text = rows[r["doc_id"]]
        shards.setdefault(text, set()).add(r["shard"])
        sizes[text] = sizes.get(text, 0) + r["size"]
        bytes_[r["shard"]] += r["size"]
    assert all(len(s) == 1 for t, s in shards.items() if sizes[t] <= even) and len(shards[rows[-1]]) > 1
    assert max(bytes_) < 1.1 * even and min(bytes_) > 0.9 * even


def test_components_match_all_pairs(docs):
    rows = made_up()
    sets = [shingle_set(r[1]) for r in rows]
    parent = {r[0]: r[0] for r in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = root(rows[i][0]), root(rows[j][0])
                parent[max(x, y)] = min(x, y)
    got = near_duplicates.near_duplicates(docs).collect()
    expected = [(r[0], len(s), root(r[0]), root(r[0]) == r[0]) for r, s in zip(rows, sets)]
    assert sorted(map(tuple, got)) == sorted(expected)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({e[2] for e in expected})


def test_a_link_just_over_the_limit_is_found_among_many_texts_just_under_it(spark):
    # Invented words. The first two texts are 75.5 % alike, but only 63 % of their registers
    # agree, and in every bucket they share one of the others, 60 % alike, is the leader.
    rng = random.Random(319)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    core = words(300)
    texts = [" ".join(core + words(48)) for _ in range(2)] + [" ".join(core + words(150)) for _ in range(60)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: 0 if i == 1 else i for i in range(62)}


@pytest.mark.parametrize("part", [5, 4096])
def test_texts_near_the_limit_match_all_pairs(spark, monkeypatch, part):
    # Invented words: chains of texts around 75 % alike, in buckets cut into parts.
    monkeypatch.setattr(near_duplicates, "NODES_PER_PART", part)
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    core, texts = words(120), []
    for i in range(90):
        cut = rng.randrange(0, 36)
        texts.append(" ".join(core[:-cut or None] + words(rng.randrange(0, 20))))
    sets = [shingle_set(t) for t in texts]
    low = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and low[i] != low[j]:
                low = [min(low[i], low[j]) if x in (low[i], low[j]) else x for x in low]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["component_id"] for r in sorted(got)] == low


def test_encoding_equals_the_tokenizers_library(docs):
    path = tokenization.tokenizer_path()
    library, own = Tokenizer.from_file(path), tokenization.ByteBpe(path, words_kept=50)
    rng = random.Random(2)
    bits = ["a", "the", "'s", " ", "  ", "\n", "\x1c", "　", "é", "中文", "😀", "½", "<|endoftext|>", "!!", "12", "\x00", "aaaa"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 14))) for _ in range(3000)]
    for text, (ids, decoded) in zip(texts, own.encode_texts(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids == ",".join(map(str, expected))
        assert decoded.decode() == library.decode(expected, skip_special_tokens=False)
    texts = {d[0]: d[1] or "" for d in made_up()}
    for r in tokenization.token_digests(docs).collect():
        expected = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert (r["n_tokens"], r["ids_sha256"]) == (len(expected), digest(",".join(map(str, expected))))
        assert r["decoded_sha256"] == digest(texts[r["doc_id"]])


def test_words_encoded_together_equal_words_one_by_one(monkeypatch):
    monkeypatch.setattr(tokenization, "CELLS_PER_MATRIX", 300)
    monkeypatch.setattr(tokenization, "LONGEST_ROW", 20)
    monkeypatch.setattr(tokenization, "PAIR_BITS", 6)
    own = tokenization.ByteBpe(tokenization.tokenizer_path())
    rng = random.Random(6)
    words = sorted({"".join(rng.choices(["the", "ing", "a", "é", " ", "中", "qz", "\n"], k=rng.randint(1, 12))).encode() for _ in range(2000)})
    assert own.encode_words(words[::-1])[::-1] == list(own.encode_sorted(words))
    assert own.encode_words([]) == []


def test_an_encoder_gives_its_words_back():
    own = tokenization.ByteBpe(tokenization.tokenizer_path())
    first = own.encode_texts(["some words to learn"])
    assert own.known
    own.forget()
    assert not own.known and own.encode_texts(["some words to learn"]) == first


def test_a_vocabulary_takes_little_memory():
    gc.collect()
    tracemalloc.start()
    own = tokenization.ByteBpe(tokenization.tokenizer_path())
    gc.collect()
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert own.ids and held < 1000 * len(own.ids)


def test_a_batch_is_encoded_in_frames_of_bounded_size():
    own = tokenization.ByteBpe(tokenization.tokenizer_path())
    texts = [None, "", *(f"some words and {i}" for i in range(50))]
    frames = list(tokenization.encoded_frames(own, iter(texts), most=100))
    assert len(frames) > 5 and max(map(len, frames)) < 10
    found = [tuple(row) for frame in frames for row in frame.itertuples(index=False)]
    assert found == [(ids, len(ids.split(",")) if ids else 0, text) for ids, text in own.encode_texts([t or "" for t in texts])]


def test_languages_of_held_out_texts(docs):
    rows = language.identify_languages(docs).collect()
    true = {d[0]: d for d in made_up()}
    assert len(rows) == len(made_up())
    for r in rows:
        text = true[r["doc_id"]][1]
        if not text or not any(map(str.isalpha, text)):
            assert (r["lang_pred"], r["score"]) == ("und", 0.0)
        elif r["doc_id"] < 60:
            assert r["lang_pred"] == true[r["doc_id"]][2] and 0.5 <= r["score"] <= 1


def test_toxicity_finds_held_out_insults(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(900):
        text = rng.choices(words, k=30)
        # "grumbel" and its compounds are made-up insults.
        if i % 5 == 0:
            text += rng.choices(["grumbel", "grumbelig", "grumbelhaft"], k=3)
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 5 == 0)))
    rows += [(2000, None), (2001, "")]
    frames = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*labels, (5, None), (None, 1)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(*frames).collect()}
    assert all(got[i]["predicted"] == toxic for i, toxic in labels)
    assert got[2000]["score"] == got[2001]["score"] < 0.5
    index = toxicity.fit_toxicity(*frames)
    vector = index.vector(toxicity.term_counts(rows[5][1], index.terms))
    cosine = index.vectors[:, vector[0]] @ vector[1]
    assert index.nearest(*vector)[1] == pytest.approx(sorted(cosine, reverse=True)[: toxicity.NEIGHBOURS])


def test_hidden_states_fit_better_than_frequencies(docs):
    rows = language_model.score_texts(docs).collect()
    assert len(rows) == len(made_up()) and all(r["score"] <= 0 for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 60]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert next(r["n_tokens"] for r in rows if r["doc_id"] == 200) == 1


def test_forward_recursion_adds_up_all_paths():
    import itertools

    import numpy as np

    rng = np.random.default_rng(0)
    model = language_model.StateModel(*(x / x.sum(-1, keepdims=True) for x in (rng.random(2), rng.random((2, 2)))), rng.random((3, 2)))
    kinds, lengths = np.array([0, 2, 1, 1, 2]), np.array([3, 2])
    for text, got in zip((kinds[:3], kinds[3:]), model.log_likelihoods(kinds, lengths)):
        total = 0.0
        for path in itertools.product(range(2), repeat=len(text)):
            p = model.start[path[0]]
            for t, s in enumerate(path):
                p *= model.emit[text[t], s] * (model.move[path[t - 1], s] if t else 1)
            total += p
        assert got == pytest.approx(np.log10(total))


@pytest.mark.parametrize("operator", [
    mixing.mix_sources, mixing.mixed_documents, sharding.shard_documents, near_duplicates.near_duplicates,
    tokenization.token_digests, language.identify_languages, language_model.score_texts,
])
def test_empty_tables_give_no_rows(none, operator):
    assert operator(none).collect() == []


def test_vocabulary_folder_is_a_setting():
    assert tokenization.tokenizer_path("/a/b.json") == "/a/b.json"
    assert tokenization.tokenizer_path().startswith(os.environ["TOKENIZER_DIR"])
