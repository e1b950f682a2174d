"""Near-duplicate documents by five-word shingles, with SetSketch registers.

Each register of a set keeps the smallest of its elements' random values, on an
exponential scale.  Registers of similar sets tend to agree, so sets that agree
in one band of registers are candidates.  The two sets' registers together give
the likeliest similarity; candidates far below the limit leave, and the rest
are compared on their full sets.

A group of copies never turns into all its pairs.  Equal sets count once.  In
each band's bucket, every set is first compared with one leader.  Only sets that
this leaves apart from the leader's component look further, among all of the
bucket that could be similar enough.  They are compared where the bucket lies, and
only links that join two components leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import PRIME, mix
from ledgerlens.llm.words import words as hashed_words
from ledgerlens.operators.graph import connected_components
from ledgerlens.session import reuse

WORDS = 5
SIMILARITY = 75
REGISTERS = 128
BAND = 4
BASE = 1.001
MARGIN = 0.15
NODES_PER_PART = 4096
ELEMENTS_PER_PART = 1 << 21
ROWS_AT_ONCE = 32
PAIRS_AT_ONCE = 256
ELEMENTS_AT_ONCE = 4096
SETS_AT_ONCE = 512
# What tells rows apart where several share a doc_id.
ROW = ("doc_id", "text")

_random = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64) * np.uint64(PRIME)).astype(np.uint32)
FLIPS, FACTORS = _random[:REGISTERS], _random[REGISTERS:] | np.uint32(1)


def shingles(text: str | None, length: int = WORDS) -> np.ndarray:
    """Sorted hashes of the text's distinct runs of ``length`` words, A-Z lower-cased.

    A text with fewer words is one run; one without any has none.
    """
    word = hashed_words(text)[0]
    if not len(word):
        return word
    run = np.zeros(max(1, len(word) - length + 1), np.uint64)
    for i in range(min(length, len(word))):
        run = mix(run + word[i : i + len(run)] + np.uint64(i + 1))
    return np.unique(run)


def name_of(elements: np.ndarray) -> int:
    """A number that stands for the whole set."""
    return int(mix(elements + np.uint64(len(elements))).sum(dtype=np.uint64).astype(np.int64))


def registers(elements: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a set that isn't empty; those of a union are the larger of two."""
    low = (elements & np.uint64(0xFFFFFFFF)).astype(np.uint32)[:, None]
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), ELEMENTS_AT_ONCE):
        np.minimum(least, ((low[i : i + ELEMENTS_AT_ONCE] ^ FLIPS) * FACTORS).min(0), out=least)
    value = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 65535).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity under which two sets' registers (a row each) are likeliest, given the sets' sizes."""
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = chance(u - v * j), chance(v - u * j)
    fit = more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(np.maximum(1 - up - down, 1e-12))
    return j[np.arange(len(j)), fit.argmax(1)]


def _sketches(documents: DataFrame) -> DataFrame:
    """(doc_id, row, n, node, registers, bands): ``node`` stands for the set, null for an empty one."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text)
                if not len(found):
                    rows.append((0, None, None, None))
                    continue
                own = registers(found)
                bands = own.reshape(-1, BAND).astype(np.uint64)
                key = np.arange(len(bands), dtype=np.uint64)
                for i in range(BAND):
                    key = mix(key + bands[:, i] + np.uint64(PRIME))
                rows.append((len(found), name_of(found), own.tobytes(), key.astype(np.int64)))
            out = pd.DataFrame(rows, columns=["n", "node", "registers", "bands"])
            out["node"] = pd.array([r[1] for r in rows], dtype="Int64")
            yield out.assign(doc_id=batch["doc_id"].astype("Int64"), row=batch["row"])

    kinds = "n long, node long, registers binary, bands array<long>, doc_id long, row long"
    return documents.select("doc_id", "text", F.xxhash64(*ROW).alias("row")).mapInPandas(sketch, kinds)


def _sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, elements) for the wanted (doc_id, node)."""

    def elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A set takes several times its text's memory, so a batch is passed on in parts.
        for part in (b[i : i + SETS_AT_ONCE] for b in batches for i in range(0, len(b), SETS_AT_ONCE)):
            found = [shingles(t) for t in part["text"]]
            own = np.array([name_of(f) for f in found]) == part["node"].to_numpy()
            # Rows may share a doc_id; only the text with this very set counts.
            yield pd.DataFrame({"node": part["node"], "elements": [f.astype(np.int64) for f in found]})[own]

    rows = documents.select("doc_id", "text").join(wanted, "doc_id").select("node", "text")
    return rows.mapInPandas(elements, "node long, elements array<long>").dropDuplicates(["node"])


def _linked(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar enough."""

    @F.pandas_udf("double")
    def estimate(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        rows = [np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (a, b)]
        return pd.Series(likely_similarity(*rows, n_a.to_numpy(float), n_b.to_numpy(float)))

    side = lambda name: sketches.select(F.col("node").alias(name), F.col("registers").alias(f"r_{name}"), F.col("n").alias(f"n_{name}"))
    near = pairs.join(side("a"), "a").join(side("b"), "b")
    near = near.filter(estimate("r_a", "r_b", "n_a", "n_b") >= percent / 100 - MARGIN).select("a", "b")
    both = near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    joint = F.size("set_a") + F.size("set_b") - shared
    return both.filter(100 * shared >= percent * joint).select("a", "b")


class _Tile:
    """Some sets of a bucket that look for partners among others of it, all with their registers and elements."""

    def __init__(self, ours: pd.DataFrame, theirs: pd.DataFrame):
        self.ours, self.theirs = (np.frombuffer(b"".join(f["registers"]), np.uint16).reshape(-1, REGISTERS) for f in (ours, theirs))
        self.node, self.other = ours["node"].to_numpy(), theirs["node"].to_numpy()
        self.size, self.other_size = (f["elements"].map(len).to_numpy() for f in (ours, theirs))
        # Elements become places in one list, so that a set is a row of marks on it.
        every = np.concatenate([*ours["elements"], *theirs["elements"]])
        distinct, places = np.unique(every, return_inverse=True)
        self.own_places, self.places = np.split(places, [self.size.sum()])
        self.own_start, self.start = (np.cumsum(n) - n for n in (self.size, self.other_size))
        self.marks = np.zeros(len(distinct), bool)
        groups, labels = np.unique(np.concatenate([ours["group"], theirs["group"]]), return_inverse=True)
        self.label, self.other_label = np.split(labels, [len(ours)])
        self.component = np.arange(len(groups))
        # Sets outside the leader's component search too; of two such sets the larger node does.
        self.searches = (theirs["group"] != theirs["led"]).to_numpy()

    def similar(self, i: int, them: np.ndarray, percent: int) -> np.ndarray:
        """Which of ``them`` are linked with set ``i``, by their full sets."""
        own = self.own_places[self.own_start[i] : self.own_start[i] + self.size[i]]
        size = self.other_size[them]
        first = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(self.start[them] - first, size)
        self.marks[own] = True
        shared = np.add.reduceat(self.marks[self.places[at]], first, dtype=np.int64)
        self.marks[own] = False
        return 100 * shared >= percent * (self.size[i] + size - shared)

    def links(self, band: int, percent: int) -> Iterator[tuple[int, int]]:
        """Links (node, node) that join components; those within a component are not looked at."""
        least = (percent / 100 - MARGIN) * REGISTERS
        for start in range(0, len(self.ours), ROWS_AT_ONCE):
            near = (self.ours[start : start + ROWS_AT_ONCE, None, :] == self.theirs[None]).sum(2, dtype=np.uint8) >= least
            for i, row in enumerate(near, start):
                them = np.flatnonzero(row & (~self.searches | (self.other < self.node[i])))
                them = them[self.component[self.other_label[them]] != self.component[self.label[i]]]
                # A pair can share several buckets; the first band that it shares compares it.
                same = (self.ours[i] == self.theirs[them]).reshape(-1, REGISTERS // BAND, BAND).all(2)
                them = them[same.argmax(1) == band]
                for k in range(0, len(them), PAIRS_AT_ONCE):
                    some = them[k : k + PAIRS_AT_ONCE]
                    some = some[self.similar(i, some, percent)]
                    joined, one_of = np.unique(self.component[self.other_label[some]], return_index=True)
                    own = self.component[self.label[i]]
                    yield from ((self.node[i], self.other[j]) for j, c in zip(some[one_of], joined) if c != own)
                    self.component[np.isin(self.component, joined)] = own


def _links_left(members: DataFrame, groups: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components of sets that share a bucket.

    Only sets outside their leader's component look for partners, among the whole
    bucket.  A large bucket is cut into parts that meet in pairs, each in a task.
    """
    group = lambda name, out: groups.select(F.col("vertex").alias(name), F.col("component").alias(out))
    placed = (
        members.join(group("node", "_group"), "node", "left")
        .join(group("leader", "_led"), "leader", "left")
        .select("node", "bucket", "band", "parts", "others", F.coalesce("_group", "node").alias("group"), F.coalesce("_led", "leader").alias("led"))
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    )
    # With no others in the bucket, the leader was the only one to meet.
    apart = reuse(placed.filter(F.col("others") & (F.col("group") != F.col("led"))))
    others = placed.join(apart.select("bucket").distinct(), "bucket", "left_semi")
    own = sketches.select("node", "registers").join(sets, "node")
    every = F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1))
    kept = ("bucket", "band", "node", "group", "led", "registers", "elements")
    left = apart.join(own, "node").select(*kept, F.col("part").alias("x"), every.alias("y"))
    right = others.join(own, "node").select(*kept, F.col("part").alias("y"), every.alias("x"))

    def search(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found = list(_Tile(ours, theirs).links(int(ours["band"].iloc[0]), percent)) if len(ours) and len(theirs) else []
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    # Both sides come from the same tables; new columns keep them apart.
    right = right.toDF(*right.columns)
    keys = ("bucket", "x", "y")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "a long, b long")


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def grouped_documents(documents: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """(doc_id, row, n_shingles, component_id, group, kept) for documents (doc_id, text).

    Documents with 100 * intersection >= ``percent`` * union are linked; a chain of
    links makes a component, named by its smallest doc_id, and that document is
    kept.  Empty and null texts are linked with nothing.  Every row is returned;
    repeated rows are exact copies of each other.  A null doc_id names a component
    only where no other does.  ``group`` tells components apart even if doc_ids repeat.
    """
    sketched = reuse(_sketches(documents))
    nodes = sketched.filter(F.col("node").isNotNull() & F.col("doc_id").isNotNull())
    first = nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    sketches = nodes.join(first, ["node", "doc_id"]).dropDuplicates(["node"])

    banded = sketches.select("node", "n", F.posexplode("bands").alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("_size"), F.sum("n").alias("_elements"))
    parts = F.ceil(F.greatest(F.col("_size") / NODES_PER_PART, F.col("_elements") / ELEMENTS_PER_PART)).alias("parts")
    members = reuse(banded.drop("n").join(shared.filter("_size > 1").select("bucket", "leader", parts, (F.col("_size") > 2).alias("others")), "bucket"))
    shared_nodes = reuse(members.select("node").distinct())
    sets = reuse(_sets(documents, shared_nodes.join(first, "node")))
    sketches = reuse(sketches.join(shared_nodes, "node", "left_semi").select("node", "n", "registers"))

    # First everyone meets the bucket's leader.  Who is not in its component by then
    # meets everyone in reach.
    led = members.filter(F.col("node") != F.col("leader")).select(*_ordered("node", "leader")).distinct()
    links = reuse(_linked(led, sketches, sets, percent))
    groups = reuse(connected_components(links, "a", "b"))
    links = links.unionByName(_links_left(members, groups, sketches, sets, percent))
    groups = connected_components(links, "a", "b")

    named = first.join(groups.withColumnRenamed("vertex", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = reuse(named)
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = named.select("node", "component").join(smallest, "component").select("node", "component", "component_id")
    return sketched.select("doc_id", "row", "n", "node").join(names, "node", "left").select(
        "doc_id", "row", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component", "row").alias("group"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(documents: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): see ``grouped_documents``."""
    return grouped_documents(documents, percent).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(documents: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """One document of each group, with its own columns; documents without near copies all stay.

    Rows alike in doc_id and text are copies of each other too, so one of them stays.
    """
    grouped = grouped_documents(documents, percent).filter("kept")
    chosen = grouped.groupBy("group").agg(F.min("row").alias("row")).select("row").distinct()
    # The document's own columns stay in one struct, whatever their names.
    whole = documents.select(F.xxhash64(*ROW).alias("row"), F.struct("*").alias("document"))
    one = Window.partitionBy("row").orderBy("row")
    return whole.join(chosen, "row").withColumn("n", F.row_number().over(one)).filter("n = 1").select("document.*")
