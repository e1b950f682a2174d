"""Cut a collection into shards of equal bytes with a k-d tree over metadata.

Every node of the tree is split at a weighted quantile along its widest
dimension, all nodes of a level at once, until there is one leaf per shard.
Texts that are alike in size, language and source end up close together, and
all copies of a text stay in one shard if a shard can hold them.

Long texts and large groups of copies would unbalance the tree's halves.  They are
few, so they are placed first, and the tree fills the room that they leave.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.ordering import running_totals
from ledgerlens.session import reuse

OVERHEAD = 16
SCALE = 1024
DIMENSIONS = ("_length", "_lang", "_source", "_age")


def _code(value: Column) -> Column:
    """A category's place on the scale; null has one too."""
    return F.pmod(F.xxhash64(value), F.lit(SCALE - 1)).cast("int") + 1


def _quantile(units: DataFrame, dimension: str, share: Column) -> DataFrame:
    """(node, cut, before, total): the value of ``dimension`` in which ``share`` of a node's bytes is reached."""
    line = Window.partitionBy("_node").orderBy("_at")
    steps = (
        units.groupBy("_node", F.col(dimension).alias("_at"), share.alias("_share"))
        .agg(F.sum("_bytes").alias("_here"))
        .withColumn("_upto", F.sum("_here").over(line))
        .withColumn("_all", F.sum("_here").over(Window.partitionBy("_node")))
    )
    reached = steps.filter(F.col("_upto") >= F.col("_share") * F.col("_all"))
    return reached.groupBy("_node").agg(F.min_by(F.struct("_at", (F.col("_upto") - F.col("_here")).alias("_before"), "_here", "_all"), "_at").alias("_cut"))


def _choose(node: Column, values: dict[int, object], kind: str) -> Column:
    """The value of each node; the tree has no more nodes than shards."""
    table = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.element_at(table, node).cast(kind)


def _split(units: DataFrame, leaves: dict[int, list[float]]) -> tuple[DataFrame, dict[int, list[float]]]:
    """One level deeper: nodes with over one leaf are cut in two.  ``leaves`` lists the room in each node's leaves."""
    open_nodes = {n: room for n, room in leaves.items() if len(room) > 1}
    inner = units.filter(F.col("_node").isin(list(open_nodes)))
    spans = inner.groupBy("_node").agg(*[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).collect()
    widest = {r["_node"]: max(range(len(DIMENSIONS)), key=lambda i: r[DIMENSIONS[i]]) for r in spans}
    halves = {n: (room[: len(room) // 2], room[len(room) // 2 :]) for n, room in open_nodes.items()}
    after = {2 * n + side: half for n, pair in halves.items() for side, half in enumerate(pair)}
    after |= {2 * n: room for n, room in leaves.items() if len(room) == 1}
    if not widest:
        return units.withColumn("_node", F.col("_node") * 2), after

    share = {n: sum(left) / max(sum(left) + sum(right), 1.0) for n, (left, right) in halves.items()}
    value = F.element_at(F.array(*DIMENSIONS), _choose(F.col("_node"), widest, "int") + 1)
    inner = inner.withColumn("_value", value)
    first = {r["_node"]: r["_cut"] for r in _quantile(inner, "_value", _choose(F.col("_node"), share, "double")).collect()}
    # Many texts can share the value at the cut: there, a hash of the text decides.
    tied = inner.filter(F.col("_value") == _choose(F.col("_node"), {n: c["_at"] for n, c in first.items()}, "int"))
    rest = {n: min(1.0, max(0.0, (share[n] * c["_all"] - c["_before"]) / max(c["_here"], 1))) for n, c in first.items()}
    second = {r["_node"]: r["_cut"]["_at"] for r in _quantile(tied, "_tie", _choose(F.col("_node"), rest, "double")).collect()}

    cut = _choose(F.col("_node"), {n: c["_at"] for n, c in first.items()}, "int")
    tie = _choose(F.col("_node"), second, "int")
    value = F.element_at(F.array(*DIMENSIONS), F.coalesce(_choose(F.col("_node"), widest, "int"), F.lit(0)) + 1)
    right = (value > cut) | ((value == cut) & (F.col("_tie") > tie))
    side = F.when(cut.isNull(), 0).otherwise(right.cast("int"))
    return units.withColumn("_node", (F.col("_node") * 2 + side).cast("int")), after


def _place(sizes: list[int], shards: int) -> tuple[list[int], list[int]]:
    """A shard for each of ``sizes``, largest first into the emptiest one, and what every shard then holds."""
    held = [(0, shard) for shard in range(shards)]
    places = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, places[i] = held[0]
        heapq.heapreplace(held, (size + sizes[i], places[i]))
    return places, [size for size, _ in sorted(held, key=lambda x: x[1])]


def shard_documents(documents: DataFrame, shards: int = 40, large: float = 0.02) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for documents (doc_id, text, lang, source).

    ``size`` is the text's UTF-8 bytes plus 16.  ``law`` is ``bytes``: the shards'
    sizes are near equal.  Copies of a text share a shard unless together they
    exceed an even share of the bytes; then doc_id deals them out in parts of
    ``large`` times that.  Groups and texts above that size are placed one by one;
    there are at most ``shards`` / ``large`` of them.  ``slot`` numbers a shard's documents from 0 without gaps, in a repeatable
    random order.  ``grown_shard`` is null, as another shard moves every boundary.
    A null text counts as empty, null lang and source are values of their own, and
    repeated rows are separate documents.  With fewer texts than shards, some stay
    empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = reuse(
        documents.select(
            "doc_id", "lang", "source",
            (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("_text"),
        )
    )
    whole = rows.agg(F.sum("size"), F.min("doc_id"), F.max("doc_id")).first()
    even = max(1.0, (whole[0] or 0) / shards)
    part = even * large
    born, last = whole[1] or 0, whole[2] or 0

    # One unit for all copies of a text, or several if they are too many.
    groups = rows.groupBy("_text").agg(F.sum("size").alias("_group_bytes"), F.count(F.lit(1)).alias("_copies"))
    crowded = groups.filter((F.col("_group_bytes") > even) & (F.col("_copies") > 1)).select(
        "_text", F.ceil(F.col("_group_bytes") / part).cast("int").alias("_parts")
    )
    dealt = rows.join(crowded, "_text", "left").withColumn(
        "_part", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("_parts")), F.lit(0)).cast("int")
    ).drop("_parts")
    age = (F.min("doc_id") - born) / float(max(1, last - born)) * (SCALE - 1)
    units = reuse(
        dealt.groupBy("_text", "_part").agg(
            F.sum("size").alias("_bytes"),
            F.least(F.log2(F.max("size").cast("double")) * 32, F.lit(SCALE - 1)).cast("int").alias("_length"),
            F.min(_code(F.col("lang"))).alias("_lang"),
            F.min(_code(F.col("source"))).alias("_source"),
            F.coalesce(F.floor(age), F.lit(0)).cast("int").alias("_age"),
        )
        .withColumn("_tie", F.pmod(F.xxhash64("_text", "_part", F.lit(1)), F.lit(16 * SCALE)).cast("int"))
        .withColumn("_node", F.lit(1))
    )

    heavy = units.filter(F.col("_bytes") > part).select("_text", "_part", "_bytes").orderBy("_text", "_part").collect()
    places, held = _place([r["_bytes"] for r in heavy], shards)
    fixed = documents.sparkSession.createDataFrame(
        [(r["_text"], r["_part"], shard) for r, shard in zip(heavy, places)], "_text long, _part int, shard int"
    )
    units = units.filter(F.col("_bytes") <= part)

    leaves = {1: [max(0.0, even - size) for size in held]}
    while max(map(len, leaves.values())) > 1:
        units, leaves = _split(units, leaves)
        units = reuse(units)
    numbers = {n: i for i, n in enumerate(sorted(leaves))}
    shard = units.select("_text", "_part", _choose(F.col("_node"), numbers, "int").alias("shard")).unionByName(fixed)
    placed = dealt.join(shard, ["_text", "_part"])
    placed = reuse(placed.select("doc_id", "size", "text_crc32", "shard"))
    numbered = running_totals(placed, "shard", ["doc_id", "text_crc32", "size"], F.lit(1), "slot")
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
