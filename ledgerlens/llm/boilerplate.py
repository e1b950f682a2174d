"""Drop lines that a site repeats on many of its pages.

A line's weight is the share of the site's distinct pages that contain it.
Menus, licences and footers sit on a large share; content sits on one.

In a collection without sites no share tells such lines apart, and short lines
(a closing brace, a refrain, "Yes.") stand in many texts by chance.  There whole
passages are compared: lines in a row with enough words together.  One document
keeps a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import run_hashes, words
from ledgerlens.session import reuse

MAX_RATIO = 0.05
MIN_PAGES = 3
MIN_DOCUMENTS = 10
PASSAGE_WORDS = 12
LETTER = np.array([chr(i).isalpha() or i > 127 for i in range(256)])
HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def visible_text(html: Column) -> Column:
    """The text of a web page, one line per block element; scripts, styles and comments are left out."""
    hidden = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    lines = F.regexp_replace(hidden, r"(?i)</?(?:p|br|div|li|ul|ol|nav|h[1-6]|tr|article|footer|header|section|title)\b[^>]*>", "\n")
    return F.regexp_replace(lines, r"<[^>]*>", "")


def _hashes(lines: Column) -> Column:
    """One hash for each line that holds anything."""
    return F.transform(F.filter(lines, lambda x: F.trim(x) != ""), lambda x: F.xxhash64(F.trim(x)))


def _line_set(text: Column) -> Column:
    """The hashes of a text's distinct lines, in order of size."""
    return F.array_sort(F.array_distinct(_hashes(F.split(text, "\n"))))


def _without(named: DataFrame, drops: DataFrame, key: str) -> DataFrame:
    """``named`` (with ``_text``) without the lines that ``drops`` (``key``, _drop) lists for its key."""
    lines = F.split("_text", "\n")
    stays = lambda x: ~F.array_contains("_drop", F.xxhash64(F.trim(x))) | (F.trim(x) == "")
    kept = F.when(F.col("_drop").isNull(), lines).otherwise(F.filter(lines, stays))
    size = lambda c: F.coalesce(F.size(c), F.lit(0))
    return (
        named.join(drops, key, "left")
        .withColumn("_kept", kept)
        .withColumn("_kept_text", F.concat_ws("\n", "_kept"))
        .withColumn("_kept_text", F.when(F.col("_text").isNotNull(), F.col("_kept_text")))
        .withColumn("_n_lines", F.when(F.col("_text").isNull(), 0).otherwise(size(lines)))
        .withColumn("_n_dropped", F.when(F.col("_text").isNull(), 0).otherwise(size(lines) - size("_kept")))
        .drop("_text", "_drop", "_kept")
    )


def repeated_lines(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, drop): for each site, the hashes of its boilerplate lines.

    Exact copies of a page count once, so a copied page is not boilerplate.  A
    site has at most (mean lines a page) / ``max_ratio`` such lines however many
    pages it has, because each takes that share of all pages; so the list stays
    small.
    """
    page = pages.select("_site", _line_set(F.col("_text")).alias("_lines"))
    distinct = page.groupBy("_site", F.hash("_lines").alias("_h"), F.xxhash64("_lines").alias("_x")).agg(
        F.first("_lines").alias("_lines")
    )
    # Both counts below read the hashes, so the texts are read once.
    distinct = reuse(distinct.select("_site", "_lines"))
    totals = distinct.groupBy("_site").agg(F.count(F.lit(1)).alias("_pages"))
    counts = distinct.select("_site", F.explode("_lines").alias("_line")).groupBy("_site", "_line").count()
    return (
        counts.filter(F.col("count") >= min_pages)
        .join(totals, "_site")
        .filter(F.col("count") > max_ratio * F.col("_pages"))
        .groupBy("_site")
        .agg(F.collect_set("_line").alias("_drop"))
    )


def drop_repeated_lines(
    pages: DataFrame, site: Column, text: Column, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``pages`` with ``_site``, ``_kept_text``, ``_n_lines`` and ``_n_dropped``.

    A line leaves if over ``max_ratio`` of its site's distinct pages, and at least
    ``min_pages``, contain it; lines are compared without outer spaces.  Blank
    lines always stay.  Rows without a site form one site.  Null text stays null
    with 0 lines.  Every row is returned, repeated rows too; the columns of
    ``pages`` are untouched.
    """
    named = pages.withColumn("_site", F.coalesce(F.concat(F.lit("="), site), F.lit(""))).withColumn("_text", text)
    # Written first, so that Spark knows its size: a small list is broadcast and the
    # texts stay in place; with a large one the join can split a site with many pages.
    drops = reuse(repeated_lines(named.select("_site", "_text"), max_ratio, min_pages))
    return _without(named, drops, "_site")


def passages(text: str | None, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first and last line of each passage: from every line on, as few lines as hold ``least`` words.

    Only words with a letter add to ``least``.  Lines are numbered from 0 and compared
    by all their words, with A-Z lower-cased.
    """
    word, raw, starts, ends = words(text)
    line = np.searchsorted(np.flatnonzero(raw == ord("\n")), starts)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    end = np.r_[first[1:], len(word)][: len(first)]
    letters = np.r_[0, np.cumsum(LETTER[raw])]
    counted = np.r_[0, np.cumsum(letters[ends] > letters[starts])]
    last = np.searchsorted(counted[end], counted[first] + least)
    whole = last < len(first)
    first, last = first[whole], last[whole]
    return run_hashes(word, first, end[last]), line[first], line[end[last] - 1]


def without_lines(text: str, drop: np.ndarray, keep: np.ndarray) -> tuple[str, int]:
    """The text without the lines in ``drop`` and their number; blank lines and those in ``keep`` stay.

    ``drop`` and ``keep`` list first and last lines in turn.
    """
    lines = text.split("\n")
    covered = np.zeros((2, len(lines) + 1), np.int64)
    for own, spans in zip(covered, (drop, keep)):
        np.add.at(own, spans[::2], 1)
        np.add.at(own, spans[1::2] + 1, -1)
    dropped, kept = covered.cumsum(1) > 0
    left = [x for x, d, k in zip(lines, dropped, kept) if k or not d or not x.strip()]
    return "\n".join(left), len(lines) - len(left)


def drop_shared_passages(
    documents: DataFrame, text: Column, min_documents: int = MIN_DOCUMENTS, min_words: int = PASSAGE_WORDS
) -> DataFrame:
    """(document, text, n_dropped) for a collection without sites; ``document`` holds the row's own columns.

    A passage is lines in a row that together have at least ``min_words`` words with a
    letter.  One that at least ``min_documents`` distinct texts contain stays in just
    one of them (and its exact copies); the others lose its lines.  Shorter lines
    never leave on their own, however many texts have them, so a growing collection
    does not wear down code, lists or dialogue.  Null text stays null, blank lines
    stay, and every row is returned, repeated rows too.
    """
    whole = documents.select(F.struct("*").alias("document"), text.alias("text")).withColumn("page", F.xxhash64("text"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [passages(one, min_words) for one in batch["text"]]
            passage, first, last = (np.concatenate(part) for part in zip(*rows))
            page = np.repeat(batch["page"].to_numpy(), [len(r[0]) for r in rows])
            yield pd.DataFrame({"page": page, "passage": passage.astype(np.int64), "first": first, "last": last})

    texts = whole.filter(F.col("text").isNotNull()).select("page", "text")
    # Copies of a text count once, and so does a passage that a text repeats.
    found = reuse(texts.mapInPandas(find, "page long, passage long, first int, last int").distinct())
    counts = found.groupBy("passage", "page").agg(F.lit(1).alias("one")).groupBy("passage")
    counts = counts.agg(F.min("page").alias("keeper"), F.count("one").alias("pages"))
    shared = reuse(counts.filter(F.col("pages") >= min_documents).select("passage", "keeper"))

    # Listed by text, so no list grows with the collection.
    mine = F.col("page") == F.col("keeper")
    spans = lambda which: F.flatten(F.collect_list(F.when(which, F.array("first", "last"))))
    drops = found.join(shared, "passage").groupBy("page").agg(spans(~mine).alias("drop"), spans(mine).alias("keep"))
    drops = reuse(drops.filter(F.size("drop") > 0))

    @F.pandas_udf("text string, n_dropped long")
    def clean(text: pd.Series, drop: pd.Series, keep: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if one is None else without_lines(one, *spans) for one, *spans in zip(text, drop, keep)]
        return pd.DataFrame(rows, columns=["text", "n_dropped"])

    # Texts without such a passage stay on the JVM.  A filter on the result would run a
    # deterministic function once more for itself, in further Python workers.
    touched = F.col("drop").isNotNull()
    once = clean.asNondeterministic()
    cleaned = whole.join(drops, "page", "left").withColumn("cleaned", once(F.when(touched, F.col("text")), "drop", "keep"))
    return cleaned.select(
        "document", F.when(touched, F.col("cleaned.text")).otherwise(F.col("text")).alias("text"),
        F.when(touched, F.col("cleaned.n_dropped")).otherwise(0).alias("n_dropped"),
    )


def clean_pages(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(page_id, host, n_lines, n_dropped, text) for web pages (page_id, url, html), grouped by host."""
    host = F.nullif(F.lower(F.regexp_extract("url", HOST, 1)), F.lit(""))
    own = pages.select("page_id", host.alias("host"), visible_text(F.col("html")).alias("text"))
    cleaned = drop_repeated_lines(own, F.col("host"), F.col("text"), max_ratio, min_pages)
    return cleaned.select(
        "page_id", "host", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"), F.col("_kept_text").alias("text")
    )
