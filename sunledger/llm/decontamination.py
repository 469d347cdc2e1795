"""Passages of benchmark items in documents.

A document is contaminated where it repeats ten words in a row of a benchmark item. Such a
window must contain its rarest word, so documents are searched for that word alone: words
are ordered by the number of documents that hold them, and each window is found by the
rarest one. Where a document has such a word, its neighbours are compared with the item's,
at most nine to each side; a run of ten or more equal words is a hit. Every window has its
own rarest word, so no occurrence is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What parts words: all of ASCII but letters and digits.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Rows of benchmark words sent to every executor at once, some 300 bytes each. More are
#: searched for in several passes over the documents.
MAX_BROADCAST = 100_000


def _words(text: Column) -> Column:
    """Words as written; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS, -1), "")


def _plain(word: Column) -> Column:
    """A word with A-Z, and nothing else, in lower case."""
    return F.translate(word, UPPER, LOWER)


def _by_parts(table: DataFrame, key: str, use: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``use`` applied to broadcast parts of ``table`` of bounded size, all results together."""
    parts = -(-table.count() // MAX_BROADCAST) or 1
    part = F.pmod(F.xxhash64(key), F.lit(parts))
    return reduce(DataFrame.unionByName, [use(F.broadcast(table.where(part == k))) for k in range(parts)])


def _anchors(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The rarest word of every window of every item, with its neighbours in the item.

    ``before`` lists up to ``window - 1`` words to the left, nearest first, and ``after``
    those to the right. ``least`` is the number of equal words in a row that make a hit:
    ``window``, or all words of a shorter item.
    """
    words = items.select(F.col("item_id").cast("string").alias("item_id"), F.transform(_words(F.col("text")), _plain).alias("words")).where(F.size("words") > 0)
    numbered = stored(words.distinct().withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    # Each word once, with nothing of the rest of its item.
    placed = numbered.select("item_id", "item", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
    vocabulary = placed.select(F.lower("word").alias("key")).distinct()
    held = docs.select(F.explode_outer(F.array_distinct(_words(F.lower("text")))).alias("key"))
    frequency = _by_parts(vocabulary, "key", lambda part: held.join(part, "key")).groupBy("key").agg(F.count("*").alias("documents"))
    rated = placed.withColumn("key", F.lower("word")).join(frequency, "key", "left")
    in_order = Window.partitionBy("item").orderBy("at")
    rated = rated.select(
        "*",
        F.reverse(F.collect_list("word").over(in_order.rowsBetween(1 - window, -1))).alias("before"),
        F.collect_list("word").over(in_order.rowsBetween(1, window - 1)).alias("after"),
    )
    # The rarest word of each window, of equally rare ones the first; windows start at every
    # word that has enough words after it, or at the first word of a short item.
    word = F.struct(F.coalesce("documents", F.lit(0)).alias("documents"), "at", "key", "word", "before", "after")
    rarest = rated.withColumn("rarest", F.min(word).over(in_order.rowsBetween(0, window - 1)))
    starts = rarest.where((F.col("at") == 0) | (F.col("at") + window <= F.col("size")))
    return starts.select("item_id", "rarest.key", "rarest.word", "rarest.before", "rarest.after", F.least(F.col("size"), F.lit(window)).alias("least")).distinct()


def _equal_words(ours: Column, theirs: Column) -> Column:
    """How many leading words of two arrays are equal."""
    differs = F.array_position(F.zip_with(ours, theirs, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(differs == 0, F.least(F.size(ours), F.size(theirs))).otherwise(F.least(differs - 1, F.size(ours), F.size(theirs))).cast("int")


def _hits(docs: DataFrame, anchors: DataFrame, window: int) -> DataFrame:
    """Runs of benchmark words in documents: first word, word after the last, and item.

    The runs are generated after the join, not filtered by it: the join then tests one
    word a row, and only rows that pass it are looked at with their neighbours.
    """
    at, reach = F.col("at"), F.lit(window - 1)
    before = F.reverse(F.slice("words", F.greatest(at - reach, F.lit(0)) + 1, F.least(at, reach)))
    left = _equal_words(F.transform(before, _plain), F.col("before"))
    right = _equal_words(F.transform(F.slice("words", at + 2, reach), _plain), F.col("after"))
    run = F.when(_plain(F.col("found")) == F.col("word"), F.struct((at - left).alias("start"), (at + right + 1).alias("stop")))
    return (
        docs.select("doc_id", "row", _words(F.col("text")).alias("words"))
        .select("doc_id", "row", "words", F.posexplode_outer("words").alias("at", "found"))
        .withColumn("key", F.lower("found"))
        .join(anchors, "key")
        .select("doc_id", "row", "item_id", "least", F.explode_outer(F.array(run)).alias("run"))
        .where(F.col("run.stop") - F.col("run.start") >= F.col("least"))
        .select("doc_id", "row", "item_id", "run.start", "run.stop")
    )


def _covered(runs: Column) -> Column:
    """Number of words in a sorted array of runs that may overlap."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("stop"))

    def add(seen: Column, run: Column) -> Column:
        new = F.greatest(run["stop"] - F.greatest(run["start"], seen["stop"]), F.lit(0))
        return F.struct((seen["words"] + new).alias("words"), F.greatest(seen["stop"], run["stop"]).alias("stop"))

    return F.aggregate(runs, start, add, lambda seen: seen["words"])


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of ``window`` item words in a row), ``item_ids`` (items with an occurrence,
    sorted as strings) and ``contaminated``. An item with fewer words counts as one
    window. Null and empty texts have no words; an item without words is never found.
    Documents and items that repeat an id are judged by their own text, and an item id
    counts once. Only ``doc_id`` and ``text``, ``item_id`` and ``text`` are read.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    anchors = stored(_anchors(docs, items, window), "benchmark-anchors")
    hits = _by_parts(anchors, "key", lambda part: _hits(docs, part, window))
    found = (
        hits.groupBy("doc_id", "row")
        .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("runs"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .select(F.col("doc_id").alias("id"), F.col("row").alias("of_row"), _covered(F.col("runs")).cast("long").alias("n_hit"), "item_ids")
    )
    counted = docs.select("doc_id", "row", F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, (F.col("row") == F.col("of_row")) & F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
