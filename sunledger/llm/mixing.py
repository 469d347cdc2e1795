"""Interleaving of sources so that every stretch of the corpus keeps target weights.

Documents of a source are shuffled and cut into blocks. As in proportionate-fair
scheduling, block i of a source with weight w may not run before slot (i - 1) / w and must
run by slot i / w; of the blocks that may run, the one with the earliest deadline comes
first. After any number of slots, each source is then less than one block off its target.

Release times and deadlines come from the exact weights and the number of the block in the
whole corpus, so no error builds up. The driver works out the slot of every block, one
number for each ``block_docs`` documents, and stores the slots in pieces as it goes, so it
never holds the whole schedule. A document finds its slot by its rank within its source.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain, islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.session import new_run_dir

#: Ranges of the shuffled order of a source in which documents are numbered separately.
RANGES_BITS = 12
#: Blocks of a source in one row of the stored schedule (a lap), and rows written at once.
LAP_BLOCKS = 1000
PIECE_LAPS = 2000
LAPS = "pool string, lap long, slots array<long>"


def schedule(weights: dict[str, float], blocks: dict[str, int]) -> Iterator[tuple[str, int, list[int]]]:
    """Slot of each of the ``blocks`` of every source: earliest deadline first among released ones.

    Yields each source with the number of a lap and the slots of the lap's blocks. A source
    goes on taking its slots when it has run out of blocks; they stay empty.
    """
    exact = {source: Fraction(weight) for source, weight in weights.items()}
    scale = math.lcm(*(x.denominator for x in exact.values()))
    parts = {source: int(x * scale) for source, x in exact.items()}
    total = sum(parts.values())
    released: list[tuple[int, str, int]] = []
    waiting = [(0, source, 0) for source in sorted(parts)]
    laps: dict[str, list[int]] = {source: [] for source in parts}
    left, slot = sum(blocks.get(source, 0) for source in parts), 0
    while left:
        while waiting and waiting[0][0] <= slot:
            _, source, i = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(i + 1) * total // parts[source]), source, i))
        _, source, i = heapq.heappop(released)
        if i < blocks.get(source, 0):
            laps[source].append(slot)
            left -= 1
            if len(laps[source]) == LAP_BLOCKS or i + 1 == blocks[source]:
                yield source, i // LAP_BLOCKS, laps[source]
                laps[source] = []
        heapq.heappush(waiting, ((i + 1) * total // parts[source], source, i + 1))
        slot += 1


def stored_schedule(spark: SparkSession, laps: Iterator[tuple[str, int, list[int]]]) -> DataFrame:
    """The laps of a schedule as a table, written piece by piece."""
    path = f"{new_run_dir(spark, 'mixing-schedule')}/laps"
    # An empty first piece gives a schedule without blocks a table, too.
    for piece in chain([[]], iter(lambda: list(islice(laps, PIECE_LAPS)), [])):
        spark.createDataFrame(piece, LAPS, verifySchema=False).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(LAPS).parquet(path)


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    source: str = "source",
    block_docs: int = 16,
    exponent: float = 0.7,
    shards: int | None = None,
) -> DataFrame:
    """All documents in an order that interleaves their sources by target weight.

    ``weights`` maps sources to positive weights; documents of other sources, or without
    one, share the weight under ``""``, or the least weight given if there is none. Without
    ``weights``, sources weigh by their size to the power ``exponent``.

    Returns every row with all its columns, and two more (existing ones of these names are
    replaced): ``mix_slot``, the slot of the row's block, and ``mix_place``, its place in
    the block. Sorted by both, the corpus keeps the target weights at every point; a source
    that runs out leaves its slots empty, and the others go on in proportion. Partitions
    hold that order one after the other; ``shards`` sets their number.
    """
    pool = F.coalesce(F.col(source).cast("string"), F.lit(""))
    if weights:
        if min(weights.values()) <= 0:
            raise ValueError("weights must be positive")
        pool = F.when(pool.isin(list(weights)), pool).otherwise("")
    sizes = {row["pool"]: row["n"] for row in docs.groupBy(pool.alias("pool")).agg(F.count("*").alias("n")).collect()}
    weights = dict(weights or {name: n**exponent for name, n in sizes.items()})
    if "" in sizes:
        weights.setdefault("", min(weights.values()))
    laps = stored_schedule(docs.sparkSession, schedule(weights, {name: -(-n // block_docs) for name, n in sizes.items()}))

    # Two hashes order the rows, so that only equal ones tie; nulls count by their column.
    content = [F.col(f"`{c}`").cast("string") for c in docs.columns]
    content += [x.isNull() for x in content]
    rows = docs.select(F.struct("*").alias("doc"), pool.alias("pool"), F.xxhash64(*content).alias("order"), F.hash(*content).alias("tie"))
    rows = rows.withColumn("range", F.shiftrightunsigned("order", 64 - RANGES_BITS))
    # Ranks: numbers within each range, plus the sizes of the ranges before it.
    counts = rows.groupBy("pool", "range").agg(F.count("*").alias("n"))
    before = Window.partitionBy("pool").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("pool", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("pool", "range").orderBy("order", "tie")
    ranked = rows.withColumn("number", F.row_number().over(within) - 1).join(starts, ["pool", "range"])
    ranked = ranked.withColumn("rank", F.col("start") + F.col("number")).drop("start", "number", "order", "tie", "range")
    block = F.floor(F.col("rank") / block_docs)
    turn = F.pmod(block, F.lit(LAP_BLOCKS)).cast("int")
    # The schedule grows with the corpus: Spark broadcasts it only while its files are small.
    placed = ranked.withColumns({"lap": F.floor(block / LAP_BLOCKS), "turn": turn}).join(laps, ["pool", "lap"])
    placed = placed.select("doc", F.get("slots", "turn").alias("mix_slot"), F.pmod(F.col("rank"), F.lit(block_docs)).cast("int").alias("mix_place"))
    order = ["mix_slot", "mix_place"]
    placed = placed.repartitionByRange(shards, *order) if shards else placed.repartitionByRange(*order)
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in ("mix_slot", "mix_place")]
    return placed.sortWithinPartitions(*order).select(*kept, "mix_slot", "mix_place")
