"""Hard negatives: for an anchor, rows of other labels that score just below one of its positives.

Vectors are taken as whole numbers, floor(256 * component), so scores (inner products) are exact.
Every vector gets a short code, in ``LEVELS`` steps. A step rotates what is left of the
vector, keeps one bit for the sign of each component, and stores how well the vector aligns with the
code, as their inner product. What the code doesn't explain is left for the next step. A score
is then estimated from counts of common bits with the anchor. By the inequality of Cauchy and
Schwarz, the estimate is wrong by at most the length of the unexplained rest times the length of the
anchor. Rows whose interval can't reach the best scores so far, or the range asked for, are left out;
the others are scored exactly. So the result is that of scoring all pairs.

Anchors are searched in blocks of bounded size, each against all rows: once for their positives,
and once for the negatives of each positive.

Rows without an id or a label, and rows whose vector is null or has a null or non-finite component, take no
part. Shorter vectors end in zeros. Rows that share an anchor's id are that anchor (the
smallest by label and vector), never its positives or negatives. Equal scores go by the smaller id.
Other columns are ignored. Scores must fit into 64 bits, as they do for components below 100 million / sqrt(size).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.ranking import Best, in_blocks
from sunledger.llm.tables import stored

#: Steps of a code; each leaves about 0.6 of the length that the step before has left.
LEVELS = 4
#: Bits for each component of a rotated anchor.
PLANES = 8
#: Pairs of rows and anchors that a task estimates at a time.
PAIRS = 500_000
SCALE = 256


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Rows of ``x`` times the orthogonal Hadamard matrix; their size is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


class Coder:
    """Codes of vectors of one size, and intervals of inner products from them."""

    def __init__(self, size: int):
        self.size = size
        self.width = max(64, 1 << (size - 1).bit_length())
        self.signs = np.random.default_rng(0).choice([-1.0, 1.0], (LEVELS, 2, self.width))

    def _start(self, vectors: np.ndarray) -> np.ndarray:
        return np.pad(vectors.astype(np.float64), ((0, 0), (0, self.width - self.size)))

    def _rotate(self, x: np.ndarray, level: int) -> np.ndarray:
        for signs in self.signs[level]:
            x = _hadamard(x * signs)
        return x

    def _words(self, bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=-1).view(np.uint64)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bits (row, level, word), alignment (row, level) and length of the unexplained rest."""
        x, bits, aligned = self._start(vectors), [], []
        for level in range(LEVELS):
            x = self._rotate(x, level)
            bits.append(self._words(x >= 0))
            aligned.append(np.abs(x).sum(axis=1) / np.sqrt(self.width))
            x = x - np.where(x >= 0, 1, -1) * (aligned[-1] / np.sqrt(self.width))[:, None]
        return np.stack(bits, axis=1), np.stack(aligned, axis=1), np.linalg.norm(x, axis=1)

    def queries(self, vectors: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Per level: bit planes of the rotated anchors, their step, their sum, and the length of what rounding lost."""
        x, levels = self._start(vectors), []
        for level in range(LEVELS):
            x = self._rotate(x, level)
            low = x.min(axis=1, keepdims=True)
            step = np.maximum((x.max(axis=1, keepdims=True) - low) / (2**PLANES - 1), 1e-12)
            whole = np.rint((x - low) / step).astype(np.int64)
            planes = np.stack([self._words((whole >> p & 1).astype(bool)) for p in range(PLANES)], axis=1)
            near = low + whole * step
            levels.append((planes, low[:, 0], step[:, 0], near.sum(axis=1), np.linalg.norm(x - near, axis=1)))
        return [*levels, (np.linalg.norm(x, axis=1),)]

    def estimates(self, codes: tuple[np.ndarray, ...], queries: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products (row, anchor), and how far each can be from the true one."""
        bits, aligned, rest = codes
        *levels, (lengths,) = queries
        size = np.sqrt((aligned**2).sum(axis=1) + rest**2)
        estimate, slack = np.zeros((len(rest), len(lengths))), (rest + 1e-9 * size)[:, None] * lengths + 1e-6
        for level, (planes, low, step, total, lost) in enumerate(levels):
            own = bits[:, level]
            common = np.zeros(estimate.shape, np.int64)
            for p in range(PLANES):
                for word in range(own.shape[1]):
                    common += np.bitwise_count(own[:, word, None] & planes[:, p, word]).astype(np.int64) << p
            positive = common * step + np.bitwise_count(own).sum(axis=1, dtype=np.int64)[:, None] * low
            estimate += (2 * positive - total) * (aligned[:, level, None] / np.sqrt(self.width))
            slack += aligned[:, level, None] * lost
        return estimate, slack


def _matrix(lists: pa.Array, size: int, kind: type) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, size)


def _encoder(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that adds codes to rows of id, label and vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(size)
        for batch in batches:
            bits, aligned, rest = coder.encode(_matrix(batch["vector"], size, np.int64))
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x[0].size if len(x) else 1) for x in (bits.view(np.int64), aligned)]
            columns = [*batch.columns, lists[0].cast(pa.list_(pa.int64())), lists[1].cast(pa.list_(pa.float64())), pa.array(rest)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "vector", "bits", "aligned", "rest"])

    return run


def _scored_blocks(batches: Iterator[pa.RecordBatch], size: int, anchors: list) -> Iterator[tuple]:
    """Ids, labels and vectors of some rows at a time, with the interval of their score for each anchor."""
    coder = Coder(size)
    queries = coder.queries(np.array([a.vector for a in anchors], np.int64))
    rows = max(1, PAIRS // len(anchors))
    for whole in batches:
        for start in range(0, len(whole), rows):
            batch = whole.slice(start, rows)
            bits = _matrix(batch["bits"], LEVELS * coder.width // 64, np.int64).view(np.uint64).reshape(len(batch), LEVELS, -1)
            codes = bits, _matrix(batch["aligned"], LEVELS, np.float64), batch["rest"].to_numpy()
            estimate, slack = coder.estimates(codes, queries)
            yield batch["id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"], size, np.int64), estimate - slack, estimate + slack


def _positives(anchors: list, size: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow``: the best other rows with the label of each anchor in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in anchors]
        vectors = np.array([a.vector for a in anchors], np.int64)
        for ids, labels, rows, _, highest in _scored_blocks(batches, size, anchors):
            for i, (anchor, top) in enumerate(zip(anchors, best, strict=True)):
                near = np.flatnonzero((labels == anchor.label) & (ids != anchor.id) & (highest[:, i] >= (-np.inf if top.least is None else top.least)))
                if len(near):
                    top.add(rows[near] @ vectors[i], ids[near])
        found = [len(top.ids) for top in best]
        columns = np.repeat([a.id for a in anchors], found), np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score"])

    return run


def _negatives(anchors: list, size: int, k: int, lowest_pct: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow``: the best rows of other labels in the range of each positive in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[Best(k) for _ in a.positives] for a in anchors]
        vectors = np.array([a.vector for a in anchors], np.int64)
        for ids, labels, rows, lowest, highest in _scored_blocks(batches, size, anchors):
            for i, (anchor, tops) in enumerate(zip(anchors, best, strict=True)):
                # The least score that can still count for any positive, and the greatest for any.
                least = min(max(lowest_pct * p.score / 100, -np.inf if top.least is None else top.least) for p, top in zip(anchor.positives, tops, strict=True))
                most = max(p.score for p in anchor.positives)
                near = np.flatnonzero((labels != anchor.label) & (ids != anchor.id) & (highest[:, i] >= least) & (lowest[:, i] <= most))
                scores = rows[near] @ vectors[i]
                for p, top in zip(anchor.positives, tops, strict=True):
                    fits = (lowest_pct * p.score <= 100 * scores) & (scores <= p.score)
                    if fits.any():
                        top.add(scores[fits], ids[near][fits])
        pairs = [(a.id, p.id, p.score, top) for a, tops in zip(anchors, best, strict=True) for p, top in zip(a.positives, tops, strict=True)]
        found = [len(top.ids) for *_, top in pairs]
        columns = [np.repeat(np.array([pair[c] for pair in pairs]), found) for c in range(3)]
        columns += [np.concatenate([top.ids for *_, top in pairs]), np.concatenate([top.scores for *_, top in pairs])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return run


def _for_each_block(rows: DataFrame, anchors: DataFrame, most: int, search: Callable, schema: str) -> DataFrame:
    """Results of one pass over ``rows`` for each block of at most ``most`` anchors."""
    parts = [rows.mapInArrow(search(block), schema) for block in in_blocks(anchors.toLocalIterator(), lambda _: 1, most)]
    return reduce(DataFrame.unionByName, parts) if parts else rows.sparkSession.createDataFrame([], schema)


def _first(rows: DataFrame, group: list[str], score: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows of each group with the highest score, with their rank."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), key)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest_pct: int = 80, block_anchors: int = 1000) -> DataFrame:
    """Hard negatives of the rows (vec_id, embedding, label) that ``is_anchor`` picks.

    An anchor's positives are the best ``positives`` other rows of its label. For each, the best
    ``negatives`` rows of other labels are returned that score at least ``lowest_pct`` percent of
    the positive's score, and not above it. ``block_anchors`` bounds the anchors of one pass.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    taken = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    size = max(1, taken.agg(F.max(F.size("embedding"))).first()[0] or 0)
    vector = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("embedding")))
    plain = taken.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), vector.alias("vector"))
    coded = "id long, label long, vector array<long>, bits array<long>, aligned array<double>, rest double"
    rows = stored(plain.mapInArrow(_encoder(size), coded), "vector-codes")

    chosen = taken.where(is_anchor).select(F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row"))
    anchors = stored(chosen.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "anchors")
    found = _for_each_block(rows, anchors, block_anchors, lambda block: _positives(block, size, positives), "anchor_id long, positive_id long, positive_score long")
    best = _first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    own = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    matched = stored(anchors.join(own, "id"), "anchors-with-positives")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _for_each_block(rows, matched, block_anchors, lambda block: _negatives(block, size, negatives, lowest_pct), schema)
    ranked = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
