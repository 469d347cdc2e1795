"""Ranked lexical search: the documents that match the words of each item best.

Documents are indexed once: the distinct terms of each with their counts, stored by Spark.
Items are searched in blocks of bounded size, each block in one pass over the index. A task
holds a bitmap of its documents for every term of the block. For an item, the bitmaps of
its terms tell which of them each document has; documents with the same set form a
group. No document of a group can score more than the sum of the highest contributions of its
terms, so groups are taken by falling bound, until the next bound is below the lowest
of the best scores so far. Every document that could rank is scored in full.

A term is a run of characters other than ASCII punctuation, blanks and controls; only A-Z
are lower-cased. Scores are whole numbers, so the ranks don't depend on how the table is split:

* weight of a term: floor(1000 * ln((2N + 2) / (2df + 1))), with N documents that have a term, df of them this one;
* length of a document: m = 75 + 25 * n * N div L, with n terms of its own, L of all documents;
* score: sum over the item's terms, repeats included, of weight * (10^9 * tf div (1000 * tf + 12 * m)).

Nulls and empty texts have no terms and match nothing. Documents without an id count in the
statistics, but are never returned. Repeated documents rank one after the other. Each row of
the items is searched by itself; an item without matches has no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.ranking import Best, in_blocks
from sunledger.llm.tables import stored

#: What each byte of a text becomes: A-Z lower case, other ASCII but digits and letters a blank.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Entries (terms times documents) of the table of contributions that a task holds at a time.
CELLS = 4_000_000


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, terms, counts, totals = [0], [], [], []
        for text in batch["text"].cast(pa.large_binary()).to_pylist():
            found = Counter((text or b"").translate(TERM_BYTES).split())
            terms += found.keys()
            counts += found.values()
            lengths.append(len(terms))
            totals.append(found.total())
        ends = pa.array(lengths, pa.int32())
        values = [
            batch["id"],
            pa.array(totals, pa.int64()),
            pa.ListArray.from_arrays(ends, pa.array(terms, pa.binary()).cast(pa.string())),
            pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
        ]
        yield pa.RecordBatch.from_arrays(values, ["id", "n_terms", "terms", "counts"])


def index_terms(texts: DataFrame, key: str) -> DataFrame:
    """Per row of ``texts``: ``id`` (from ``key``), number of terms, distinct terms and their counts."""
    rows = texts.select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_count_terms, "id long, n_terms long, terms array<string>, counts array<int>")


def _weighed_items(items: DataFrame, index: DataFrame, n_docs: int) -> DataFrame:
    """Per item: its terms that occur in the documents, each with its repeats and weight."""
    numbered = stored(index_terms(items, "item_id").withColumn("query", F.monotonically_increasing_id()), "search-items")
    wanted = numbered.select(F.explode("terms").alias("term")).distinct()
    frequencies = index.select(F.explode("terms").alias("term")).join(wanted, "term").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    per_term = numbered.select("query", "id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    per_term = per_term.select("query", "id", F.col("t.terms").alias("term"), F.col("t.counts").alias("times"))
    weighed = per_term.join(frequencies.select("term", weight.alias("weight")), "term")
    return weighed.groupBy("query", "id").agg(F.collect_list(F.struct("term", "times", "weight")).alias("terms"))


def _searcher(items: list, n_docs: int, n_terms: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that finds the best documents of its task for each item of a block."""
    vocabulary = sorted({t.term for item in items for t in item.terms})
    place = {term: i for i, term in enumerate(vocabulary)}
    terms = [np.array([place[t.term] for t in item.terms]) for item in items]
    weights = [np.array([t.times * t.weight for t in item.terms], np.int64) for item in items]
    keys = [(item.query, item.id) for item in items]

    def contributions(docs: pa.RecordBatch) -> np.ndarray:
        """Per term of the block and document: what one such term of an item adds to the score."""
        lengths = docs["n_terms"].to_numpy()
        m = 75 + 25 * lengths * n_docs // n_terms
        found = pc.index_in(docs["terms"].flatten(), value_set=pa.array(vocabulary, pa.string())).fill_null(-1).to_numpy()
        doc = np.repeat(np.arange(len(docs)), pc.list_value_length(docs["terms"]).to_numpy())
        known = found >= 0
        doc, tf = doc[known], docs["counts"].flatten().to_numpy()[known].astype(np.int64)
        added = np.zeros((len(vocabulary), len(docs)), np.int32)
        added[found[known], doc] = 1_000_000_000 * tf // (1000 * tf + 12 * m[doc])
        return added

    def search(docs: pa.RecordBatch, best: list[Best]) -> None:
        added, ids = contributions(docs), docs["id"].to_numpy()
        has, highest = added > 0, added.max(axis=1).astype(np.int64)
        for own, weight, top in zip(terms, weights, best, strict=True):
            # One bit for each term of the item, in whole 64-bit words, so that equal masks are equal values.
            bits = np.packbits(has[own], axis=0).T
            masks = np.zeros((len(ids), -(-len(own) // 64) * 8), np.uint8)
            masks[:, : bits.shape[1]] = bits
            kind = np.uint64 if masks.shape[1] == 8 else np.dtype((np.void, masks.shape[1]))
            groups, group = np.unique(masks.view(kind).ravel(), return_inverse=True)
            held = np.unpackbits(groups.view(np.uint8).reshape(len(groups), -1), axis=1)[:, : len(own)]
            bound = (held @ (weight * highest[own]))[group]
            wanted = np.flatnonzero(bound >= max(1, top.least or 0))
            wanted = wanted[np.argsort(-bound[wanted], kind="stable")]
            at, step = 0, 4 * k
            while at < len(wanted) and bound[wanted[at]] >= (top.least or 0):
                part = wanted[at : at + step]
                score = weight @ added[np.ix_(own, part)].astype(np.int64)
                top.add(score[score > 0], ids[part][score > 0])
                at, step = at + step, 2 * step

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in items]
        rows = max(8, CELLS // max(1, len(vocabulary)))
        for batch in batches:
            for start in range(0, len(batch), rows):
                search(batch.slice(start, rows), best)
        found = [len(top.ids) for top in best]
        columns = [np.repeat(np.array([key[i] for key in keys], object if i else np.int64), found) for i in range(2)]
        columns += [np.concatenate([top.ids for top in best]), np.concatenate([top.scores for top in best])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "item_id", "doc_id", "score"])

    return run


def search_documents(documents: DataFrame, items: DataFrame, k: int = 20, block_terms: int = 20_000) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each item (item_id, text).

    Returns item_id, rank from 1, doc_id and score. Only scores above 0 rank; equal ones go by
    doc_id. ``block_terms`` bounds the terms of the items that are searched in one pass.
    """
    index = stored(index_terms(documents, "doc_id"), "term-index")
    n_docs, n_terms = index.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    found_in = index.where("id is not null and n_terms > 0")
    weighed = stored(_weighed_items(items, index, n_docs), "weighed-items")
    schema = "query long, item_id long, doc_id long, score long"
    blocks = in_blocks(weighed.toLocalIterator(), lambda item: len(item.terms), block_terms)
    parts = [found_in.mapInArrow(_searcher(block, n_docs, n_terms, k), schema) for block in blocks]
    found = reduce(DataFrame.unionByName, parts) if parts else documents.sparkSession.createDataFrame([], schema)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
