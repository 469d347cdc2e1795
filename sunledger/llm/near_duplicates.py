"""Groups of near-duplicate documents by HyperMinHash signatures.

Documents are sets of word shingles. A signature keeps, for each of 128 hash buckets, the
smallest hash as its count of leading zeros and the bits that follow: 16 bits where a plain
signature needs 64. Documents whose signatures agree on a band of registers become
candidates. Within a cluster of candidates, the Jaccard similarity estimated from the
registers, less the matches that compression causes, rules out most pairs of large sets; the
others are compared on their full sets. Documents with equal sets are searched as one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.components import connected_components
from sunledger.llm.tables import stored

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
#: Registers in a band, and bands. A pair of similarity 0.8 shares no band once in 20,000.
BAND, BANDS = 5, 25
#: Chance that a compressed register matches though the smallest hashes differ.
FALSE_MATCH = 0.17 * 2.0**-MANTISSA_BITS
#: Sets of fewer shingles leave registers empty or crowded, so no estimate rules them out.
SMALL_SET = 200
#: Shingles and documents that one task compares with one another.
BLOCK_SHINGLES, BLOCK_DOCS = 1_000_000, 4_000
#: Words whose hash a task remembers.
REMEMBERED = 1_000_000

_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * _MIX2
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


class _WordHashes(dict):
    """A 64-bit hash of each word, the same in every process."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def shingle_set(text: str | None, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of ``size`` words.

    Only A-Z are put in lower case and only ASCII white space parts words, as ``bytes``
    does both. A shorter text is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    codes = np.fromiter((hashes[w] for w in words), dtype=np.uint64, count=len(words))
    if not words:
        return codes
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        mixed = _mixed(mixed * _MIX + codes[k : len(codes) - size + 1 + k])
    return np.unique(mixed)


#: For each bucket, the order in which it borrows from others when it is empty.
LENDERS = np.array([np.random.default_rng(k).permutation(BUCKETS) for k in range(BUCKETS)])
_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)


def registers_of(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of non-empty sets, one row each.

    Sorted hashes begin a bucket with its smallest one. An empty bucket takes the register
    of the first filled one in an order of its own, so small sets have full signatures.
    """
    least = np.zeros((len(sets), BUCKETS), dtype=np.uint64)
    filled = np.zeros((len(sets), BUCKETS), dtype=bool)
    for i, hashes in enumerate(sets):
        at = np.searchsorted(hashes, _STARTS)
        filled[i] = np.diff(at, append=len(hashes)) > 0
        least[i] = hashes[np.minimum(at, len(hashes) - 1)] - _STARTS
    mantissa, exponent = np.frexp(least.astype(np.float64))
    registers = ((exponent << MANTISSA_BITS) + ((2 * mantissa - 1).clip(0) * (1 << MANTISSA_BITS)).astype(np.int64)).astype(np.uint16)
    for at in range(0, len(sets), 256):
        part = slice(at, at + 256)
        lender = LENDERS[np.arange(BUCKETS), filled[part][:, LENDERS].argmax(axis=2)]
        lender = np.where(filled[part], np.arange(BUCKETS), lender)
        registers[part] = np.take_along_axis(registers[part], lender, axis=1)
    return registers


def bands_of(registers: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(registers), BANDS))
    for k in range(BAND):
        keys = _mixed(keys * _MIX + registers[:, k : BAND * BANDS : BAND].astype(np.uint64))
    return keys.view(np.int64)


def estimated_similarity(registers: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of each signature with each other one, corrected for false matches."""
    same = np.zeros((len(registers), len(others)), dtype=np.uint8)
    for k in range(BUCKETS):
        same += registers[:, k, None] == others[None, :, k]
    return (same / BUCKETS - FALSE_MATCH) / (1 - FALSE_MATCH)


def linked(ids: np.ndarray, sets: list[np.ndarray], threshold_pct: int) -> np.ndarray:
    """For each document, the first one of its linked group; ``ids`` are in ascending order.

    Intersections are counted exactly, as products of 0/1 rows over the shingles that at
    least two of the documents share.
    """
    n = len(ids)
    group = np.arange(n)
    sizes = np.array([len(s) for s in sets])
    registers = registers_of(sets)
    owner = np.repeat(np.arange(n), sizes)
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[shingle] > 1
    column = np.cumsum(times > 1) - 1
    owner, shingle = owner[shared], column[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    width = max(1, 8_000_000 // n)
    cuts = np.searchsorted(shingle, np.arange(0, (times > 1).sum() + width, width))
    # Four standard deviations below the threshold; a true link falls there once in 30,000.
    least = threshold_pct / 100 - 4 * np.sqrt(threshold_pct / 100 * (1 - threshold_pct / 100) / BUCKETS)
    for at in range(0, n, 1000):
        rows = slice(at, min(at + 1000, n))
        likely = (estimated_similarity(registers[rows], registers) >= least) | (sizes[rows, None] < SMALL_SET) | (sizes < SMALL_SET)
        likely[np.arange(rows.stop - at), np.arange(at, rows.stop)] = False
        if not likely.any():
            continue
        common = np.zeros((rows.stop - at, n), dtype=np.float32)
        for k, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            present = np.zeros((n, width), dtype=np.float32)
            present[owner[start:stop], shingle[start:stop] - k * width] = 1
            common += present[rows] @ present.T
        links = likely & (100 * common >= threshold_pct * (sizes[rows, None] + sizes[None, :] - common))
        for i in np.flatnonzero(links.any(axis=1)):
            groups = np.unique(np.append(group[links[i]], group[at + i]))
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return ids[group]


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: set size, a fingerprint of the set, and the keys of its bands."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                sets = [shingle_set(text, shingle_words, hashes) for text in part["text"]]
                full = [s for s in sets if len(s)]
                keys = iter(bands_of(registers_of(full)))
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].array,
                        "n_shingles": [len(s) for s in sets],
                        "content": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                        "bands": [next(keys) if len(s) else None for s in sets],
                    }
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(signed, "doc_id long, n_shingles long, content binary, bands array<long>")


def _clusters(distinct: DataFrame) -> DataFrame:
    """Candidates: documents joined by chains of shared bands, dealt into blocks.

    Each document is tied to the first one with the same band, so a band shared by n
    documents gives n - 1 ties.
    """
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    first = banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    ties = banded.join(first, "band").select("doc_id", "first").where("doc_id <> first")
    clusters = connected_components(ties).withColumnsRenamed({"node": "doc_id", "component": "cluster"})
    members = stored(distinct.select("doc_id", "content", "n_shingles").join(clusters, "doc_id"), "duplicate-candidates")
    blocks = members.groupBy("cluster").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCS)).cast("int").alias("blocks"))
    return members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))


def _links(docs: DataFrame, members: DataFrame, shingle_words: int, threshold_pct: int) -> DataFrame:
    """Ties between linked documents, enough to connect every linked group.

    Every two blocks of a cluster meet in one task, which holds no more than two blocks.
    """

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        hashes = _WordHashes()
        group = group.sort_values("doc_id", kind="stable").reset_index(drop=True)
        sets = [shingle_set(text, shingle_words, hashes) for text in group["text"]]
        ids = group["doc_id"].to_numpy()
        first = linked(ids, sets, threshold_pct)
        return pd.DataFrame({"doc_id": ids, "first": first})[first != ids]

    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = members.select("doc_id", "cluster", "block", other).select("doc_id", "cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # Candidates grow with the corpus, so they are never broadcast.
    return texts.join(dealt.distinct().hint("merge"), "doc_id").groupBy("cluster", "i", "j").applyInPandas(compared, "doc_id long, first long")


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold_pct: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least 0.8.

    One row per input row: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest ``doc_id`` reachable over links. Null and empty texts
    have an empty set and are linked with nothing. Rows that repeat a ``doc_id`` are one
    document with several texts. A null ``doc_id`` has a null component.
    """
    signed = stored(signatures(docs, shingle_words), "signatures")
    distinct = signed.where("content is not null and doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    distinct = stored(distinct, "distinct-sets")
    links = _links(docs, _clusters(distinct), shingle_words, threshold_pct)
    copies = signed.join(distinct.select("content", F.col("doc_id").alias("first")), "content").where("doc_id <> first").select("doc_id", "first")
    groups = connected_components(links.unionByName(copies)).withColumnsRenamed({"node": "doc_id"})
    return signed.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
