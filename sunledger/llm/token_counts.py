"""Token counts of texts under a byte-level byte-pair vocabulary.

A count needs no token identifiers: every symbol a merge removes lowers it by one, so
a piece of text has as many tokens as bytes minus merges. Merges are found with a heap
of adjacent pairs over a doubly linked list of symbols, O(n log n) in the length of the
piece, so even a piece of a million letters is counted whole.
"""

from __future__ import annotations

import heapq
import json
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: Splits a text into the pieces within which byte-level vocabularies merge.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A blank before white space: there a text cannot be cut at its blanks.
LOOSE_BLANK = regex.compile(r" (?:\s|$)")
#: Chunks whose counts one task remembers (about 150 bytes each).
REMEMBERED = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabulary files write for each byte, and its byte.

    Printable Latin-1 letters stand for themselves; the other bytes take the letters
    from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def read_merges(file_text: str) -> tuple[dict[int, int], list[str]]:
    """Merge table and special strings of a ``tokenizer.json`` text.

    Symbols are numbered: bytes 0 to 255, then the result of each merge in order of rank,
    so a lower result number means an earlier merge. The table maps a pair of adjacent
    symbols, packed as ``left << 32 | right``, to the symbol that replaces them.
    """
    spec = json.loads(file_text)
    special = spec.get("added_tokens") or []
    if any(t[flag] for t in special for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError("special tokens that absorb their surroundings are not supported")
    numbers = byte_letters()
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[numbers[left] << 32 | numbers[right]] = 256 + rank
        if numbers.setdefault(left + right, 256 + rank) != 256 + rank:
            raise ValueError(f"two merges result in {left + right!r}")
    return merges, [t["content"] for t in special]


def count_merged(piece: bytes, merges: dict[int, int]) -> int:
    """Symbols left of ``piece`` once no adjacent pair can be merged.

    Heap entries are ``merge result << 32 | position``: the lowest rank comes first, and
    of equal ranks the leftmost pair.
    """
    symbols = list(piece)
    n = left = len(symbols)
    find, push, pop = merges.get, heapq.heappush, heapq.heappop
    # What the pair that starts at each position would merge into, 0 for nothing.
    into = [find(a << 32 | b, 0) for a, b in zip(symbols, symbols[1:])]
    heap = [merged << 32 | i for i, merged in enumerate(into) if merged]
    if not heap:
        return n
    heapq.heapify(heap)
    into.append(0)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        entry = pop(heap)
        i, merged = entry & 0xFFFFFFFF, entry >> 32
        if into[i] != merged:  # another merge has taken one of its symbols
            continue
        j = after[i]
        into[j] = into[i] = 0
        symbols[i], after[i] = merged, (k := after[j])
        left -= 1
        if k < n:
            before[k] = i
            if found := find(merged << 32 | symbols[k]):
                into[i] = found
                push(heap, found << 32 | i)
        h = before[i]
        if h >= 0:
            into[h] = found = find(symbols[h] << 32 | merged, 0)
            if found:
                push(heap, found << 32 | h)
    return left


class TokenCounter:
    """Counts tokens of texts; remembers the counts of chunks it has seen."""

    def __init__(self, file_text: str) -> None:
        self.merges, special = read_merges(file_text)
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.seen: dict[str, int] = {}

    def chunk(self, text: str) -> int:
        """Tokens of a text that is cut at no blank."""
        return sum(count_merged(piece.encode("utf-8", "surrogatepass"), self.merges) for piece in PIECES.findall(text))

    def plain(self, text: str) -> int:
        """Tokens of a text without special strings.

        No piece reaches across a blank that a visible character follows, so chunks cut
        there are counted alone and repeated ones only once.
        """
        if LOOSE_BLANK.search(text):
            return self.chunk(text)
        first, *rest = text.split(" ")
        total, seen = self.chunk(first), self.seen
        for word, times in Counter(rest).items():
            count = seen.get(word)
            if count is None:
                count = self.chunk(" " + word)
                if len(word) <= 64:
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen[word] = count
            total += count * times
        return total

    def count(self, text: str | None) -> int:
        """Tokens of ``text``; a special string is one token; null has none."""
        if not text:
            return 0
        if self.special is None:
            return self.plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.plain(part) for part in parts if part)


def token_count(spark: SparkSession, tokenizer_file: str) -> Callable[[str], Column]:
    """A column function that counts the tokens of a text column.

    ``tokenizer_file`` is read on the driver and broadcast: its size is that of one
    vocabulary, whatever the size of the corpus.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf(LongType())
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(vocabulary.value)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return counted


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens.

    One row per input row. Null and empty texts have 0 bytes and 0 tokens. Other columns
    of ``docs`` are neither read nor returned.
    """
    counted = token_count(docs.sparkSession, tokenizer_file)
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        counted("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
