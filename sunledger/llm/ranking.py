"""Keeping the best few rows of a stream of scored ones inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np


class Best:
    """The ``k`` highest scores seen so far; equal scores go by the smaller id."""

    def __init__(self, k: int):
        self.k = k
        self.scores = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)

    @property
    def least(self) -> int | None:
        """The score that a new row must reach to have a chance; None while there is room."""
        return int(self.scores[-1]) if len(self.scores) == self.k else None

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        first = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[first], ids[first]


def in_blocks(rows: Iterable, size_of, most: int) -> Iterator[list]:
    """Lists of rows whose sizes add up to ``most`` at most; a larger row is a list of its own."""
    block, size = [], 0
    for row in rows:
        if block and size + size_of(row) > most:
            yield block
            block, size = [], 0
        block.append(row)
        size += size_of(row)
    if block:
        yield block
