"""Attention over the earlier words of a text, whose values are counted continuations.

A text is a sequence of word symbols. To predict the next one, each of the last eight places
offers what has followed its symbol at that distance; one more place offers what is frequent
in all texts. How much a place weighs depends on its symbol and on the newest one.
The offers are counts over all texts, so only the weights have to be learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: For each distance back, the table that counts continuations; far places share theirs.
TABLE = (0, 1, 2, 2, 3, 3, 3, 3)
TABLES, PLACES = max(TABLE) + 1, len(TABLE) + 1
#: Places predicted at once, so that what is worked out for them stays in the processor's cache.
RUN = 16_384


class WordAttention(NamedTuple):
    """Counted continuations, and what a place weighs by its own symbol (key) and by the newest (query)."""

    counts: np.ndarray
    keys: np.ndarray
    queries: np.ndarray


def _joined(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All sequences in a row, each after as many ends of text as there are distances, and where their symbols are."""
    gap = len(TABLE)
    lengths = np.array([len(s) for s in sequences], dtype=np.int64)
    at = np.arange(lengths.sum()) + np.repeat(np.arange(1, len(lengths) + 1) * gap, lengths)
    row = np.zeros(int(lengths.sum()) + gap * len(lengths), dtype=np.int32)
    row[at] = np.concatenate([*sequences, np.zeros(0, dtype=np.int32)])
    return row, at


def count_continuations(sequences: list[np.ndarray], counts: np.ndarray) -> None:
    """Add to ``counts`` how often each symbol follows each other one, for every table of distances."""
    row, at = _joined(sequences)
    size = counts.shape[1]
    for back, table in enumerate(TABLE, 1):
        counts[table] += np.bincount(row[at - back] * size + row[at], minlength=size * size).reshape(size, size).astype(counts.dtype)


def unweighted(counts: np.ndarray) -> WordAttention:
    """A model in which all places weigh the same."""
    weights = np.zeros((PLACES, counts.shape[1]))
    return WordAttention(counts.astype(np.float32), weights, weights.copy())


class WordPredictor:
    """Predicts the symbols of sequences, and learns how much places weigh."""

    def __init__(self, model: WordAttention) -> None:
        self.keys, self.queries = model.keys.copy(), model.queries.copy()
        self.size = model.counts.shape[1]
        follows = model.counts[0].sum(axis=0, dtype=np.float64)
        self.frequency = ((follows + 1) / (follows.sum() + self.size)).astype(np.float32)
        self.counts, self.totals = model.counts, model.counts.sum(axis=2, dtype=np.float64).astype(np.float32)
        self.offers = ((self.counts + self.frequency) / (self.totals + 1)[:, :, None]).ravel()

    def _runs(self, sequences: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Symbols to predict, and the symbols at each distance back."""
        row, at = _joined(sequences)
        for start in range(0, len(at), RUN):
            places = at[start : start + RUN]
            yield row[places], np.stack([row[places - back] for back in range(1, PLACES)])

    def log10(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Sum of the log10 probabilities of each sequence's symbols."""
        keys, queries = np.exp(self.keys).astype(np.float32), np.exp(self.queries).astype(np.float32)
        found = []
        for goal, earlier in self._runs(sequences):
            total = queries[0][earlier[0]]
            likely = total * self.frequency[goal]
            for place, (table, symbols) in enumerate(zip(TABLE, earlier), 1):
                weight = keys[place][symbols] * queries[place][earlier[0]]
                total += weight
                likely += weight * self.offers[(symbols + table * self.size) * self.size + goal]
            found.append(np.log10(likely / total))
        ends = np.cumsum([0, *map(len, sequences)])
        sums = np.concatenate([[0.0], np.cumsum(np.concatenate([*found, np.zeros(0)]), dtype=np.float64)])
        return np.diff(sums[ends])

    def learn(self, sequences: list[np.ndarray]) -> None:
        """One step towards the weights under which the sequences are likeliest.

        The sequences are among those counted, so each symbol is left out of what its places offer for it.
        """
        keys, queries = np.exp(self.keys).astype(np.float32), np.exp(self.queries).astype(np.float32)
        slope, bend = np.zeros((2, PLACES, self.size)), np.zeros((2, PLACES, self.size))
        for goal, earlier in self._runs(sequences):
            weights, offers = np.empty((2, PLACES, len(goal)), dtype=np.float32)
            weights[0], offers[0] = queries[0][earlier[0]], self.frequency[goal]
            for place, (table, symbols) in enumerate(zip(TABLE, earlier), 1):
                weights[place] = keys[place][symbols] * queries[place][earlier[0]]
                seen = self.counts.ravel()[(symbols + table * self.size) * self.size + goal]
                offers[place] = (seen - 1 + offers[0]) / self.totals[table][symbols]
            weights /= weights.sum(axis=0)
            offers *= weights
            offers /= offers.sum(axis=0)
            offers -= weights
            weights *= 1 - weights
            for place in range(PLACES):
                for kind, symbols in enumerate((earlier[max(place - 1, 0)], earlier[0])):
                    slope[kind, place] += np.bincount(symbols, offers[place], self.size)
                    bend[kind, place] += np.bincount(symbols, weights[place], self.size)
        # Half a step each, as both weigh the same places.
        change = slope / (bend + 1) / 2
        change[0, 0] = 0
        self.keys += change[0]
        self.queries += change[1]
