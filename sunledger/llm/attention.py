"""A small causal self-attention model over symbols, trained and applied in numpy.

A sequence is cut into blocks of eight symbols. Each block is scored together with the one
before it: its symbols attend to all earlier ones of both, so every symbol is scored once
and has at least eight others before it.

Symbols are predicted in two steps, first their group and then the symbol within it, so a
prediction weighs two short lists instead of all symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BLOCK = 8
#: Symbols in a group; symbol s belongs to group s // GROUP.
GROUP = 64
#: Places whose symbols are weighed at once. Matrix products stay so small that the numeric
#: library computes each in one thread; its waiting threads cost more than they gain.
RUN = 128
#: The last eight places of a window ask; a place sees itself and those before it.
HIDDEN = np.where(np.arange(2 * BLOCK) > BLOCK + np.arange(BLOCK)[:, None], np.float32(-1e9), np.float32(0))


class Attention(NamedTuple):
    """Weights; symbol 0 ends a text and also stands before its start."""

    symbols: np.ndarray
    places: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    join: np.ndarray
    groups: np.ndarray
    group_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray


def blocks(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of known symbols, the symbols to predict (-1: none), and their sequence.

    An empty block goes before every sequence, so the block before one is never another's.
    """
    lengths = np.array([len(s) for s in sequences], dtype=np.int64)
    sizes = 1 - -lengths // BLOCK
    starts = (np.cumsum(sizes) - sizes) * BLOCK
    wanted = np.full(int(sizes.sum()) * BLOCK, -1)
    wanted[np.arange(lengths.sum()) + np.repeat(starts + BLOCK - np.cumsum(lengths) + lengths, lengths)] = np.concatenate([*sequences, np.zeros(0, dtype=np.int64)])
    known = np.zeros_like(wanted)
    known[1:] = np.maximum(wanted[:-1], 0)
    known[starts] = 0
    return known.reshape(-1, BLOCK), wanted.reshape(-1, BLOCK), np.repeat(np.arange(len(sizes)), sizes)


def _by_group(goal: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Runs of places where a symbol of the same group is next, with that group."""
    group = np.where(goal < 0, -1, goal // GROUP).astype(np.int16)
    order = np.argsort(group, kind="stable")
    group = group[order]
    first = int(np.searchsorted(group, 0))
    ends = [*(first + np.flatnonzero(np.diff(group[first:])) + 1).tolist(), len(group)]
    for end in ends:
        for at in range(first, end, RUN):
            yield int(group[at]), order[at : min(at + RUN, end)]
        first = end


def _sum_rows(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the ``values`` that belong to each of ``size`` rows."""
    order = np.argsort(rows, kind="stable")
    found, starts = np.unique(rows[order], return_index=True)
    total = np.zeros((size, values.shape[1]), dtype=values.dtype)
    total[found] = np.add.reduceat(values[order], starts, axis=0)
    return total


def untrained(size: int, width: int = 24) -> Attention:
    """Small random weights for ``size`` symbols, the same at every call."""
    rng = np.random.default_rng(7)
    shapes = [(size, width), (2 * BLOCK, width), *[(width, width)] * 4]
    n_groups = -(-size // GROUP)
    shapes += [(width, n_groups), (n_groups,), (n_groups, width, GROUP), (n_groups, GROUP)]
    return Attention(*(rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes))


class Learner:
    """Minimises the cross-entropy of the next symbol with Adam, step by step."""

    def __init__(self, model: Attention) -> None:
        self.weights = [x.copy() for x in model]
        self.mean, self.square = [np.zeros_like(x) for x in model], [np.zeros_like(x) for x in model]
        self.steps = 0

    def step(self, ids: np.ndarray, goal: np.ndarray, rate: float) -> None:
        """Learn from windows of two blocks: ``goal`` follows the symbols of the second."""
        symbols, places, query, key, value, join, groups, group_bias, members, member_bias = self.weights
        size, width = symbols.shape
        scale = np.float32(1 / np.sqrt(width))
        x = symbols[ids] + places
        own = x[:, BLOCK:]
        q, k, v = own @ query, x @ key, x @ value
        a = np.exp(q @ k.transpose(0, 2, 1) * scale + HIDDEN)
        a /= a.sum(axis=2, keepdims=True)
        seen = a @ v
        h = own + seen @ join
        # Gradients, from the loss back to the embeddings. Products stay small, as in RUN.
        flat, real = h.reshape(-1, width), goal >= 0
        n = max(int(real.sum()), 1)
        d = np.exp(h @ groups + group_bias)
        d *= (real / d.sum(axis=2) / n).astype(np.float32)[:, :, None]
        row, place = np.nonzero(real)
        d[row, place, goal[row, place] // GROUP] -= np.float32(1 / n)
        dflat, dmembers, dmember_bias = (d @ groups.T).reshape(-1, width), np.zeros_like(members), np.zeros_like(member_bias)
        goal = goal.ravel()
        for g, at in _by_group(goal):
            e = np.exp(flat[at] @ members[g] + member_bias[g])
            e /= e.sum(axis=1, keepdims=True)
            e[np.arange(len(at)), goal[at] % GROUP] -= 1
            e /= n
            dflat[at] += e @ members[g].T
            dmembers[g] += flat[at].T @ e
            dmember_bias[g] += e.sum(axis=0)
        dh = dflat.reshape(h.shape)
        dseen = dh @ join.T
        da = dseen @ v.transpose(0, 2, 1)
        ds = a * (da - (da * a).sum(axis=2, keepdims=True)) * scale
        dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dseen
        dx = dk @ key.T + dv @ value.T
        dx[:, BLOCK:] += dq @ query.T + dh
        dsymbols = _sum_rows(ids.ravel(), dx.reshape(-1, width), size)
        products = [(y.transpose(0, 2, 1) @ dy).sum(axis=0) for y, dy in ((own, dq), (x, dk), (x, dv), (seen, dh), (h, d))]
        grads = [dsymbols, dx.sum(axis=0), *products, d.sum(axis=(0, 1)), dmembers, dmember_bias]
        self.steps += 1
        for w, mean, square, g in zip(self.weights, self.mean, self.square, grads):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)

    def read(self, sequences: list[np.ndarray], begin: float, end: float, passes: int = 1, batch: int = 512, rate: float = 0.01) -> None:
        """Learn from every symbol of the sequences, ``passes`` times in random order.

        ``begin`` and ``end`` tell which stretch of the whole training this is, from 0 to 1;
        steps get smaller in its second half.
        """
        known, wanted, _ = blocks(sequences)
        scored = np.flatnonzero(wanted[:, 0] >= 0)
        rng = np.random.default_rng(len(scored))
        pieces = -(-len(scored) // batch)
        for turn in range(passes if pieces else 0):
            for k, rows in enumerate(np.array_split(rng.permutation(scored), pieces)):
                done = begin + (end - begin) * (turn + k / pieces) / passes
                self.step(np.hstack([known[rows - 1], known[rows]]), wanted[rows], rate * min(1.0, 2 - 2 * done))


def average(models: list[Attention], sizes: list[int]) -> Attention:
    """Mean of each weight, where a model counts by the number of symbols it has read."""
    return Attention(*(np.average(np.stack(w), axis=0, weights=sizes).astype(np.float32) for w in zip(*models)))


def fit(sequences: list[np.ndarray], size: int, width: int = 24, steps: int = 700, batch: int = 512, rate: float = 0.01) -> Attention:
    """A model learned from random windows of a few sequences."""
    rng = np.random.default_rng(7)
    learner = Learner(untrained(size, width))
    known, wanted, _ = blocks(sequences)
    scored = np.flatnonzero(wanted[:, 0] >= 0)
    for step in range(1, steps + 1 if len(scored) else 1):
        rows = scored[rng.integers(0, len(scored), batch)]
        learner.step(np.hstack([known[rows - 1], known[rows]]), wanted[rows], rate * min(1.0, 2 - 2 * step / steps))
    return Attention(*learner.weights)


class Scorer:
    """Log-probabilities of sequences; projections of every symbol are looked up."""

    def __init__(self, model: Attention) -> None:
        scale = np.float32(1 / np.sqrt(model.symbols.shape[1]))
        query, value = model.query * scale, model.value @ model.join
        self.symbols = np.hstack([model.symbols, model.symbols @ query, model.symbols @ model.key, model.symbols @ value])
        self.own, self.query = model.places[BLOCK:], model.places[BLOCK:] @ query
        self.key, self.value = np.ascontiguousarray((model.places @ model.key).T), model.places @ value
        self.model = model

    def log10(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Sum of the log10 probabilities of each sequence's symbols."""
        known, wanted, sequence = blocks(sequences)
        width = self.own.shape[1]
        total = np.zeros(len(sequences))
        for at in range(1, len(known), 512):
            goal = wanted[at : at + 512]
            rows = np.take(self.symbols, known[at - 1 : at + 512].ravel(), axis=0)
            own, query = (rows[BLOCK:, i * width : (i + 1) * width].reshape(-1, BLOCK, width) for i in (0, 1))
            # Each block with the one before it, without copying either.
            both = np.lib.stride_tricks.sliding_window_view(rows, 2 * BLOCK, axis=0)[::BLOCK]
            key, value = both[:, 2 * width : 3 * width], both[:, 3 * width :].transpose(0, 2, 1)
            query = query + self.query
            a = np.exp(query @ key + query @ self.key + HIDDEN)
            h = own + self.own + (a @ value + a @ self.value) / a.sum(axis=2, keepdims=True)
            scores = (h @ self.model.groups + self.model.group_bias).reshape(goal.size, -1)
            h, goal = h.reshape(-1, width), goal.ravel()
            found = scores[np.arange(len(goal)), np.maximum(goal, 0) // GROUP] - np.log(np.exp(scores).sum(axis=1))
            for g, places in _by_group(goal):
                scores = np.take(h, places, axis=0) @ self.model.members[g] + self.model.member_bias[g]
                found[places] += scores[np.arange(len(places)), goal[places] % GROUP] - np.log(np.exp(scores).sum(axis=1))
            found[goal < 0] = 0
            sums = found.reshape(-1, BLOCK).sum(axis=1, dtype=np.float64)
            np.add.at(total, sequence[at : at + 512], sums)
        return total / np.log(10)
