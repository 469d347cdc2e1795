"""A linear-chain conditional random field with two labels, in numpy.

Chains of a batch are packed side by side: one step of the recursions handles the same
position of every chain that is long enough, so a batch takes as many steps as its
longest chain, whatever the number of chains.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Emissions are held within this range, where their exponentials are exact enough.
LIMIT = 30.0


class Packing(NamedTuple):
    """Where the items of chains lie when all first items come first, then all second ones."""

    index: np.ndarray  # packed position of each item, chain after chain
    starts: np.ndarray  # where each step begins; one more entry for the end


def pack(lengths: np.ndarray) -> Packing:
    """Packing of chains with these lengths; empty chains take no place."""
    lengths = np.asarray(lengths, dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    steps = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(steps), side="left")
    starts = np.concatenate(([0], np.cumsum(active)))
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return Packing(starts[step] + np.repeat(rank, lengths), starts)


def _messages(emission: np.ndarray, starts: np.ndarray, link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages for label 1, each scaled so that both labels sum to 1.

    ``emission`` is exp(score of label 1 minus that of label 0), packed; ``link[s, t]`` is
    the exponential of the score for label ``t`` after ``s``.
    """
    forward, backward = np.empty_like(emission), np.full_like(emission, 0.5)
    (l00, l01), (l10, l11) = link
    steps = len(starts) - 1
    for k in range(steps):
        here = slice(starts[k], starts[k + 1])
        if k:
            f = forward[starts[k - 1] : starts[k - 1] + starts[k + 1] - starts[k]]
            one = emission[here] * (l01 + f * (l11 - l01))
            forward[here] = one / (one + l00 + f * (l10 - l00))
        else:
            forward[here] = emission[here] / (1 + emission[here])
    for k in range(steps - 2, -1, -1):
        after = slice(starts[k + 1], starts[k + 2])
        one, zero = emission[after] * backward[after], 1 - backward[after]
        to_one = l11 * one + l10 * zero
        backward[starts[k] : starts[k] + after.stop - after.start] = to_one / (to_one + l01 * one + l00 * zero)
    return forward, backward


class Chain(NamedTuple):
    """Learned scores: feature weights, a bias, and the link of neighbouring labels."""

    weights: np.ndarray
    bias: float
    link: np.ndarray  # 2 x 2, log scale

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Score of label 1 over label 0 for each item, from its features alone."""
        return features @ self.weights + self.bias

    def marginals(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each item, given its whole chain."""
        index, starts = pack(lengths)
        packed = np.empty(len(index))
        packed[index] = np.exp(np.clip(emissions, -LIMIT, LIMIT))
        forward, backward = _messages(packed, starts, np.exp(self.link))
        one = forward * backward
        return (one / (one + (1 - forward) * (1 - backward)))[index]


def fit(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, passes: int = 150, rate: float = 0.15, decay: float = 1e-4) -> Chain:
    """Maximise the likelihood of ``labels`` (0 or 1) given ``features``, with Adam.

    The gradient is the difference between observed and expected counts; the expected ones
    come from the forward-backward marginals of single labels and of neighbouring pairs.
    """
    index, starts = pack(lengths)
    x, y = np.empty((len(index), features.shape[1])), np.empty(len(index), dtype=np.int64)
    x[index], y[index] = features, labels
    first = starts[1] if len(starts) > 1 else 0
    sizes = np.diff(starts)
    # Packed position of the item before each one that has any.
    previous = np.arange(first, len(y)) - np.repeat(sizes[:-1], sizes[1:])
    pairs = np.bincount(2 * y[previous] + y[first:], minlength=4).reshape(2, 2)
    values = np.zeros(x.shape[1] + 5)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for k in range(1, passes + 1):
        weights, bias, link = values[:-5], values[-5], values[-4:].reshape(2, 2)
        emission = np.exp(np.clip(x @ weights + bias, -LIMIT, LIMIT))
        forward, backward = _messages(emission, starts, np.exp(link))
        one = forward * backward
        p = one / (one + (1 - forward) * (1 - backward))
        f, b, e = forward[previous], backward[first:], emission[first:]
        joint = np.stack([(1 - f) * (1 - b), (1 - f) * e * b, f * (1 - b), f * e * b]) * np.exp(link).reshape(4, 1)
        expected = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
        gradient = np.concatenate([x.T @ (y - p), [(y - p).sum()], (pairs - expected).ravel()]) / max(len(y), 1) - decay * values
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values = values + rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return Chain(values[:-5].copy(), float(values[-5]), values[-4:].reshape(2, 2).copy())
