"""Search operators against versions that score every pair. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sunledger.llm import hard_negatives, lexical_search

WORDS = [f"w{i}" for i in range(30)] + ["É", "naïve", "X9", "the"]


def plain_search(documents, items, k):
    """Scores of every document for every item, by the stated formula."""
    terms = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    docs = [(i, Counter(terms(text))) for i, text in documents]
    n_docs, total = sum(1 for _, d in docs if d), sum(d.total() for _, d in docs)
    df = Counter(t for _, d in docs for t in d)
    out = []
    for item, text in items:
        scored = []
        for i, d in docs:
            m = 75 + 25 * d.total() * n_docs // total if total else 0
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * d[t] // (1000 * d[t] + 12 * m)) for t in terms(text) if d[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [3, 20_000])
def test_search_ranks_as_plain_scores(spark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "CELLS", 200)
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(1, 25))) for _ in range(150)]
    texts += [None, "", "?!", texts[0], texts[0], "the " * 5000 + "w1"]
    documents = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    items = [(i, rng.choice("-,\n").join(rng.choices(WORDS, k=rng.randrange(1, 12)))) for i in range(12)]
    items += [(50, None), (51, "unheard"), (52, " ".join(WORDS + [f"x{i}" for i in range(60)])), (53, "THE the X9")]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in documents], "doc_id long, text string, score string, rank int").repartition(5)
    got = lexical_search.search_documents(docs, spark.createDataFrame(items, "item_id long, text string"), k=7, block_terms=block_terms)
    assert sorted(map(tuple, got.collect())) == plain_search(documents, items, 7)


def test_search_of_empty_tables(spark):
    some, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search_documents(none, items).count() == 0
    assert lexical_search.search_documents(some, items.where("false")).count() == 0


def plain_negatives(rows):
    """Negatives found by scoring every pair with whole-number vectors."""
    valid = [(i, label, np.floor(256 * np.array(v, np.float64)).astype(int)) for i, v, label in rows if None not in (i, v, label) and None not in v and np.isfinite(v).all()]
    out = []
    for a, label, v in valid:
        if a % 10:
            continue
        others = sorted((-int(w @ v), i, own == label) for i, own, w in valid if i != a)
        for p_score, p, _ in [x for x in others if x[2]][:5]:
            fits = [x for x in others if not x[2] and 80 * -p_score <= 100 * -x[0] <= 100 * -p_score]
            out += [(a, p, rank + 1, n, -p_score, -n_score) for rank, (n_score, n, _) in enumerate(fits[:5])]
    return sorted(out)


@pytest.mark.parametrize("block_anchors", [4, 1000])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, block_anchors):
    monkeypatch.setattr(hard_negatives, "PAIRS", 500)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 20))
    vectors = [(centres[i % 6] + rng.normal(size=20) * 0.7).astype(np.float32).tolist() for i in range(400)]
    vectors[7:12] = [vectors[0]] * 5  # repeated vectors tie
    rows = [(i, v, int(rng.integers(3))) for i, v in enumerate(vectors)]
    rows += [(400, None, 1), (410, vectors[1], None), (420, [None] + vectors[2][1:], 1), (430, [float("nan")] + vectors[2][1:], 1), (440, [float("inf")] + vectors[2][1:], 1), (450, [0.0] * 20, 2), (None, vectors[3], 1)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, rank string").repartition(4)
    got = hard_negatives.mine_hard_negatives(df, df["vec_id"] % 10 == 0, block_anchors=block_anchors)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows)


def test_bounds_hold_every_product(spark):
    rng = np.random.default_rng(3)
    for size in (1, 5, 64, 100):
        vectors = np.floor(256 * rng.normal(size=(200, size))).astype(np.int64)
        vectors[0] = 0
        coder = hard_negatives.Coder(size)
        estimate, slack = coder.estimates(coder.encode(vectors), coder.queries(vectors[:50]))
        exact = vectors @ vectors[:50].T
        assert (np.abs(estimate - exact) <= slack).all()
        if size >= 64:
            assert (slack < 0.35 * np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(vectors[:50], axis=1) + 1).all()


def test_hard_negatives_of_empty_and_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    none = spark.createDataFrame([], schema)
    assert hard_negatives.mine_hard_negatives(none, none["vec_id"] % 10 == 0).count() == 0
    # A repeated row is the same anchor, not a positive of itself; shorter vectors end in zeros.
    odd = spark.createDataFrame([(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.9], 2), (3, [], 2)], schema)
    got = hard_negatives.mine_hard_negatives(odd, odd["vec_id"] == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 230 * 256)]
