"""Toxic spans and document scores from a chain model over words.

Labels exist for documents only, so word labels are derived: the words of toxic documents
whose stems occur mostly in toxic documents count as toxic, all others as clean. A
conditional random field learns from them how strongly a word's stem and its neighbours
speak for toxicity. A document is as toxic as its most toxic word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm import crf

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings whose record is kept; insults are often inflected.
STEMS = (3, 4, 5, 6)
#: Weight of the prior, in documents, when a stem's record is judged.
PRIOR_DOCS = 8.0
#: Chains of the training sample have this many words at most; texts are cut, not dropped.
CHAIN_WORDS = 200
#: Documents, evenly taken from the sample, from which the chain's few weights are learned.
CHAIN_DOCS = 600
#: Words scored at once by a task, and distinct words whose score it remembers.
BATCH_WORDS = 300_000
REMEMBERED = 1_000_000


def stems_of(word: str) -> list[str]:
    """Beginnings of a word in lower case; shorter words stand for themselves, marked."""
    word = word.lower()
    return [word[:n] if len(word) >= n else f"{word}." for n in STEMS]


class ToxicityModel(NamedTuple):
    """Evidence of each stem of the sample, and the chain over words that weighs it.

    Evidence is how far, in log-odds, the toxic share of the documents with a stem exceeds
    that of all documents; it is 0 for unknown stems.
    """

    evidence: dict[str, float]
    chain: crf.Chain

    def emission(self, word: str) -> float:
        """Score of a word for being toxic, before its neighbours are heard."""
        found = [self.evidence.get(stem, 0.0) for stem in stems_of(word)]
        weights = self.chain.weights
        return self.chain.bias + weights[-1] * max(found) + sum(w * x for w, x in zip(weights, found))


def _evidence(bad: np.ndarray, good: np.ndarray, base: float) -> np.ndarray:
    share = (bad + PRIOR_DOCS * base) / (bad + good + PRIOR_DOCS)
    return np.log(share / (1 - share)) - np.log(base / (1 - base))


def fit_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Learn from labelled documents.

    The evidence of a stem is judged for each training document without that document, so
    the chain sees evidence as uncertain as that which new documents will show.
    """
    numbers: dict[str, int] = {}
    stem_numbers: dict[str, int] = {}
    words = [[numbers.setdefault(w, len(numbers)) for w in WORD.findall(text)] for text in texts]
    stems = np.array([[stem_numbers.setdefault(s, len(stem_numbers)) for s in stems_of(w)] for w in numbers], dtype=np.int64).reshape(-1, len(STEMS))
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    found = stems[np.fromiter((n for w in words for n in w), dtype=np.int64, count=lengths.sum())]
    document = np.repeat(np.arange(len(texts)), lengths)
    label = np.array(toxic, dtype=np.int64)
    size = len(stem_numbers)
    once = np.unique(document[:, None] * size + found) if size else np.zeros(0, dtype=np.int64)
    is_bad = label[once // max(size, 1)] == 1
    bad = np.bincount(once[is_bad] % size, minlength=size) if size else np.zeros(0)
    good = np.bincount(once[~is_bad] % size, minlength=size) if size else np.zeros(0)
    base = (label.sum() + 0.5) / (len(label) + 1)

    own = label[document][:, None]
    # Stems are judged over the whole sample; some hundred documents are enough for the chain.
    used = np.isin(document, np.arange(0, len(texts), -(-len(texts) // CHAIN_DOCS) or 1))
    document, found, own = document[used], found[used], own[used]
    lengths = np.bincount(document, minlength=len(texts))
    rows = _evidence(bad[found] - own, good[found] - (1 - own), base)
    rows = np.hstack([rows, rows.max(axis=1, keepdims=True)])
    strongest = np.zeros(len(texts))
    np.maximum.at(strongest, document, rows[:, -1])
    marks = (own[:, 0] == 1) & (rows[:, -1] > 0) & (rows[:, -1] >= 0.7 * strongest[document])
    chains = [n for length in lengths for n in [CHAIN_WORDS] * (length // CHAIN_WORDS) + [length % CHAIN_WORDS]]
    chain = crf.fit(rows, marks, np.array(chains, dtype=np.int64), passes=80)
    return ToxicityModel(dict(zip(stem_numbers, _evidence(bad, good, base).tolist())), chain)


class _Emissions(dict):
    """Emission of each word, computed when first asked for."""

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = self.model.emission(word)
        return value


def spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Start and end, in code points, of each run of toxic words."""
    found: list[dict[str, int]] = []
    previous = False
    for word, flag in zip(WORD.finditer(text), toxic):
        if flag and previous:
            found[-1]["end"] = word.end()
        elif flag:
            found.append({"start": word.start(), "end": word.end()})
        previous = flag
    return found


def score_texts(texts: list[str], model: ToxicityModel, emissions: dict[str, float]) -> tuple[list[float], list[list[dict[str, int]]]]:
    """Score and toxic spans of each text."""
    scores, found = [], []
    at = 0
    while at < len(texts):
        words, size, start = [], 0, at
        while at < len(texts) and (size == 0 or size < BATCH_WORDS):
            words.append(WORD.findall(texts[at]))
            size += len(words[-1])
            at += 1
        lengths = np.array([len(w) for w in words])
        unary = np.fromiter((emissions[w] for ws in words for w in ws), dtype=float, count=size)
        p = np.split(model.chain.marginals(unary, lengths), np.cumsum(lengths)[:-1])
        for text, probabilities in zip(texts[start:at], p):
            score = float(probabilities.max(initial=0.0))
            scores.append(score)
            found.append(spans(text, probabilities >= 0.5) if score >= 0.5 else [])
    return scores, found


def toxicity_tagger(docs: DataFrame, labelled: DataFrame, max_labelled: int = 2000) -> Callable[[str], Column]:
    """Learn from the labelled documents among ``docs``; returns a function of a text column.

    ``labelled`` gives ``doc_id`` and ``toxic`` (0 or 1) of documents to learn from. At
    most ``max_labelled`` of them, chosen by a hash of their id, are used; that bounds the
    sample that the driver learns from. The function gives a struct of ``toxicity``, from 0
    to 1, and ``toxic_spans``. Null and empty texts score 0 and have no spans; without
    labelled documents all texts score alike.
    """
    known = labelled.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toPandas()
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity([t or "" for t in sample["text"]], [int(x) for x in sample["toxic"]]))

    @F.pandas_udf("toxicity double, toxic_spans array<struct<start:int,end:int>>")
    def tagged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        emissions = _Emissions(model.value)
        for texts in batches:
            scores, found = score_texts([t or "" for t in texts], model.value, emissions)
            yield pd.DataFrame({"toxicity": scores, "toxic_spans": found})

    return tagged


def tag_toxicity(docs: DataFrame, labelled: DataFrame, max_labelled: int = 2000) -> DataFrame:
    """Toxicity score of every document, with the offending spans.

    One row per row of ``docs``: ``doc_id``, ``toxicity`` and ``toxic_spans``; see
    ``toxicity_tagger``. Only the columns ``doc_id`` and ``text`` are read.
    """
    tagged = toxicity_tagger(docs, labelled, max_labelled)
    return docs.select("doc_id", tagged("text").alias("tagged")).select("doc_id", "tagged.*")
