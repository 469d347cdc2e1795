"""Document quality from a chain model over lines.

Junk comes in runs of lines: a table, a repeated word, symbols after every word. Each line
is described by its own looks and those of its neighbours; a conditional random field
labels it good or bad; and a document is as good as the length-weighted mean of its lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm import crf

SYMBOLS = re.compile(r"[#*$%&|<>@^~{}\[\]\\_=+]")
STRESS = re.compile(r"[!?]{2,}|!")
WORD_END = re.compile(r"[\w.,;:!?'\")»”]$")
#: Lines scored at once by a task.
BATCH_LINES = 50_000
N_LOOKS = 8


def looks(line: str, seen: set[str]) -> list[float]:
    """Features of one line, each between 0 and about 1; ``seen`` holds earlier lines."""
    words = line.split()
    if not words:
        return [0.0] * N_LOOKS
    n = len(words)
    letters = len(line) - line.count(" ")
    repeated = line in seen
    seen.add(line)
    return [
        min(1.0, len(SYMBOLS.findall(line)) / n),
        1.0 - len(set(words)) / n if n > 3 else 0.0,
        # Running text repeats its common words; few distinct ones among many is junk.
        float(n > 10 and len(set(words)) < n / 4),
        min(1.0, len(STRESS.findall(line)) / n),
        float(repeated),
        min(2.0, letters / n / 10),
        sum(c.isdigit() for c in line) / letters if any(map(str.isdigit, line)) else 0.0,
        1.0 / (1 + n),
    ]


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Looks of each line with words, beside those of the lines before and after; lengths."""
    seen: set[str] = set()
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    own = np.array([looks(line, seen) for line in lines], dtype=float).reshape(-1, N_LOOKS)
    around = np.vstack([np.zeros((1, N_LOOKS)), own, np.zeros((1, N_LOOKS))])
    return np.hstack([own, around[:-2], around[2:]]), np.array([len(line) for line in lines], dtype=float)


def fit_quality(texts: list[str], good: list[int]) -> crf.Chain:
    """Learn from labelled documents; every line takes the label of its document."""
    found = [features(text)[0] for text in texts]
    lengths = np.array([len(f) for f in found], dtype=int)
    rows = np.vstack([np.zeros((0, 3 * N_LOOKS)), *found])
    return crf.fit(rows, np.repeat(np.array(good, dtype=int), lengths), lengths, passes=300)


def score_texts(texts: list[str], chain: crf.Chain) -> list[float]:
    """Length-weighted mean probability that a text's lines are good; 0 without words."""
    scores: list[float] = []
    at = 0
    while at < len(texts):
        rows, weights = [], []
        size = 0
        while at < len(texts) and size < BATCH_LINES:
            found, weight = features(texts[at])
            rows.append(found)
            weights.append(weight)
            size += len(found)
            at += 1
        lengths = np.array([len(w) for w in weights])
        p = chain.marginals(chain.emissions(np.vstack(rows)), lengths)
        for own, weight in zip(np.split(p, np.cumsum(lengths)[:-1]), weights):
            scores.append(float(own @ weight / weight.sum()) if len(weight) else 0.0)
    return scores


def score_quality(docs: DataFrame, labelled: DataFrame, max_labelled: int = 4000) -> DataFrame:
    """Quality score from 0 to 1 of every document.

    ``labelled`` gives ``doc_id`` and ``quality`` (0 or 1) of documents to learn from. At
    most ``max_labelled`` of them, chosen by a hash of their id, are used; that bounds the
    sample that the driver learns from.

    One row per row of ``docs``: ``doc_id`` and ``line_quality``. Null and empty texts score
    0. Without labelled documents all lines score alike. Only the columns ``doc_id`` and
    ``text`` are read.
    """
    known = labelled.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toPandas()
    chain = fit_quality([t or "" for t in sample["text"]], [int(x) for x in sample["quality"]])

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score_texts([t or "" for t in texts], chain), dtype="float64")

    return docs.select("doc_id", scored("text").alias("line_quality"))
