"""Log-probabilities of texts under an attention model and a word-count baseline.

Both rate the same thing: a text's words in lower case and its end. The baseline counts
words over all training documents. The model predicts each word in two steps. Attention over
the words before it tells the word itself, if it is among the most frequent ones, or else its
first two characters. Which word begins so is told by counts; for rare and new words by how
they are spelled, under an attention model of subwords.

Both attention models learn from all training documents: one from their texts, the other
from every distinct word, once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.tables import stored
from sunledger.llm.word_attention import TABLES, WordAttention, WordPredictor, count_continuations, unweighted

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANKS = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Symbols of either model. Of texts: the end, the most frequent words, the most frequent
#: beginnings of others, and any other beginning. Of words: the end, and subwords alike.
SYMBOLS = 1024
WORDS = 512
BEGINNING = 2
#: Most frequent words that every task holds; the others are joined.
FREQUENT = 200_000
#: What is taken off each held word's count and left to rare and new words.
DISCOUNT = 0.75
BATCH_WORDS = 80_000
#: Symbols that a task learns from at least, and symbols of one step. Smaller corpora are read several
#: times, until there were LEAST_STEPS. Each task returns a table of counts, so their number is limited.
TASK_SYMBOLS = 5_000_000
STEP_SYMBOLS = 250_000
LEAST_STEPS = 40
MOST_TASKS = 200


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case; only ASCII white space parts them."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def symbol_table(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol of each subword id, and the log10 share of the id within its symbol."""
    size = len(counts)
    own = np.argsort(-counts, kind="stable")[: SYMBOLS - 2]
    symbol = np.full(size, SYMBOLS - 1)
    symbol[own] = np.arange(1, SYMBOLS - 1)
    shared = symbol == SYMBOLS - 1
    share = np.where(shared, np.log10((counts + 1) / (counts[shared] + 1).sum()), 0.0)
    return symbol, share


def word_counts(docs: DataFrame, train: Column) -> DataFrame:
    """All words, A-Z in lower case, and how often each occurs in training documents; summed up as written first."""
    words = docs.select(F.coalesce(train, F.lit(False)).cast("int").alias("n"), F.explode(F.split("text", BLANKS, -1)).alias("word")).where("word <> ''")
    as_written = words.groupBy("word").agg(F.sum("n").alias("count"))
    return as_written.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("count").alias("count"))


def with_subwords(words: DataFrame, ranks: Broadcast[str]) -> DataFrame:
    """Adds the subword ids of each word, and how many of them spell its beginning."""

    def spelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.value.splitlines())}
        encode = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=known, special_tokens={}).encode_ordinary
        beginnings: dict[str, list[int]] = {}
        for batch in batches:
            first, ids = [], []
            for word in batch["word"]:
                start = word[:BEGINNING]
                if start not in beginnings:
                    beginnings[start] = encode(start)
                first.append(len(beginnings[start]))
                ids.append(np.array(beginnings[start] + encode(word[BEGINNING:]), dtype=np.int32).tobytes())
            yield batch.assign(first=first, symbols=ids)

    return words.mapInPandas(spelled, "word string, count long, first int, symbols binary")


def _summed(parts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """A table of the given shape, from any number of ``counts`` for each ``row`` of it."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(batch["row"], batch["counts"]):
                total[row] = total.get(row, 0) + np.frombuffer(counts, dtype=np.int32).astype(np.int64)
        yield pd.DataFrame({"row": list(total), "counts": [x.tobytes() for x in total.values()]})

    table = np.zeros(shape, dtype=np.int64)
    for found in parts.repartition("row").mapInPandas(summed, parts.schema).collect():
        table[found["row"]] = np.frombuffer(found["counts"], dtype=np.int64)
    return table


def subword_counts(words: DataFrame, size: int) -> np.ndarray:
    """How many of the words hold each subword id, repeats included."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=np.int32)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["symbols"]), dtype=np.int32), minlength=size).astype(np.int32)
        yield pd.DataFrame({"row": [0], "counts": [total.tobytes()]})

    return _summed(words.select("symbols").mapInPandas(counted, "row int, counts binary"), (1, size))[0]


def _with_ends(rows: pd.Series, symbol: np.ndarray) -> list[np.ndarray]:
    """Symbols of sequences that are stored as bytes, each with an end after it."""
    stops = np.cumsum(np.fromiter(map(len, rows), dtype=np.int64, count=len(rows)) // 4)
    flat = np.insert(symbol[np.frombuffer(b"".join(rows), dtype=np.int32)], stops, 0)
    cuts = [0, *(stops + np.arange(1, len(stops) + 1)).tolist()]
    return [flat[a:b] for a, b in zip(cuts, cuts[1:])]


def learn_attention(sequences: DataFrame, symbol: np.ndarray, n_symbols: int) -> WordAttention:
    """An attention model learned from all ``sequences``, ``n_symbols`` symbols in all.

    ``symbol`` gives the symbol of each number in the column ``symbols``; an end follows each sequence.
    """
    spark = sequences.sparkSession.sparkContext
    shared = spark.broadcast(symbol.astype(np.int32))
    tasks = min(max(1, n_symbols // TASK_SYMBOLS), MOST_TASKS)
    sequences = sequences.select("symbols").coalesce(tasks)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[list[np.ndarray]]:
        held, size = [], 0
        for batch in batches:
            for sequence in _with_ends(batch["symbols"], shared.value):
                held.append(sequence)
                size += len(sequence)
                if size >= STEP_SYMBOLS:
                    yield held
                    held, size = [], 0
        if held:
            yield held

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((TABLES, SYMBOLS, SYMBOLS), dtype=np.int32)
        for piece in pieces(batches):
            count_continuations(piece, total)
        rows = total.reshape(-1, SYMBOLS)
        for at in range(0, len(rows), SYMBOLS):
            yield pd.DataFrame({"row": range(at, at + SYMBOLS), "counts": [x.tobytes() for x in rows[at : at + SYMBOLS]]})

    counts = _summed(sequences.mapInPandas(counted, "row int, counts binary"), (TABLES * SYMBOLS, SYMBOLS))
    model = unweighted(counts.reshape(TABLES, SYMBOLS, SYMBOLS))
    start = spark.broadcast(model)

    def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predictor, steps, read, size = WordPredictor(start.value), 0, [], 0
        for piece in pieces(batches):
            predictor.learn(piece)
            steps += 1
            size += sum(map(len, piece))
            if n_symbols < TASK_SYMBOLS:
                read.append(piece)
        while read and steps < LEAST_STEPS:
            predictor.learn(read[steps % len(read)])
            steps += 1
        if steps:
            yield pd.DataFrame({"size": [size], "weights": [np.stack([predictor.keys, predictor.queries]).tobytes()]})

    found = sequences.mapInPandas(learned, "size long, weights binary").collect()
    if not found:
        return model
    weights = np.average([np.frombuffer(r["weights"]) for r in found], axis=0, weights=[r["size"] for r in found])
    return WordAttention(model.counts, *weights.reshape(2, *model.keys.shape))


def spelling_scores(words: DataFrame, beginnings: dict[str, int], size: int) -> DataFrame:
    """Words with ``count`` and ``spelled``: log10 probability of how a word goes on after its beginning.

    For a beginning that is not among ``beginnings``, that is the probability of the whole word.
    """
    spark = words.sparkSession.sparkContext
    training = words.where("count > 0")
    occurrences = subword_counts(training, size)
    symbol, share = symbol_table(occurrences)
    model = learn_attention(training, symbol, int(occurrences.sum()))
    shared = spark.broadcast((beginnings, symbol, share, model))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        beginnings, symbol, share, model = shared.value
        predictor, begun = WordPredictor(model), {}
        for batch in batches:
            starts = [word[:BEGINNING] for word in batch["word"]]
            for start, first, row in zip(starts, batch["first"], batch["symbols"]):
                if start not in begun:
                    ids = np.frombuffer(row, dtype=np.int32)[:first]
                    begun[start] = predictor.log10([symbol[ids]])[0] + share[ids].sum() if start in beginnings else 0.0
            sequences = _with_ends(batch["symbols"], symbol)
            shares = np.append(0.0, np.cumsum(share[np.frombuffer(b"".join(batch["symbols"]), dtype=np.int32)]))
            stops = np.cumsum([0, *(len(own) - 1 for own in sequences)])
            yield batch[["word", "count"]].assign(spelled=predictor.log10(sequences) + np.diff(shares[stops]) - [begun[start] for start in starts])

    return words.mapInPandas(scored, "word string, count long, spelled double")


class Vocabulary:
    """Symbols of words in texts, and what is known of the most frequent words."""

    def __init__(self, frequent: pd.DataFrame, starts: pd.DataFrame) -> None:
        """``frequent`` has words by falling ``count``, ``starts`` the commonest beginnings and the ``count`` of all ''."""
        words, count = frequent["word"].tolist(), frequent["count"].to_numpy(dtype=np.float64)
        self.numbers = {word.encode("utf-8", "surrogatepass"): i for i, word in enumerate(words)}
        named = starts[starts["start"] != ""]
        self.beginnings = {start: WORDS + i for i, start in enumerate(named["start"])}
        self.symbol = np.array([i + 1 if i < WORDS - 1 else self._begins(word) for i, word in enumerate(words)] + [0], dtype=np.int32)
        begins = np.array([self._begins(word) for word in words], dtype=np.int64)
        # Occurrences of each beginning, without those of words that have a symbol of their own.
        total = np.zeros(SYMBOLS)
        total[WORDS : WORDS + len(named)] = named["count"]
        total[-1] = starts["count"].sum() - 2 * named["count"].sum()
        total -= np.bincount(begins[: WORDS - 1], count[: WORDS - 1], SYMBOLS)
        held = np.bincount(begins[WORDS - 1 :], count[WORDS - 1 :] - DISCOUNT, SYMBOLS)
        self.rare_share = np.log10((total - held + 0.5) / (total + 0.5))
        self.share = np.log10(np.maximum(count - DISCOUNT, DISCOUNT) / (total[begins] + 0.5))
        self.share[: WORDS - 1] = 0
        self.base = np.log10(count + 1)

    def _begins(self, word: str) -> int:
        return self.beginnings.get(word[:BEGINNING], SYMBOLS - 1)

    def read(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Number (-1: rare) and symbol of every word of the texts, where the rare ones are, and these."""
        words = list(chain.from_iterable(texts))
        number = np.fromiter(map(self.numbers.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        symbol, at = self.symbol[number], np.flatnonzero(number < 0)
        rare = [words[i].decode("utf-8", "surrogatepass") for i in at.tolist()]
        symbol[at] = [self._begins(word) for word in rare]
        return number, symbol, at, rare


def _batches(texts: pd.Series) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of the texts, in stretches of about BATCH_WORDS words, each with its first row."""
    start, size, held = 0, 0, []
    for row, text in enumerate(texts, 1):
        held.append(words_of(text))
        size += len(held[-1]) + 1
        if size >= BATCH_WORDS or row == len(texts):
            yield start, held
            start, size, held = row, 0, []


def score_language(docs: DataFrame, train: Column, ranks_file: str) -> DataFrame:
    """Log10 probability of every text under the attention model and under word counts.

    ``train`` selects the documents to learn from; both learn from all of them.
    ``ranks_file`` is the path of a byte-pair vocabulary in rank format, read on the driver.

    One row per input row: ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    that training documents hold), ``train_tokens``, ``base_score`` and ``score``. Null and
    empty texts are one end. Only the columns ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    with open(ranks_file, encoding="ascii") as file:
        ranks = file.read()
    training = docs.select("doc_id", "text").where(train)
    words = stored(with_subwords(word_counts(docs, train), spark.sparkContext.broadcast(ranks)), "word-counts")
    ends = training.count()
    n_words, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    total, vocabulary = n_words + ends, distinct + (ends > 0)
    # Words that occur once are left out: they stand for those that never do.
    frequent = words.where("count > 1").select("word", "count").orderBy(F.desc("count"), "word").limit(FREQUENT).toPandas()
    starts = words.where("count > 0").groupBy(F.substring("word", 1, BEGINNING).alias("start")).agg(F.sum("count").alias("count"))
    starts = starts.orderBy(F.desc("count"), "start").limit(SYMBOLS - 1 - WORDS).toPandas()
    starts.loc[len(starts)] = ["", n_words]
    known = Vocabulary(frequent, starts)
    spelled = stored(spelling_scores(words, known.beginnings, len(ranks.splitlines())), "spelled-words")
    vocabulary_of_tasks = spark.sparkContext.broadcast(known)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, texts in _batches(batch["text"]):
                symbol = vocabulary_of_tasks.value.read(texts)[1]
                ends = np.cumsum([len(words) for words in texts])
                yield pd.DataFrame({"symbols": [own.tobytes() for own in np.split(symbol, ends[:-1])]})

    sequences = stored(training.select("text").mapInPandas(encoded, "symbols binary"), "symbols")
    model = learn_attention(sequences, np.arange(SYMBOLS), total)
    shared = spark.sparkContext.broadcast(model)
    end_score = float(np.log10(ends + 1))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, predictor = vocabulary_of_tasks.value, WordPredictor(shared.value)
        base, share = np.append(known.base, 0.0), np.append(known.share, 0.0)
        for batch in batches:
            for start, texts in _batches(batch["text"]):
                number, symbol, at, rare = known.read(texts)
                sizes = np.array([len(words) for words in texts])
                stops = np.cumsum(sizes)
                told = share[number]
                told[at] = known.rare_share[symbol[at]]
                sums = [np.diff(np.concatenate([[0.0], np.cumsum(x)])[np.append(0, stops)]) for x in (base[number], told)]
                cuts = np.searchsorted(at, np.append(0, stops))
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[start : start + len(texts)].array,
                        "n_tokens": sizes + 1,
                        "n_frequent": sizes - np.diff(cuts) + (ends > 0),
                        "frequent_score": sums[0] + end_score,
                        "rare": [rare[a:b] for a, b in zip(cuts[:-1], cuts[1:])],
                        "told": predictor.log10([np.append(own, 0) for own in np.split(symbol, stops[:-1])]) + sums[1],
                    }
                )

    schema = "doc_id long, n_tokens long, n_frequent long, frequent_score double, rare array<string>, told double"
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scored, schema)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "language-scores")
    rare = rows.select("row", F.explode("rare").alias("word")).join(spelled, "word").groupBy("row").agg(
        F.count_if(F.col("count") > 0).alias("n_rare"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_score"),
        F.sum("spelled").alias("spelled"),
    )
    base = F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + vocabulary + 1)))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("told") + F.coalesce("spelled", F.lit(0.0))).alias("score"),
    )
