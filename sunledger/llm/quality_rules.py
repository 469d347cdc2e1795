"""Document quality rules, judged with the record of the host that a document comes from.

A document that breaks a basic rule (too short, or mostly repeating itself) is rejected
everywhere. Milder faults count by host: the share of a host's documents with a fault is
shrunk towards the corpus mean by a beta prior fitted to all hosts, so a host with three
documents is not condemned for one of them. On a host whose shrunk share is high, one
fault rejects a document; elsewhere only a gross one does. A document without any fault
is kept whatever its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.tables import stored

BLANKS = r"[\x20\x09-\x0D]+"
#: Characters that running text hardly uses.
SYMBOLS = "#*$%&|<>"
#: Hosts that can be large at most.
LARGE_HOSTS = 1000


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the text.

    Windows are compared by a 64-bit hash. A first sort of the hashes alone, which is
    cheap, tells whether any repeats. Only then are windows sorted with their positions:
    equal ones lie side by side, and the starts of repeated windows, in order, cover
    ``min(3, gap to the next start)`` words each.
    """

    def covered(windows: Column) -> Column:
        repeated = F.filter(
            windows,
            lambda w, i: (F.get(windows, i - 1)["h"] == w["h"]) | (F.get(windows, i + 1)["h"] == w["h"]),
        )
        return _let(
            F.sort_array(F.transform(repeated, lambda w: w["i"])),
            lambda starts: F.aggregate(
                F.transform(starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3)))),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    def of_hashes(hashes: Column) -> Column:
        repeats = _let(F.sort_array(hashes), lambda h: F.exists(F.sequence(F.lit(1), F.greatest(F.size(h), F.lit(1))), lambda i: F.get(h, i) == F.get(h, i - 1)))
        with_start = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(repeats, _let(F.sort_array(with_start), covered)).otherwise(0)

    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return _let(F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))), of_hashes)


def text_measures(text: Column) -> Column:
    """A struct of counts over a whole text, all 0 for null."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        _let(
            F.array_remove(F.split(text, BLANKS, -1), ""),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
                _repeated_words(words).cast("long").alias("n_repeat_words"),
            ),
        ).alias("of_words"),
    )


def host_record(faults: DataFrame, host: str, fault: str) -> DataFrame:
    """Per host: documents, faulty ones, and their share shrunk by an empirical beta prior.

    The prior's mean is the corpus share of faults. Its strength comes from how much the
    hosts' shares vary beyond chance (method of moments): alike hosts are pulled hard
    towards the mean, diverse ones are left near their own share.
    """
    hosts = faults.groupBy(host).agg(F.count("*").alias("host_docs"), F.sum(F.col(fault).cast("long")).alias("host_faults"))
    docs, bad = F.col("host_docs"), F.col("host_faults")
    prior = hosts.agg(
        F.count("*").alias("k"),
        F.sum(docs).cast("double").alias("n"),
        F.sum(bad).cast("double").alias("x"),
        F.sum(docs.cast("double") * docs).alias("n2"),
        F.sum(bad.cast("double") * bad / docs).alias("x2"),
    )
    n, x, k = F.col("n"), F.col("x"), F.col("k")
    mean = (x + 0.5) / (n + 1)
    chance = mean * (1 - mean)
    beyond = (F.col("x2") - x * x / n - (k - 1) * chance) / F.greatest(n - F.col("n2") / n, F.lit(1.0))
    likeness = F.greatest(F.least(beyond / chance, F.lit(0.99)), F.lit(0.001))
    prior = prior.select(mean.alias("prior_mean"), (1 / likeness - 1).alias("prior_docs"))
    # One row beside every host.
    return hosts.join(F.broadcast(prior)).select(
        host,
        "host_docs",
        "host_faults",
        ((bad + F.col("prior_mean") * F.col("prior_docs")) / (docs + F.col("prior_docs"))).alias("host_fault_rate"),
    )


def _with_hosts(measured: DataFrame, hosts: DataFrame) -> DataFrame:
    """Documents with their host's record.

    Hosts with more than one document in ``LARGE_HOSTS`` are fewer than that, so their records go to every
    task, and no task has to take all documents of a large host.
    """
    is_large = F.col("host_docs") > measured.count() / LARGE_HOSTS
    large = F.broadcast(hosts.where(is_large))
    others = measured.join(large, "host", "left_anti").join(hosts.where(~is_large), "host")
    return measured.join(large, "host").unionByName(others)


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeat_pct: int = 50,
    max_symbols_per_word: float = 0.1,
    gross_symbols_per_word: float = 0.3,
    max_dup_lines_per_100_words: float = 2.0,
    max_host_fault_rate: float = 0.3,
) -> DataFrame:
    """Judge every document by its own measures and its host's record.

    One row per input row: ``doc_id``, the measures, ``base_failed``, ``faulty``, the
    host's ``host_docs``, ``host_faults`` and ``host_fault_rate``, and ``kept``. A null or
    empty text has no words and fails the basic rules. Documents without a host count as
    one host. Only the columns ``doc_id``, ``text`` and ``host`` are read.

    The text is read once: its measures are stored, a few numbers a document, and both
    the hosts' records and the verdicts come from them.
    """
    n_words, symbols = F.col("n_words"), F.col("n_symbols")
    base_failed = (n_words < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * n_words)
    faulty = base_failed | (symbols > max_symbols_per_word * n_words) | (100 * F.col("n_dup_lines") > max_dup_lines_per_100_words * n_words)
    measured = stored(
        docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), text_measures(F.col("text")).alias("m"))
        .select("doc_id", "host", "m.of_words.*", "m.n_symbols", "m.n_dup_lines")
        .withColumns({"base_failed": base_failed, "faulty": faulty}),
        "text-measures",
    )
    judged = _with_hosts(measured, stored(host_record(measured, "host", "faulty"), "host-records"))
    accepted = ~F.col("faulty") | ((F.col("host_fault_rate") <= max_host_fault_rate) & (symbols <= gross_symbols_per_word * n_words))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "faulty",
        "host_docs",
        "host_faults",
        "host_fault_rate",
        (~F.col("base_failed") & accepted).alias("kept"),
    )
