"""Secrets in texts: known formats, and strings that look random rather than written.

Three formats are found by pattern: a value assigned to a name such as ``password`` (``assign``),
a cloud access key (``access``) and a long hexadecimal string (``hex``). Other long runs of
characters are judged by two Markov models, which give the chance of each character after
the one before. One has learned from random strings, the other from ordinary identifiers and words.
A run is reported as ``random`` if the first model makes it likelier by a factor of at
least exp(``min_log_ratio``) and no other span overlaps it.

The models learn from labelled strings. ``label_samples`` takes these from the texts themselves: values
of the known formats are random, all other runs are ordinary. A string counts once, however often it occurs.

Positions count code points, and ends are exclusive. Null and empty texts have no spans. Repeated
rows each give a row, and a null id stays null. Without samples both models are even, and nothing is random.
Other columns are ignored. All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in the order of their names in results, with the patterns of the known formats.
KINDS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"""[A-Za-z0-9+/_-]{%d,}(?:={1,2}(?![\w="']))?""",
}
#: Characters that the models tell apart: ASCII. Others don't occur in the runs.
CODES = 128
SPAN = "array<struct<start:int,end:int,kind:string,found:string>>"


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Every match of ``pattern`` with its position, which follows from the lengths of the texts between."""

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["found"].alias("found"))
        return F.when(part["found"].isNull(), so_far).otherwise(F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans")))

    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))
    none = F.array().cast(SPAN)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda so_far: so_far["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _known_spans(text: Column) -> list[Column]:
    """Spans of the three known formats; an assigned value has at least six characters."""
    assign, access, hexadecimal = (_spans(text, kind, KINDS[kind]) for kind in ("assign", "access", "hex"))
    return [F.filter(assign, lambda s: F.length(F.regexp_extract(s["found"], KINDS["assign"], 2)) >= 6), access, hexadecimal]


def _pairs(token: Column) -> Column:
    """Number of each pair of neighbouring characters; the first character follows a ``^``."""
    codes = F.transform(F.split(F.concat(F.lit("^"), token), ""), F.ascii)
    # One element, so that the codes are worked out once.
    paired = F.transform(F.array(codes), lambda c: F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), lambda a, b: a * CODES + b))
    return paired[0]


def label_samples(documents: DataFrame, min_length: int = 8) -> DataFrame:
    """Distinct strings of the texts (token, is_random): values of known formats, and other runs."""
    text = F.col("text").cast("string")
    runs = documents.select(F.explode(F.regexp_extract_all(text, F.lit(KINDS["random"] % min_length), F.lit(0))).alias("token"), F.lit(False).alias("is_random"))
    known = documents.where(text.rlike("|".join(f"({KINDS[k]})" for k in ("assign", "access", "hex")))).select(F.explode(F.concat(*_known_spans(text))).alias("span"))
    value = F.when(F.col("span.kind") == "assign", F.regexp_extract("span.found", KINDS["assign"], 2)).otherwise(F.col("span.found"))
    both = runs.unionByName(known.select(value.alias("token"), F.lit(True).alias("is_random")))
    return both.groupBy("token").agg(F.max("is_random").alias("is_random"))


def learn_log_ratios(samples: DataFrame) -> list[float]:
    """Log of how much likelier random strings are than ordinary ones to have a character after another.

    ``samples`` are strings (token, is_random). The entry of b after a is at a * 128 + b. Every pair
    counts once more than it was seen.
    """
    pairs = samples.where("token is not null and is_random is not null").select("is_random", F.explode(_pairs(F.col("token"))).alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
    every = samples.sparkSession.range(CODES * CODES).select(F.col("id").cast("int").alias("pair")).join(counts, "pair", "left").na.fill(0)
    before = F.floor(F.col("pair") / CODES)
    totals = every.groupBy(before.alias("before")).agg(F.sum("random").alias("all_random"), F.sum("ordinary").alias("all_ordinary"))
    chance = {k: (F.col(k) + 1) / (F.col(f"all_{k}") + CODES) for k in ("random", "ordinary")}
    table = every.withColumn("before", before).join(totals, "before").select("pair", F.log(chance["random"] / chance["ordinary"]).alias("ratio"))
    return [row.ratio for row in table.orderBy("pair").collect()]


def find_secrets(documents: DataFrame, log_ratios: list[float], min_length: int = 16, min_log_ratio: float = 12.0) -> DataFrame:
    """Per document (doc_id, text): ``spans`` (start, end, kind) by start, then by kind.

    ``log_ratios`` are those of ``learn_log_ratios``; runs under ``min_length`` are never random.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    ratios = F.split(F.lit(" ".join(map(repr, log_ratios))), " ").cast("array<double>")
    ratio = lambda token: F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))
    rows = documents.select("doc_id", F.concat(*_known_spans(text)).alias("known"), _spans(text, "random", KINDS["random"] % min_length).alias("runs"))
    apart = lambda run: ~F.exists("known", lambda s: (s["start"] < run["end"]) & (run["start"] < s["end"]))
    added = F.filter("runs", lambda run: (ratio(run["found"]) >= min_log_ratio) & apart(run))
    place = lambda s: F.array_position(F.lit(list(KINDS)), s["kind"]).alias("place")
    sorted_spans = F.array_sort(F.transform(F.concat("known", added), lambda s: F.struct(s["start"], place(s), s["end"], s["kind"])))
    spans = F.transform(sorted_spans, lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return rows.select("doc_id", spans.alias("spans"))
