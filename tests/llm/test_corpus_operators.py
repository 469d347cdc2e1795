"""Operators that compare texts, addresses or sources, against brute force, and the pipeline.

All texts, addresses and labels here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sunledger.llm import mixing
from sunledger.llm.components import connected_components
from sunledger.llm.decontamination import find_contamination
from sunledger.llm.mixing import LAP_BLOCKS, mix_sources, schedule
from sunledger.llm.near_duplicates import group_near_duplicates, linked
from sunledger.llm.url_filters import filter_urls


def reachable(edges, nodes=()):
    """Smallest node that each node reaches."""
    parent = {n: n for n in nodes}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in list(parent)}


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(20)] + [(7, 7), (7, 7)]
    got = connected_components(spark.createDataFrame([*edges, (5, None)], "u int, v int")).collect()
    assert {r.node: r.component for r in got} == reachable([e for e in edges if e[0] != e[1]])
    assert connected_components(spark.createDataFrame([], "u int, v int")).count() == 0


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([3, 12, 60]))]
        for _ in range(8):
            changed = [w if rng.random() > 0.04 else f"v{rng.randrange(10**6)}" for w in base]
            texts.append(" ".join(changed))
    texts += [texts[0], texts[0].upper(), None, "", " ", "one", "One", "x"]
    rows = [(k, t, "s", "c") for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, source string, component_id string")
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in group_near_duplicates(docs, shingle_words=2).collect()}

    sets = {}
    for k, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[k] = set(zip(words, words[1:])) if len(words) > 1 else set(words)
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = reachable(links, sets)
    assert got == {k: (expected[k], len(sets[k])) for k in sets}


def test_small_sets_are_linked_whatever_their_registers_say():
    # Ten hashes, eight of them shared; few registers of these sets agree.
    for k in (456, 464, 496, 754, 1422):
        union = np.random.default_rng([10, k]).integers(0, 2**64, 10, dtype=np.uint64)
        assert linked(np.array([1, 2]), [np.sort(union), np.sort(union[2:])], 80).tolist() == [1, 1]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_windows_match_brute_force(spark):
    rng = random.Random(6)
    vocabulary = ["the", "of", "É", "a1", "b", "c", "d", "e", "f", "g"]
    items = [" ".join(rng.choice(vocabulary) for _ in range(n)) for n in (25, 14, 10, 4, 1, 0)] + [None]
    texts = [None, "", "...", items[3], items[4].upper()]
    for _ in range(60):
        source = words_of(rng.choice(items[:3]))
        at, n = rng.randrange(len(source)), rng.randrange(5, 20)
        noise = [rng.choice(["q", "Zz", "the"]) for _ in range(5)]
        texts.append(" -".join(noise + source[at : at + n] + noise).title())
    rows = [(k, t, 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(f"i{k}", t) for k, t in enumerate(items)], "item_id string, text string")
    got = find_contamination(docs, benchmark).collect()

    windows = defaultdict(set)
    for k, item in enumerate(items):
        words = words_of(item)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(f"i{k}")
    assert len(got) == len(rows) + 1
    for row in got:
        words, hit, found = words_of(texts[row.doc_id]), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (len(words), len(hit), sorted(found), bool(hit))


def test_very_long_benchmark_items(spark):
    words = [f"w{k}" for k in range(50_000)]
    docs = [(1, " ".join(["x", *words[40_000:40_012], "y"])), (2, " ".join(words[100:109])), (3, " ".join(words[::-1][:500]))]
    items = spark.createDataFrame([(7, " ".join(words)), (7, " ".join(words)), (8, None)], "item_id long, text string")
    got = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert sorted((r.doc_id, r.n_hit, r.item_ids) for r in got.collect()) == [(1, 12, ["7"]), (2, 0, []), (3, 0, [])]


def test_aliases_share_a_block_unless_allowed(spark):
    canonical = '<link href="https://a.example.com/de/1" rel="canonical">'
    rows = [
        (1, "https://a.example.com/de/1", "x"),
        (2, "https://b.org/x", canonical),
        (3, "http://b.org/fr/q", canonical),
        (4, "http://c.org/q#t", '<meta http-equiv="refresh" content="0; url=//b.org/x">'),
        (5, None, None),
        (6, "no address", "canonical"),
        (7, "HTTP://X.NET/", None),
        (8, "http://old.org/1", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://old.org/1", "http://x.net/2")], "source_url string, target_url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, redirects=redirects).collect()}
    assert got == {
        1: ("a.example.com", "/de/1", "example.com/de/", "block"),
        2: ("b.org", "/x", None, "block"),
        3: ("b.org", "/fr/q", "org/fr/", "allow"),
        4: ("c.org", "/q", None, "block"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("x.net", "/", "net/", "block"),
        8: ("old.org", "/1", None, "block"),
    }


def test_every_link_of_a_page_counts_and_relative_ones_are_resolved(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    rows = [
        ("http://a.org/x/1", '<link rel="canonical" href="http://a.org/x/main">' + refresh.format("http://bad.net/1"), "block"),
        ("http://a.org/x/main", None, "block"),
        ("http://b.org/x/1?q=1", refresh.format("next.html"), "block"),
        ("http://b.org/x/next.html", refresh.format("?id=2"), "block"),
        ("http://b.org/x/next.html?id=2", refresh.format("../y/./z?u=http://c.org/"), "block"),
        ("http://b.org/y/z?u=http://c.org/", refresh.format("//bad.net/2"), "block"),
        ("http://c.org", refresh.format("d/.."), "allow"),
        ("http://c.org/", refresh.format("mailto:a@bad.net") + refresh.format("#top"), "allow"),
    ]
    pages = spark.createDataFrame([(k, url, html) for k, (url, html, _) in enumerate(rows)], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in filter_urls(pages).collect()} == {k: verdict for k, (_, _, verdict) in enumerate(rows)}


THIRD_AND_19_OTHERS = {"a": 1 / 3} | {str(k): (k + 1) / 285 for k in range(19)}


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 1, "b": 1}, {"a": 5, "b": 3, "c": 0.7, "d": 0.01}, {str(k): k + 1 for k in range(40)}, THIRD_AND_19_OTHERS])
def test_schedule_stays_within_one_block_of_target(weights):
    length, total = 6000, sum(weights.values())
    plan = {s: [] for s in weights}
    for source, lap, slots in schedule(weights, {s: int(length * w / total) for s, w in weights.items()}):
        assert len(plan[source]) == lap * LAP_BLOCKS
        plan[source] += slots
    taken = sorted(at for ats in plan.values() for at in ats)
    assert len(set(taken)) == len(taken) >= length - len(weights)
    for source, ats in plan.items():
        for i, at in enumerate(ats):
            share = weights[source] / total
            assert i - at * share < 1 + 1e-9 and i + 1 - (at + 1) * share < 1 + 1e-9 and at * share - i < 1 + 1e-9


def test_every_source_is_mixed_by_its_own_size(spark):
    sizes = {f"s{k}": 1 + k % 3 for k in range(600)} | {"large": 3000}
    rows = [(s, k) for s, n in sizes.items() for k in range(n)]
    mixed = mix_sources(spark.createDataFrame(rows, "source string, number long"), block_docs=1).collect()
    total = sum(n**0.7 for n in sizes.values())
    assert sorted((r.source, r.number) for r in mixed) == sorted(rows)
    for source, n in sizes.items():
        slots = sorted(r.mix_slot for r in mixed if r.source == source)
        assert all(abs(i - slot * n**0.7 / total) < 1 + 1e-9 for i, slot in enumerate(slots))


def test_mixing_keeps_every_row_and_the_target_weights(spark):
    rows = [(k, f"t{k}", "a" if k % 4 else "b", k) for k in range(4000)] + [(9999, None, None, 0), (9999, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_slot long")
    mixed = mix_sources(docs, {"a": 0.5, "b": 0.5}, block_docs=10).orderBy("mix_slot", "mix_place").collect()
    assert sorted(r.doc_id for r in mixed) == sorted(r[0] for r in rows)
    first = [r.source for r in mixed if r.source][:1200]
    assert all(abs(first[:n].count("b") - n / 2) <= 20 for n in range(0, 1200, 7))
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixed_partitions_follow_each_other_and_recomputed_rows_stay(spark, monkeypatch):
    # Pieces and laps so small that the schedule takes many, and rows that differ only in where a null stands.
    monkeypatch.setattr(mixing, "LAP_BLOCKS", 7)
    monkeypatch.setattr(mixing, "PIECE_LAPS", 3)
    rows = [(k // 2, "x" if k % 2 else None, None if k % 2 else "x", f"s{k // 2 % 3}") for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mix_sources(docs, block_docs=2, shards=6).withColumn("partition", F.spark_partition_id()).collect()
    places = [(r.mix_slot, r.mix_place) for r in sorted(mixed, key=lambda r: r.partition)]
    assert places == sorted(set(places)) and len({r.partition for r in mixed}) > 1
    again = mix_sources(docs.repartition(5), block_docs=2, shards=2).collect()
    assert sorted(map(repr, (r[:6] for r in again))) == sorted(map(repr, (r[:6] for r in mixed)))


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(8)

    def text(n=80):
        return " ".join("".join(rng.choice("bdgklmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(n))

    passage = text(30)
    clean = {k: text() for k in range(60)}
    harmful = {100 + k: text() + " zzinsult " + text(5) for k in range(30)}
    docs = clean | harmful | {200: "short", 201: None, 202: clean[0] + " more", 203: text() + " " + passage}
    rows = [(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, int(k in harmful)) for k in [*range(40), *range(100, 125)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(clean)
