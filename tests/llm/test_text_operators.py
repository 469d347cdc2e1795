"""Operators that judge one text at a time, against plain Python versions of the same rules.

All texts, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunledger.llm import attention, crf, quality_rules, word_attention
from sunledger.llm.language_model import score_language
from sunledger.llm.line_quality import score_quality
from sunledger.llm.main_text import extract_main_text, main_text
from sunledger.llm.quality_rules import apply_quality_rules
from sunledger.llm.token_counts import TokenCounter, count_tokens
from sunledger.llm.toxicity import tag_toxicity

ODD_TEXTS = [None, "", " \n\t ", "one", "a b a b a b a b", "x\ny\nx\n\nx", "ÄÖ #1 <b>|$    z", "same words here " * 40, "word " * 3000]
SCHEMA = "doc_id long, text string, source string, kept string, score string"


def make_docs(spark, texts):
    """Documents with columns whose names clash with results, and one row twice."""
    rows = [(i, text, None if i % 3 == 0 else f"s{i % 2}", "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]] if rows else [], SCHEMA)


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_plain_rules(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [" ".join(rng.choice("abcde") for _ in range(rng.randrange(30))) for _ in range(40)]
    got = apply_quality_rules(make_docs(spark, texts)).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        expected = plain_measures(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (row.base_failed and row.kept)


def test_host_record_decides_on_mild_faults_only(spark):
    def text(k, symbols):
        return " ".join([f"w{k}x{i}" for i in range(100)] + ["#"] * symbols)

    # A host of faulty documents and a clean one; each has one mildly faulty and one clean document.
    rows = [(k, text(k, 60), "bad") for k in range(40)] + [(100 + k, text(k, 0), "good") for k in range(40)]
    rows += [(200, text(200, 15), "bad"), (201, text(201, 0), "bad"), (202, text(202, 15), "good")]
    got = {r.doc_id: r.kept for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not got[0] and got[100]
    assert not got[200] and got[201] and got[202]


@pytest.mark.parametrize("large_hosts", [2, 1000])
def test_records_of_large_and_small_hosts(spark, monkeypatch, large_hosts):
    monkeypatch.setattr(quality_rules, "LARGE_HOSTS", large_hosts)
    rng = random.Random(9)
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(k, good if rng.random() < 0.6 else "short", "large" if k % 3 else rng.choice([None, "", "a", "b", "c"])) for k in range(300)]
    docs, faults = Counter(r[2] or "" for r in rows), Counter(r[2] or "" for r in rows if r[1] == "short")
    got = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id, r.host_docs, r.host_faults) for r in got) == [(k, docs[host or ""], faults[host or ""]) for k, _, host in rows]


def test_empty_tables_give_empty_results(spark):
    docs = make_docs(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert apply_quality_rules(docs).count() == 0
    assert tag_toxicity(docs, labels).count() == 0
    assert score_quality(docs, labels).count() == 0


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    chain = crf.Chain(np.zeros(1), 0.0, rng.normal(size=(2, 2)))
    scores = rng.normal(size=lengths.sum())
    got = np.split(chain.marginals(scores, lengths), np.cumsum(lengths)[:-1])
    for own, found in zip(np.split(scores, np.cumsum(lengths)[:-1]), got):
        weights, ones = 0.0, np.zeros(len(own))
        for labels in itertools.product((0, 1), repeat=len(own)):
            weight = np.exp(np.dot(own, labels) + sum(chain.link[a, b] for a, b in zip(labels, labels[1:])))
            weights, ones = weights + weight, ones + weight * np.array(labels)
        np.testing.assert_allclose(found, ones / weights)


def labelled_docs(spark, harm, junk):
    rng = random.Random(5)
    words = ["".join(rng.choice("bcdfg") + rng.choice("aeiou") for _ in range(3)) for _ in range(200)]
    rows = []
    for k in range(300):
        text = [rng.choice(words) for _ in range(40)]
        if k % 4 == 0 and harm:
            text[rng.randrange(40)] = harm
        if k % 5 == 0 and junk:
            text = [w + junk for w in text]
        rows.append((k, " ".join(text[:20]) + "\n" + " ".join(text[20:]), int(k % 4 == 0), int(k % 5 != 0)))
    rows += [(1000, None, 0, 1), (1001, "", 0, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_toxic_words_are_found_in_unseen_documents(spark):
    docs = labelled_docs(spark, "zzinsult", "")
    got = tag_toxicity(docs, docs.where("doc_id < 200").select("doc_id", "toxic")).join(docs, "doc_id").collect()
    for row in got:
        assert 0 <= row.toxicity <= 1 and (row.toxicity >= 0.5) == (row.toxic == 1)
        assert [row.text[s.start : s.end] for s in row.toxic_spans] == ["zzinsult"] * row.toxic


def test_junk_lines_lower_quality_of_unseen_documents(spark):
    docs = labelled_docs(spark, "", "%%%")
    got = score_quality(docs, docs.where("doc_id < 200").select("doc_id", "quality")).join(docs, "doc_id").where("text <> ''").collect()
    assert all((row.line_quality >= 0.3) == (row.quality == 1) for row in got)


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></ul></nav><div class="ad">Buy this, now!</div>
<{0}><h1>A  head&amp;line</h1><p><b>First para&shy;graph, with some text.<br><p>Second one,
over two lines.<form><input>Send</form><div id="comments"><p>I disagree, strongly.</p></div></{0}>
<aside>More</aside><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("element", ["article", "div"])
def test_main_text_leaves_out_all_else(element):
    assert main_text(PAGE.format(element)) == "A head&line\nFirst para­graph, with some text.\nSecond one, over two lines."


def test_articles_of_teasers_do_not_replace_the_main_text():
    paragraphs = [f"Paragraph {k} tells the story at some length, with commas, stops, and all that belongs to it." for k in range(5)]
    teasers = "".join(f"<article><h3>Read story {k}</h3></article>" for k in range(3))
    page = f"<body><div><div>{''.join(f'<p>{p}</p>' for p in paragraphs)}</div></div><section>{teasers}</section></body>"
    assert main_text(page).split("\n")[:5] == paragraphs


STORY = [f"Paragraph {k} goes on for some time, with commas, and then it stops. Another sentence follows." for k in range(5)]


@pytest.mark.parametrize("name", ["content no-sidebar", "post has-comments", "layout-sidebar-right", "ad-free", "entry share-enabled", "page-header"])
def test_names_of_the_main_container_do_not_hide_it(name):
    menu = '<ul id="main-menu"><li>Home</ul>'
    page = f"<body class='menu'>{menu}<div class='{name}'>{''.join(f'<p>{p}' for p in STORY)}<div class='comments'>{'<p>I disagree, strongly, and at length.' * 40}</div></div><div class='ad'>Buy, now.</div></body>"
    assert main_text(page).split("\n") == STORY


@pytest.mark.parametrize("element", ["article", "div"])
def test_short_blocks_inside_the_content_stay(element):
    items = "".join(f"<li>{k}" for k in range(10))
    story = "".join(f"<p>{p}</p>" for p in STORY)
    page = f"<body><nav>Menu</nav><{element}><h1 class='header'>Title</h1>{story}<h2>List</h2><ul>{items}</ul><table><tr><th>a<td>b<tr><td>1<td>2</table><h2>End</h2></{element}><footer>Us</footer></body>"
    assert main_text(page).split("\n") == ["Title", *STORY, "List", *"0123456789", "a", "b", "1", "2", "End"]
    repeated = page.replace("</body>", page[6:])  # the whole page twice
    assert main_text(repeated).split("\n") == 2 * main_text(page).split("\n")


def test_text_right_in_the_body_stays_without_menus():
    page = f"<body><ul><li><a href='/'>Home</a><li><a href='/x'>More</a></ul><h1>Title</h1>{''.join(f'<p>{p}' for p in STORY)}<ul><li>one<li>two</ul></body>"
    assert main_text(page).split("\n") == ["Title", *STORY, "one", "two"]


def test_very_long_page_keeps_every_paragraph():
    paragraphs = [f"{p} {k}" for k in range(4000) for p in STORY]
    assert main_text(f"<div>{''.join(f'<p>{p}</p>' for p in paragraphs)}</div>").split("\n") == paragraphs


def test_pages_without_text(spark):
    rows = [(1, "u", None), (2, "u", ""), (3, None, "<p"), (4, "u", "<script>x"), (5, "u", "plain &lt;words&gt"), (6, "u", "<p>a<!-- b")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [(r.text, r.n_chars) for r in got] == [("", 0)] * 4 + [("plain <words>", 13), ("a", 1)]


@pytest.fixture(scope="module")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_token_counts_match_the_tokenizer_library(spark, tokenizer_dir):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "a", "é", "1", "²", "'s", "<|endoftext|>", "<|end", "中", "🙂", "́", "the", "!", "x" * 50]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)
    got = count_tokens(make_docs(spark, ODD_TEXTS), path).collect()
    assert len(got) == len(ODD_TEXTS) + 1
    for row in got:
        text = ODD_TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
        assert row.over_limit == (row.n_tokens > 1024)


def test_attention_probabilities_sum_to_one_and_learn_a_cycle():
    sequences = [np.array([1 + (i + k) % 5 for i in range(30)] + [0]) for k in range(5)]
    scorer = attention.Scorer(attention.fit(sequences, attention.GROUP, width=8, steps=300, batch=64))
    assert min(scorer.log10(sequences)) > -0.15 * 31
    start = [3, 4, 5]
    following = scorer.log10([np.array([*start, s]) for s in range(attention.GROUP)]) - scorer.log10([np.array(start)])
    assert np.isclose((10**following).sum(), 1, atol=1e-4)


def test_word_attention_sums_to_one_and_finds_the_place_that_tells():
    # Made-up sequences: each symbol is the one two places back, whatever stands between.
    sequences = [np.array([a, b] * 12 + [0]) for a in range(1, 8) for b in range(1, 8)]
    counts = np.zeros((word_attention.TABLES, 8, 8), dtype=np.int64)
    word_attention.count_continuations(sequences, counts)
    predictor = word_attention.WordPredictor(word_attention.unweighted(counts))
    before = predictor.log10(sequences).sum()
    for _ in range(60):
        predictor.learn(sequences)
    assert predictor.log10(sequences).sum() > before / 2
    start = [3, 5, 3]
    following = predictor.log10([np.array([*start, s]) for s in range(8)]) - predictor.log10([np.array(start)])
    assert np.isclose((10**following).sum(), 1, atol=1e-4) and following.argmax() == 5


def test_word_count_baseline_is_exact(spark, tokenizer_dir):
    texts = [None, "", "A b a", "b c d É é", "zz A", "a " * 50]
    docs = make_docs(spark, texts)
    got = score_language(docs, docs["doc_id"] != 4, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")).collect()
    tokens = {i: (text or "").encode().lower().split() + [None] for i, text in enumerate(texts)}
    counts = Counter(t for r in docs.collect() if r.doc_id != 4 for t in tokens[r.doc_id])
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == len(texts) + 1
    for row in got:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(sum(np.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
        assert row.score < 0


def test_language_model_learns_from_every_document(spark, tokenizer_dir):
    # Made-up texts. Those with the highest hashes of ids are few, and the only ones about the harbour.
    ids = spark.range(2200).orderBy(F.xxhash64("id"), "id").collect()
    rows = [(r.id, "the old harbour sleeps" if k >= 2000 else "we went home early") for k, r in enumerate(ids)]
    rows.append((5000, "the old harbour sleeps"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_language(docs, docs["doc_id"] < 5000, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")).where("doc_id = 5000").first()
    # One text in eleven begins so, and all of these go on alike.
    assert got.score == pytest.approx(np.log10(1 / 11), abs=0.1)
