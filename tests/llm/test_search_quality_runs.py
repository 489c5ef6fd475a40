"""Lexical search and periodic runs against brute-force versions, and held-out accuracy of quality rules.

All texts are invented for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from promosift.llm import lexical_search, periodic_runs, quality_rules

DOCS = "doc_id long, text string, item_id string, words string, n int"  # the last three clash with inner names
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", "  \n\t ", ".,;!", "É é é \U0001F600 x", "one", "same text twice", "same text twice"]


def _docs(spark, texts, first_id=0):
    rows = [(first_id + i, t, "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(4)


def _prose(rng, words, vocabulary=400):
    return " ".join(f"w{int(vocabulary * rng.random() ** 3)}" for _ in range(words))


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _best_documents(rows, item, k=10):
    """Every document scored by the definition, on plain integers."""
    counts = [(i, Counter(_terms(t))) for i, t in rows]
    counts = [(i, c) for i, c in counts if c]
    n_docs, words = len(counts), sum(sum(c.values()) for _, c in counts)
    scores = []
    for i, c in counts:
        m = 25 + 75 * sum(c.values()) * n_docs // words
        score = 0
        for term in _terms(item):
            holders = sum(term in other for _, other in counts)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
            score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * m)) if c[term] else 0
        if score > 0:
            scores.append((-score, math.inf if i is None else i))
    return [(None if i == math.inf else i, -s) for s, i in sorted(scores)[:k]]


@pytest.fixture(scope="module")
def searched(spark):
    rng = random.Random(3)
    texts = [_prose(rng, rng.randint(1, 60)) for _ in range(150)]
    texts += [texts[0]] * 14 + ODD_TEXTS + [_prose(rng, 3000)]  # more equal scores than places, and a long text
    docs = _docs(spark, texts).union(spark.createDataFrame([(None, texts[1], "x", "y", 1)], DOCS))
    items = [texts[0], texts[1][:40], "W1 w1 w7, W300", "unheard words", "é one", "", None, *(_prose(rng, 12) for _ in range(25))]
    return docs, items


@pytest.mark.parametrize("round_words", [100_000, 40])
def test_search_equals_scoring_every_document(spark, searched, monkeypatch, round_words):
    monkeypatch.setattr(lexical_search, "ROUND_WORDS", round_words)  # one round, and several
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", 4)
    docs, texts = searched
    items = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0)], "item_id long, text string, score int")
    found = {}
    for r in lexical_search.search_items(docs, items).orderBy("item_id", "rank").collect():
        assert r["rank"] == len(found.setdefault(r.item_id, [])) + 1
        found[r.item_id].append((r.doc_id, r.score))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for i, text in enumerate(texts):
        assert found.get(i, []) == _best_documents(rows, text), text


def test_search_skips_documents_that_cannot_rank():
    """With many copies of an item among many other texts, few leaves are scored."""
    rng = np.random.default_rng(1)
    n, terms = 4_000, 300
    doc = np.repeat(np.arange(n), 5)
    term = np.concatenate([np.arange(5) if i % 200 == 0 else rng.choice(np.arange(3, terms), 5, False) for i in range(n)])
    rarity = np.full(terms, 1_000)
    tree = lexical_search.DocumentTree(doc, term, np.full(len(doc), 900), n, rarity)
    seen = []
    scores = tree.scores
    tree.scores = lambda item, leaf: seen.append(leaf) or scores(item, leaf)
    root = lexical_search.item_tree([(np.arange(5), np.full(5, 1_000))], np.zeros(1, np.int64))
    found = lexical_search.Ranking(np.zeros(1, np.int64), 10)
    lexical_search.search(root, tree, len(tree.levels) - 1, np.zeros(1, np.int64), np.arange(n), found)
    assert found.best[0][1].tolist() == [200 * i for i in range(10)]
    assert len(seen) < len(tree.levels[0]) / 10


def test_search_of_empty_tables(spark, searched):
    docs, _ = searched
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.search_items(docs.limit(0), items).count() == 0
    assert lexical_search.search_items(docs, items.limit(0)).count() == 0
    assert lexical_search.search_items(_docs(spark, ODD_TEXTS[:4]), items).count() == 0


def _runs(words, least_words=6, least_repeats=4):
    """Runs found by comparing the words at every distance."""
    out = []
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            n = j - i + p
            shorter = any(all(words[k] == words[k + q] for k in range(i, i + n - q)) for q in range(1, p))
            if j > i and n >= max(least_words, least_repeats * p) and not shorter:
                out.append((i, n, p))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [(6, 4), (2, 2)])
def test_runs_equal_comparing_every_distance(least):
    rng = random.Random(8)
    for _ in range(600):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(1, 45))]
        if rng.random() < 0.5:
            p, a = rng.randint(1, 6), rng.randrange(len(words))
            words[a:] = [words[min(a + i % p, len(words) - 1)] for i in range(len(words) - a)]
        assert [tuple(r) for r in periodic_runs.runs_of(np.array(words), *least).tolist()] == _runs(words, *least), words


def test_periodic_runs_of_documents(spark):
    rng = random.Random(4)
    texts = [*ODD_TEXTS, "ha " * 9, "a b\tc\n" * 5 + "a b d", _prose(rng, 300), " x y x y" * 4,
             _prose(rng, 40) + " go  stop" * 30 + " " + _prose(rng, 40) + " go" * 7, "long way " * 20_000]
    docs = _docs(spark, [*texts, texts[8]])
    found = {r.doc_id: r for r in periodic_runs.find_periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.find_periodic_runs(docs)).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words) if len(words) < 1_000 else [(0, 40_000, 2)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == kept
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        exponent = 1000 * best[1] // best[2] if runs else None
        assert tuple(digests[i]) == (i, len(runs), *best, exponent, sha(lines), sha(kept))
    assert periodic_runs.run_digests(periodic_runs.find_periodic_runs(docs.limit(0))).count() == 0


def _page(rng, good):
    words = _prose(rng, rng.randint(30, 300)).split()
    if good:
        return ". ".join(" ".join(words[a:a + 9]) for a in range(0, len(words), 9))
    return rng.choice([lambda: " ".join(w + "$$%" for w in words), lambda: " ".join([words[0]] * 80), lambda: " ".join(words).upper()])()


def test_quality_rules_judge_texts_not_seen_before(spark):
    rng = random.Random(6)
    good = [int(rng.random() < 0.7) for _ in range(500)]
    docs = _docs(spark, [_page(rng, g) for g in good])
    labels = spark.createDataFrame([*enumerate(good), (3, None), (9_999, 1)], "doc_id long, quality int")
    rules = quality_rules.train(docs.where("doc_id < 250"), labels)
    assert 0 < len(rules.weights) < 100
    judged = quality_rules.score_quality(docs.where("doc_id >= 250"), rules).collect()
    assert len(judged) == 250 and all(0 <= r.score <= 1 for r in judged)
    assert sum(r.predicted == good[r.doc_id] for r in judged) >= 245


def test_quality_of_odd_texts_and_labels(spark):
    docs = _docs(spark, [*ODD_TEXTS, "word " * 200_000])
    labels = spark.createDataFrame([(5, 1), (6, 1)], "doc_id long, quality int")
    one_label = quality_rules.score_quality(docs, quality_rules.train(docs, labels))
    assert {r.predicted for r in one_label.collect()} == {1} and one_label.count() == 9
    unlabelled = quality_rules.train(docs, labels.limit(0))
    assert {r.score for r in quality_rules.score_quality(docs, unlabelled).collect()} == {0.5}
    assert quality_rules.score_quality(docs.limit(0), unlabelled).count() == 0


def test_text_statistics():
    import pyarrow as pa

    facts = quality_rules.text_statistics(pa.array(["The the CAT, 12 é$\n", None]))
    row = {k: v[0] for k, v in facts.items()}
    assert row["chars"] == 19 and row["words"] == 5 and row["upper"] == 4 / 9 and row["lines"] == 1 / 5
    assert row["distinct"] == 4 / 5 and row["same"] == 1 / 5 and row["symbols"] == 1 / 5 and row["marks"] == 1 / 5
    assert not any(v[1] for v in facts.values())
