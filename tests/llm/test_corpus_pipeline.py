"""The stages of the corpus pipeline on small tables with odd rows.  All texts are invented for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from promosift.llm import language_models

SYLLABLES = {"aa": "ka lo mi ten sur ba".split(), "bb": "vre gno fli psu zwe dri".split()}
SCHEMA = "doc_id long, text string, lang string, n_chars int, score string, known string, lang_pred string, rejected string, row int"


def _prose(seed, lang="aa", words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def _table(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else None, len(t or ""), "own", "own", "own", "own", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def benchmark_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, _prose(900, words=25))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_language_stage(spark, benchmark_dir):
    texts = [_prose(i, "aa" if i % 2 else "bb") for i in range(40)] + [None, "", "?! 12"]
    docs = _table(spark, texts, ["aa" if i % 2 else "bb" for i in range(40)] + [None] * 3)
    kept = corpus_pipeline.known_language(spark, docs.union(docs.limit(1)), benchmark_dir)
    assert kept.schema == docs.schema
    rows = kept.collect()
    assert len(rows) == 41 and {r.doc_id for r in rows} == set(range(40))
    assert {tuple(r)[4:] for r in rows} == {("own", "own", "own", "own", 7)}


def test_documents_without_language_labels_stay(spark, benchmark_dir):
    docs = _table(spark, [_prose(i) for i in range(20)] + [None])
    assert corpus_pipeline.known_language(spark, docs, benchmark_dir).count() == 21


def test_a_language_of_long_texts_is_learned(spark):
    texts = [_prose(i, "aa", 50) for i in range(30)] + [_prose(i, "bb", 9_000) for i in range(12)]
    models = language_models.train(_table(spark, texts, ["aa"] * 30 + ["bb"] * 12))
    assert models.languages == ["aa", "bb"]
    assert models.identify([_prose(77, "bb"), _prose(78, "aa")])[0] == ["bb", "aa"]


def test_one_document_of_each_group_stays(spark, benchmark_dir):
    base = _prose(1, words=200)
    texts = [base, base, base.replace(" ", "  ", 1), _prose(2), None, "", _prose(3), _prose(3)]
    docs = _table(spark, texts)
    kept = corpus_pipeline.one_of_each_group(spark, docs.union(docs.where("doc_id = 3")), benchmark_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6] and kept.schema == docs.schema


def test_repeated_passages_and_benchmark_items_go(spark, benchmark_dir):
    passage = _prose(5, words=70)
    docs = _table(spark, [passage, _prose(6) + " " + passage, _prose(7), passage, None, _prose(8) + " " + _prose(900, words=25) + " " + _prose(9)])
    cut = corpus_pipeline.without_repeated_passages(spark, docs, benchmark_dir)
    rows = {r.doc_id: r for r in cut.collect()}
    assert cut.schema == docs.schema and {0, 1, 2, 5} <= set(rows) and 3 not in rows
    assert all(r.n_chars == len(r.text) for r in rows.values()) and passage not in rows[1].text
    assert corpus_pipeline.without_repeated_passages(spark, docs.drop("n_chars"), benchmark_dir).count() == len(rows)
    left = corpus_pipeline.without_benchmark_items(spark, docs, benchmark_dir)
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 2, 3, 4] and left.schema == docs.schema


def test_stages_take_empty_tables(spark, benchmark_dir):
    docs = _table(spark, ["x"]).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, benchmark_dir).count() == 0, name
