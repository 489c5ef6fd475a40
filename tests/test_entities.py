"""Tagging and deal extraction against a plain-Python statement of the rules."""

from __future__ import annotations

import collections

import duckdb
import pytest

import brute
from pyspark.sql import functions as F

from promosift.plans import deals as D


def _lexicon(root):
    return dict(duckdb.sql(f"select term, label from '{root}/entity_lexicon.parquet'").fetchall())


def _names(root):
    return {n for (n,) in duckdb.sql(f"select name from '{root}/known_authors.parquet'").fetchall()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_entities_buckets_brand_product(spark, scale):
    from conftest import data_dir

    root = data_dir(scale)
    lex = _lexicon(root)
    texts = duckdb.sql(f"select id, text from '{root}/raw_posts.parquet'").fetchall()
    want_ents = collections.Counter((i, tuple(brute.tag(t, lex))) for i, t in texts)
    got_ents = collections.Counter(
        (r.id, tuple((e.text, e.label) for e in r.entities)) for r in D.post_entities(spark, root).collect()
    )
    assert got_ents == want_ents

    want_bp = collections.Counter(
        (i, t, brute.brand(brute.tag(t, lex)), brute.product(brute.tag(t, lex))) for i, t in texts
    )
    got_bp = collections.Counter(tuple(r) for r in D.post_brands_products(spark, root).collect())
    assert got_bp == want_bp
    assert collections.Counter(tuple(r) for r in D.post_brands(spark, root).collect()) == collections.Counter(
        (i, t, b) for i, t, b, _ in want_bp.elements())
    assert collections.Counter(tuple(r) for r in D.post_products(spark, root).collect()) == collections.Counter(
        (i, t, p) for i, t, _, p in want_bp.elements())

    labels = ("ORG", "PRODUCT", "WORK_OF_ART", "PERSON")
    want_b = collections.Counter(
        (i,) + tuple(tuple(x for x, l in brute.tag(t, lex) if l == lab) for lab in labels) for i, t in texts
    )
    got_b = collections.Counter(
        (r.id,) + tuple(tuple(r[lab]) for lab in labels) for r in D.post_entity_buckets(spark, root).collect()
    )
    assert got_b == want_b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_deals_matches_rules(spark, scale):
    from conftest import data_dir

    root = data_dir(scale)
    lex, names = _lexicon(root), _names(root)
    raw = duckdb.sql(
        f"""select created_at, user.followers_count, user.description, user.name, text, timestamp_ms,
                   quote_count, place.name, retweet_count, quoted_status.retweeted, favorite_count
            from '{root}/raw_posts.parquet'"""
    ).fetchall()
    want = collections.Counter()
    for r in raw:
        if brute.is_deal(r[3], r[4], names):
            ents = brute.tag(r[4], lex)
            want[tuple(r) + (brute.brand(ents), brute.product(ents), brute.price(r[4]), brute.url(r[4]))] += 1
    got = collections.Counter(tuple(r) for r in D.archive_deals(spark, root).collect())
    assert got == want


def test_tagging_runs_once_per_row(spark, sf001):
    plan = D.archive_deals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_deal_extraction_needs_no_shuffle_of_posts(spark, sf001):
    plan = D.archive_deals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # The only exchanges belong to the (distinct, broadcast) allow-list side.
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert plan.count("Exchange hashpartitioning") <= 1


def test_model_backend_loads_once_and_keeps_row_order(spark):
    from promosift.operators.entities import ModelTagger

    # A stub model: every capitalised word is an ORG; texts are made up for the test.
    def load():
        def model(texts):
            return [[(w, "ORG") for w in t.split() if w[:1].isupper()] for t in texts]

        return model

    df = spark.createDataFrame([(1, "Acme sells Pro"), (2, None), (3, "no caps")], "id long, text string")
    tagger = ModelTagger(load, spark)
    got = {r.id: [tuple(e) for e in r.e] for r in df.select("id", tagger.entities("text").alias("e")).collect()}
    assert got == {1: [("Acme", "ORG"), ("Pro", "ORG")], 2: [], 3: []}


def test_span_model_labels_spans():
    from promosift.operators.entity_model import SpanModel

    # Word/tag counts and texts are made up for the test.
    counts = {"Acme": {"B-ORG": 9, "O": 1}, "Robin": {"B-PERSON": 5}, "Vale": {"I-PERSON": 5},
              "Sale": {"O": 20}, "Kettle": {"I-PRODUCT": 4, "O": 1}, "Big": {"B-PRODUCT": 3}}
    model = SpanModel(counts)
    got = model(["Robin Vale loves Acme. Sale now", "Big Kettle", "nothing here", "Acme Big  Kettle"])
    assert got == [
        [("Robin Vale", "PERSON"), ("Acme", "ORG")],
        [("Big Kettle", "PRODUCT")],
        [],
        [("Acme", "ORG"), ("Big  Kettle", "PRODUCT")],
    ]


def test_model_job_trains_and_tags(spark, sf0001):
    df = D.post_entities_by_model(spark, sf0001)
    rows = df.collect()
    assert df.columns == ["id", "entities"]
    assert len(rows) == spark.read.parquet(f"{sf0001}/raw_posts.parquet").count()
    assert any(r.entities for r in rows)


def test_model_loads_once_per_worker_process(spark, tmp_path):
    from promosift.operators.entities import ModelTagger

    log = str(tmp_path / "loads")

    def load():
        import os

        with open(log, "a") as f:
            f.write(f"{os.getpid()}\n")
        return lambda texts: [[] for _ in texts]

    tagger = ModelTagger(load, spark)
    # Twice as many tasks as the machine has cores.
    tasks = 2 * spark.sparkContext.defaultParallelism
    spark.range(1000).repartition(tasks).select(tagger.entities(F.col("id").cast("string")).alias("e")).collect()
    loads = open(log).read().split()
    assert loads and len(loads) == len(set(loads))


def test_feature_model_labels_tokens_in_context():
    from promosift.operators.entity_model import FeatureModel

    # Weights (ORG, PRODUCT, WORK_OF_ART, PERSON) and texts are made up for the test.
    model = FeatureModel({"w=Acme": (3, 0, 0, 0), "w=Pro": (1, 1, 0, 0), "l=ORG": (-2, 1, 0, 0), "a=": (0, 0, 0, -5),
                          "w=Café": (0, 0, 0, 9), "b=Café": (0, 0, 0, 9), "w=tie": (0, 0, 2, 2)})
    assert model(["Acme Pro, now", "", "Café-Noir!", "a tie b", "Pro x"]) == [
        [("Acme", "ORG"), ("Pro", "PRODUCT")], [], [("Café-Noir", "PERSON")], [("tie", "WORK_OF_ART")], [("Pro", "ORG"), ("x", "PRODUCT")]]
