"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F
from promosift.operators import search as S
from promosift.operators.entities import DictionaryTagger


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, odd):
    def read(name):
        return spark.read.parquet(f"{odd}/{name}.parquet")

    return {n: read(n) for n in ("raw_posts", "known_authors", "entity_lexicon", "track_terms", "deal_store")}


def test_broadcast_only_when_size_is_proven(spark):
    from promosift.session import bounded_broadcast, collect_bounded

    small = spark.range(3).withColumnRenamed("id", "k")
    big = spark.range(50).withColumnRenamed("id", "k")
    facts = spark.range(100).withColumnRenamed("id", "k")

    def plan(dim):
        return facts.join(dim, "k", "left_semi")._jdf.queryExecution().optimizedPlan().toString()

    assert "broadcast" in plan(bounded_broadcast(small, max_rows=10)).lower()
    assert "broadcast" not in plan(bounded_broadcast(big, max_rows=10)).lower()
    wide = small.select("k", F.repeat(F.lit("x"), 1000).alias("pad"))
    assert "broadcast" in plan(bounded_broadcast(wide, max_rows=10, max_bytes=10_000)).lower()
    assert "broadcast" not in plan(bounded_broadcast(wide, max_rows=10, max_bytes=2_000)).lower()
    assert len(collect_bounded(small, 10, "small table")) == 3
    with pytest.raises(ValueError):
        collect_bounded(big, 10, "big table")
