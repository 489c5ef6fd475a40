"""Lexicons and tracked terms too large for a plan give what small ones give.

All terms and texts below are made up for the test.
"""

from __future__ import annotations

import collections
import random
import shutil

import pytest
from pyspark.sql import functions as F

from promosift.operators import entities as E
from promosift.operators import search as S
from promosift.plans import deals as deal_jobs
from promosift.plans import feed as feed_jobs
from promosift.plans import search as search_jobs
from promosift.session import ensure_utc, table

TERMS = ["ab", "ab c", "ab c d", "c", "c d", "d!", "C++", "é b", "é", "&co", "& c", "a.b", "\\E", "(a", "a_b", "a  b", "b\nc", "\U0001F600 a", "."]


def _bag(df):
    return collections.Counter(tuple(map(str, r)) for r in df.collect())


def test_joined_tagger_equals_the_pattern(spark):
    rng = random.Random(2)
    pieces = ["ab", "a", "b", "c", "d", " ", " ", "  ", "!", "é", "&", "co", ".", "_", "+", "C++", "\\E", "(", "\n", "\U0001F600", "1"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 14))) for _ in range(3_000)] + [None, ""]
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])], "id int, text string")
    lexicon = spark.createDataFrame([(t, f"L{i}") for i, t in enumerate(TERMS)] + [(None, "X"), ("", "Y")], "term string, label string")
    joined = _bag(E.JoinedTagger(lexicon).tag(posts))
    assert joined == _bag(E.DictionaryTagger(lexicon).tag(posts)) and sum("L" in x[2] for x in joined) > 1_000


@pytest.fixture(scope="module")
def large(spark, sf0001, tmp_path_factory):
    """A copy of the small tables whose lexicon and tracked terms have a million more entries that no text holds."""
    ensure_utc(spark)
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("raw_posts", "stream_messages", "known_authors"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", f"{root}/{name}.parquet")
    more = spark.range(1_000_000)
    name = F.concat(F.lit("Shop qz"), F.col("id").cast("string"))
    table(spark, sf0001, "entity_lexicon").select("term", "label").union(more.select(name, F.lit("ORG"))).write.parquet(f"{root}/entity_lexicon.parquet")
    table(spark, sf0001, "track_terms").select("term").union(more.select(F.concat(F.lit("#QZ"), "id"))).write.parquet(f"{root}/track_terms.parquet")
    return root


@pytest.mark.parametrize("job", [deal_jobs.post_entities, deal_jobs.archive_deals, feed_jobs.streamed_deals, feed_jobs.tracked_posts,
                                 feed_jobs.captured_records, feed_jobs.hourly_track_counts, search_jobs.top_terms_daily])
def test_a_million_more_terms_change_nothing(spark, sf0001, large, job):
    assert _bag(job(spark, large)) == _bag(job(spark, sf0001))


def test_terms_become_a_table_only_when_many(spark, large, sf0001):
    assert isinstance(S.collect_terms(table(spark, sf0001, "track_terms")), list)
    assert not isinstance(S.collect_terms(table(spark, large, "track_terms")), list)
    assert isinstance(E.lexicon_tagger(table(spark, large, "entity_lexicon")), E.JoinedTagger)
