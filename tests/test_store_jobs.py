"""Deal-table jobs: order, pages, estimates, loads and rewrites."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import functions as F

from promosift.operators.entities import DictionaryTagger
from promosift.plans import posts as P
from promosift.plans import search as S
from promosift.plans import store as St
from promosift.session import table


def test_sort_by_numbers_and_time_not_text(spark, sf001):
    rows = St.sorted_board(spark, sf001, "Followers", ascending=False).collect()
    vals = [r.Followers for r in rows]
    nn = [v for v in vals if v is not None]
    assert nn == sorted(nn, reverse=True) and all(v is None for v in vals[len(nn):])
    by_time = St.sorted_board(spark, sf001, "Time", ascending=True).collect()
    assert by_time[0].Time is not None


def test_approximate_distinct_authors_within_five_percent(spark, sf001):
    got = {(r.year, r.month): r.authors_est for r in P.monthly_author_estimates(spark, sf001).collect()}
    exact = duckdb.sql(
        f"""select cast(substr(member,1,4) as int), cast(substr(member,6,2) as int),
                   count(distinct user.screen_name)
            from '{sf001}/raw_posts.parquet' group by 1, 2"""
    ).fetchall()
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= 0.05 * n


def test_approximate_quantiles_within_rank_tolerance(spark, sf001):
    from tests_helpers_amounts import brand_amounts  # built below from the raw table

    got = {r.brand: r for r in St.price_quantiles(spark, sf001).collect()}
    for brand, amounts in brand_amounts(sf001).items():
        n = len(amounts)
        row = got[brand]
        assert row.n == n
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            exact_rank = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, a in enumerate(amounts) if float(a) == est]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tol


def test_latest_search_is_top_of_full_search(spark, sf001):
    full = S.keyword_posts(spark, sf001).orderBy(F.col("ts").desc_nulls_last(), F.col("id").desc()).collect()
    top = S.latest_keyword_posts(spark, sf001).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in full[:10]]


def test_newest_distinct_grows_until_enough_distinct_ids(spark):
    from promosift.operators.search import newest_distinct

    # Made-up rows: id 9 is repeated five times at the newest time, id 1 has no time.
    rows = [(9, 100)] * 5 + [(8, 90), (7, 90), (6, 50), (1, None), (None, 200)]
    df = spark.createDataFrame(rows, "id long, ts long")
    got = [tuple(r) for r in newest_distinct(df, 3).collect()]
    assert got == [(9, 100), (8, 90), (7, 90)]
    assert [r.id for r in newest_distinct(df, 10).collect()] == [9, 8, 7, 6, 1]


def test_one_row_per_key_prefers_the_most_complete_copy(spark):
    from promosift.operators.rows import one_per_key

    # Made-up copies of one post: one lost its time, one lost its author.
    rows = [(1, None, "a", "x"), (1, 5, None, "x"), (1, 5, "a", "x"), (2, None, None, "y"), (None, 1, "b", "z")]
    df = spark.createDataFrame(rows, "id long, ts long, who string, text string")
    for parts in (1, 3, 7):
        got = sorted(tuple(r) for r in one_per_key(df.repartition(parts), "id").collect())
        assert got == [(1, 5, "a", "x"), (2, None, None, "y")]


def test_times_without_a_zone_are_utc_wherever_the_driver_runs(spark, monkeypatch):
    import datetime as dt
    import time

    from promosift.functions.timefmt import utc_instant

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        got = spark.range(1).select(utc_instant(dt.datetime(2025, 11, 1)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert got == "2025-11-01 00:00:00"
