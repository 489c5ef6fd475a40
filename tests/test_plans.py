"""Physical plans: pruned scans, pushed filters, partition pruning, no needless shuffles."""

from __future__ import annotations

from promosift.plans import deals as D
from promosift.plans import posts as P
from promosift.plans import search as S


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_deal_count_reads_only_the_columns_it_needs(spark, sf001):
    plan = _plan(D.deals_per_folder_month(spark, sf001))
    scan = [l for l in plan.splitlines() if "raw_posts.parquet" in l][0]
    assert "ReadSchema: struct<member:string,text:string,user:struct<name:string>>" in scan
    assert "BroadcastHashJoin" in plan and "partial_count" in plan


def test_newest_posts_use_a_top_k_not_a_sort(spark, sf001):
    plan = _plan(P.newest_posts(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "raw_posts.parquet" not in plan  # served from checkpointed candidates


def test_top_terms_limit_ranks_before_the_final_shuffle(spark, sf001):
    plan = _plan(S.top_terms_daily(spark, sf001))
    assert "WindowGroupLimit" in plan
    # Terms are matched inside the row, before anything is exploded.
    assert "Generate explode(array_sort(array_distinct(filter(" in plan


def test_keyword_search_filters_in_the_scan(spark, sf001):
    plan = _plan(S.keyword_posts(spark, sf001))
    scan = [l for l in plan.splitlines() if "raw_posts.parquet" in l][0]
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)" in scan
