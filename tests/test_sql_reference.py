"""Every job with a reference SQL statement returns the same rows as DuckDB.

Rows are compared as multisets (order is checked separately where it
matters); floats are compared to six decimal places.
"""

from __future__ import annotations

import pytest

import compare
from promosift.plans import deals as D
from promosift.plans import posts as P
from promosift.plans import search as S
from promosift.plans import store as St

PAIRS = [
    (D.known_author_posts, D.KNOWN_AUTHOR_POSTS_SQL),
    (D.price_mention_posts, D.PRICE_MENTION_POSTS_SQL),
    (D.free_mention_posts, D.FREE_MENTION_POSTS_SQL),
    (D.deal_posts, D.DEAL_POSTS_SQL),
    (D.deals_per_folder_month, D.DEALS_PER_FOLDER_MONTH_SQL),
    (D.post_prices, D.POST_PRICES_SQL),
    (D.post_links, D.POST_LINKS_SQL),
    (P.compact_posts, P.COMPACT_POSTS_SQL),
    (P.typed_posts, P.TYPED_POSTS_SQL),
    (P.capture_records, P.CAPTURE_RECORDS_SQL),
    (P.capture_records_json, P.CAPTURE_RECORDS_JSON_SQL),
    (P.post_times, P.POST_TIMES_SQL),
    (P.post_full_texts, P.POST_FULL_TEXTS_SQL),
    (P.post_author_lines, P.POST_AUTHOR_LINES_SQL),
    (P.newest_posts, P.NEWEST_POSTS_SQL),
    (P.validated_posts, P.VALIDATED_POSTS_SQL),
    (P.posts_without_deleted, P.POSTS_WITHOUT_DELETED_SQL),
    (P.late_rows, P.LATE_ROWS_SQL),
    (P.manifest_inventory, P.MANIFEST_INVENTORY_SQL),
    (P.repost_sources, P.REPOST_SOURCES_SQL),
    (P.deal_account_followers, P.DEAL_ACCOUNT_FOLLOWERS_SQL),
    (S.keyword_posts, S.KEYWORD_POSTS_SQL),
    (S.latest_keyword_posts, S.LATEST_KEYWORD_POSTS_SQL),
    (S.mention_posts, S.MENTION_POSTS_SQL),
    (S.latest_mention_posts, S.LATEST_MENTION_POSTS_SQL),
    (S.mention_counts, S.MENTION_COUNTS_SQL),
    (S.dollar_sign_posts, S.DOLLAR_SIGN_POSTS_SQL),
    (S.top_terms_daily, S.TOP_TERMS_DAILY_SQL),
    (St.board, St.BOARD_SQL),
    (St.board_page, St.BOARD_PAGE_SQL),
    (St.filtered_board, St.FILTERED_BOARD_SQL),
    (St.sorted_board, St.SORTED_BOARD_SQL),
    (St.board_columns, St.BOARD_COLUMNS_SQL),
    (St.deals_newest_first, St.DEALS_NEWEST_FIRST_SQL),
    (St.deal_display_times, St.DEAL_DISPLAY_TIMES_SQL),
    (St.deal_amounts, St.DEAL_AMOUNTS_SQL),
    (St.product_price_history, St.PRODUCT_PRICE_HISTORY_SQL),
    (St.competitor_price_gap, St.COMPETITOR_PRICE_GAP_SQL),
    (St.price_drop_alerts, St.PRICE_DROP_ALERTS_SQL),
    (St.promotion_engagement, St.PROMOTION_ENGAGEMENT_SQL),
    (St.deals_by_author_month, St.DEALS_BY_AUTHOR_MONTH_SQL),
    (St.top_brands_monthly, St.TOP_BRANDS_MONTHLY_SQL),
    (St.brand_first_seen, St.BRAND_FIRST_SEEN_SQL),
    (P.suggested_deal_authors, P.SUGGESTED_DEAL_AUTHORS_SQL),
    (St.weekly_price_trend, St.WEEKLY_PRICE_TREND_SQL),
    (St.promotion_campaigns, St.PROMOTION_CAMPAIGNS_SQL),
    (St.deduplicated_store, St.DEDUPLICATED_STORE_SQL),
    (St.store_without_stale, St.STORE_WITHOUT_STALE_SQL),
]

_CONS = {}


def _con(root):
    if root not in _CONS:
        _CONS[root] = compare.duck(root)
    return _CONS[root]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, job, sql, scale):
    from conftest import data_dir

    root = data_dir(scale)
    json_cols = ("json",) if job is P.capture_records_json else ()
    cols, want = compare.duck_rows(_con(root), sql, json_cols)
    df = job(spark, root)
    assert df.columns == list(cols)
    got = compare.spark_rows(df, json_cols)
    assert compare.diff(got, want) == ""
