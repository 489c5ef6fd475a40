"""Jobs over the stored deals table: the board, price analytics, reports, upkeep.

Every job takes ``(spark, root)`` with ``root`` the folder holding
``deal_store.parquet``.  Upkeep jobs write the rewritten deals table to a new
folder under the shared work folder and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from promosift.functions.patterns import dollar_amount
from promosift.operators import board as B
from promosift.operators import graphs as G
from promosift.operators import pricing as P
from promosift.operators import store as St
from promosift.session import ensure_utc, table, work_path
from promosift.sources.tables import rewrite_table

DEFAULT_AS_OF = dt.datetime(2025, 11, 1, 0, 0, 0)
# Default board filter: named brands, accounts with reach, a '$' in the text.
DEFAULT_BOARD_FILTER = (("Brand", "!=", "NULL"), ("Followers", ">=", 10000), ("Text", "contains", "$"))


def _deals(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return table(spark, root, "deal_store")


def board(spark: SparkSession, root: str, conditions=(), hidden=()) -> DataFrame:
    """Newest-first board of all deals; filters and sort use the parsed time,
    the display time is rendered last."""
    rows = B.filter_board(B.board_rows(_deals(spark, root)), conditions)
    return B.render(B.newest_first(rows)).drop(*hidden)


def board_page(spark: SparkSession, root: str, number: int = 3, size: int = 50) -> DataFrame:
    return B.render(B.page(B.board_rows(_deals(spark, root)), number, size))


def filtered_board(spark: SparkSession, root: str, conditions=DEFAULT_BOARD_FILTER) -> DataFrame:
    return board(spark, root, conditions)


def sorted_board(spark: SparkSession, root: str, column: str = "Price", ascending: bool = True) -> DataFrame:
    return B.render(B.sort_by_column(B.board_rows(_deals(spark, root)), column, ascending))


def board_columns(spark: SparkSession, root: str, hidden=()) -> DataFrame:
    return B.project_board(_deals(spark, root), hidden)


def deals_newest_first(spark: SparkSession, root: str) -> DataFrame:
    return St.newest_first(_deals(spark, root))


def deal_display_times(spark: SparkSession, root: str) -> DataFrame:
    return St.display_times(_deals(spark, root))


def deal_amounts(spark: SparkSession, root: str) -> DataFrame:
    return _deals(spark, root).select("post_id", "product", "text", dollar_amount("text").alias("amount"))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    return P.price_history(_deals(spark, root))


def competitor_price_gap(spark: SparkSession, root: str) -> DataFrame:
    return P.competitor_gap(_deals(spark, root))


def price_drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    return P.price_drops(_deals(spark, root))


def weekly_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly median amount per product and its change, to spot discount waves."""
    return P.weekly_trend(_deals(spark, root))


def promotion_campaigns(spark: SparkSession, root: str, gap_hours: int = 168) -> DataFrame:
    """Length, lowest amount, accounts and engagement of each brand's campaigns."""
    return P.campaigns(_deals(spark, root), gap_hours)


def price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return P.price_quantiles(_deals(spark, root))


def promotion_engagement(spark: SparkSession, root: str) -> DataFrame:
    return St.engagement(_deals(spark, root))


def deals_by_author_month(spark: SparkSession, root: str) -> DataFrame:
    return St.author_months(_deals(spark, root))


def top_brands_monthly(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return St.top_brands(_deals(spark, root), n)


def brand_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return St.brand_first_seen(_deals(spark, root))


def deal_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Stored deals grouped into promotions linked by shared links or wording."""
    return G.deal_clusters(_deals(spark, root))


def deduplicated_store(spark: SparkSession, root: str) -> DataFrame:
    """The deals table rewritten without exact repeats."""
    return rewrite_table(St.distinct_rows(_deals(spark, root)), work_path(spark, "deal-store"))


def store_without_stale(
    spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """The deals table rewritten without deals older than ``days`` before ``as_of``."""
    return rewrite_table(St.fresh_rows(_deals(spark, root), as_of, days), work_path(spark, "deal-store"))


# Reference SQL (DuckDB dialect) stating what the jobs above return with
# their default parameters.

PARSED_CREATED_AT_SQL = (
    "timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'))"
)
DISPLAY_TIME_SQL = f"strftime({PARSED_CREATED_AT_SQL}, '%B %d %Y, %I:%M:%S %p')"
AMOUNT_SQL = (
    r"TRY_CAST(NULLIF(replace(regexp_extract(text, "
    r"'\$ ?([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?', 1), ',', ''), '')"
    r" || regexp_extract(text, '\$ ?([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?', 2)"
    r" AS DECIMAL(12,2))"
)

BOARD_SELECT_SQL = f"""
{DISPLAY_TIME_SQL} AS Time, text AS Text, username AS "User", product AS Product,
Price, brand AS Brand, follower_count AS Followers, url"""

BOARD_SQL = f"""
SELECT {BOARD_SELECT_SQL} FROM deal_store
ORDER BY {PARSED_CREATED_AT_SQL} DESC NULLS LAST
"""

BOARD_PAGE_SQL = f"""
SELECT {BOARD_SELECT_SQL} FROM deal_store
ORDER BY {PARSED_CREATED_AT_SQL} DESC NULLS LAST, text ASC NULLS LAST,
         username ASC NULLS LAST, Price ASC NULLS LAST, url ASC NULLS LAST
LIMIT 50 OFFSET 100
"""

FILTERED_BOARD_SQL = f"""
SELECT {BOARD_SELECT_SQL} FROM deal_store
WHERE brand <> 'NULL' AND follower_count >= 10000 AND contains(text, '$')
ORDER BY {PARSED_CREATED_AT_SQL} DESC NULLS LAST
"""

SORTED_BOARD_SQL = f"""
SELECT {BOARD_SELECT_SQL} FROM deal_store ORDER BY Price ASC NULLS LAST
"""

BOARD_COLUMNS_SQL = """
SELECT created_at AS Time, text AS Text, username AS "User", product AS Product,
       Price, brand AS Brand, follower_count AS Followers, url
FROM deal_store
"""

DEALS_NEWEST_FIRST_SQL = f"""
SELECT *, {PARSED_CREATED_AT_SQL} AS ts FROM deal_store ORDER BY ts DESC NULLS LAST
"""

DEAL_DISPLAY_TIMES_SQL = f"""
SELECT created_at, {PARSED_CREATED_AT_SQL} AS ts, {DISPLAY_TIME_SQL} AS display FROM deal_store
"""

DEAL_AMOUNTS_SQL = f"""
SELECT post_id, product, text, {AMOUNT_SQL} AS amount FROM deal_store
"""

PRICED_DEALS_SQL = f"""
SELECT product, brand, username, {PARSED_CREATED_AT_SQL} AS ts, {AMOUNT_SQL} AS amount,
       CAST(date_trunc('month', {PARSED_CREATED_AT_SQL}) AS DATE) AS month_start
FROM deal_store
WHERE product <> 'NULL' AND {AMOUNT_SQL} IS NOT NULL AND {PARSED_CREATED_AT_SQL} IS NOT NULL
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
SELECT *, avg_amount - prev_avg AS change FROM (
  SELECT *, lag(avg_amount) OVER (PARTITION BY product ORDER BY month_start) AS prev_avg FROM (
    SELECT product, month_start, count(*) AS deals, min(amount) AS min_amount,
           max(amount) AS max_amount, CAST(avg(amount) AS DOUBLE) AS avg_amount
    FROM ({PRICED_DEALS_SQL}) GROUP BY 1, 2))
"""

COMPETITOR_PRICE_GAP_SQL = f"""
SELECT product, month_start, brand, best_amount,
       CAST(rank() OVER (PARTITION BY product, month_start ORDER BY best_amount) AS INTEGER)
         AS price_rank,
       CAST(best_amount - min(best_amount) OVER (PARTITION BY product, month_start)
            AS DECIMAL(12,2)) AS gap
FROM (SELECT product, month_start, brand, min(amount) AS best_amount
      FROM ({PRICED_DEALS_SQL}) WHERE brand <> 'NULL' GROUP BY 1, 2, 3)
"""

PRICE_DROP_ALERTS_SQL = f"""
WITH r AS ({PRICED_DEALS_SQL})
SELECT product, ts, username, amount, previous_min FROM (
  SELECT r.*, (SELECT min(e.amount) FROM r e WHERE e.product = r.product AND e.ts < r.ts)
         AS previous_min
  FROM r)
WHERE amount < previous_min
"""

PROMOTION_ENGAGEMENT_SQL = """
SELECT username, brand, count(*) AS deals,
       CAST(sum(coalesce(retweet_count, 0)) AS BIGINT) AS retweets,
       CAST(sum(coalesce(favorite_count, 0)) AS BIGINT) AS favorites,
       CAST(sum(coalesce(quote_count, 0)) AS BIGINT) AS quotes,
       max(follower_count) AS reach
FROM deal_store WHERE username IS NOT NULL GROUP BY 1, 2
"""

DEALS_BY_AUTHOR_MONTH_SQL = f"""
SELECT username, CAST(date_trunc('month', {PARSED_CREATED_AT_SQL}) AS DATE) AS month_start,
       count(*) AS deals,
       count(DISTINCT CASE WHEN product <> 'NULL' THEN product END) AS products
FROM deal_store
WHERE username IS NOT NULL AND {PARSED_CREATED_AT_SQL} IS NOT NULL
GROUP BY 1, 2
"""

TOP_BRANDS_MONTHLY_SQL = f"""
SELECT * FROM (
  SELECT month_start, brand, deals,
         CAST(rank() OVER (PARTITION BY month_start ORDER BY deals DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', {PARSED_CREATED_AT_SQL}) AS DATE) AS month_start,
               brand, count(*) AS deals
        FROM deal_store
        WHERE brand <> 'NULL' AND {PARSED_CREATED_AT_SQL} IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 10
"""

BRAND_FIRST_SEEN_SQL = f"""
SELECT brand, min(ts) AS first_ts, arg_min(username, ts) AS first_author,
       count(*) AS deals, count(DISTINCT username) AS authors
FROM (SELECT brand, username, {PARSED_CREATED_AT_SQL} AS ts FROM deal_store)
WHERE brand <> 'NULL' AND ts IS NOT NULL
GROUP BY brand
"""

DEDUPLICATED_STORE_SQL = """
SELECT DISTINCT * FROM deal_store
"""

STORE_WITHOUT_STALE_SQL = f"""
SELECT * FROM deal_store
WHERE {PARSED_CREATED_AT_SQL} IS NULL
   OR {PARSED_CREATED_AT_SQL} >= TIMESTAMP '2025-10-02 00:00:00'
"""

WEEKLY_PRICE_TREND_SQL = f"""
WITH w AS (
  SELECT product, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(*) AS deals,
         CAST(quantile_cont(CAST(amount AS DOUBLE), 0.5) AS DECIMAL(13,3)) AS median_amount
  FROM ({PRICED_DEALS_SQL}) GROUP BY 1, 2)
SELECT w.*, p.median_amount AS prev_median, w.median_amount - p.median_amount AS change
FROM w LEFT JOIN w p ON p.product = w.product AND p.week_start = w.week_start - 7
"""

PROMOTION_CAMPAIGNS_SQL = f"""
WITH r AS (
  SELECT *, {PARSED_CREATED_AT_SQL} AS ts, {AMOUNT_SQL} AS amount FROM (SELECT DISTINCT * FROM deal_store)
  WHERE brand <> 'NULL' AND product <> 'NULL' AND {PARSED_CREATED_AT_SQL} IS NOT NULL),
s AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY brand, product ORDER BY ts) > INTERVAL 168 HOUR
                     THEN 1 ELSE 0 END AS apart FROM r),
c AS (SELECT *, sum(apart) OVER (PARTITION BY brand, product ORDER BY ts) AS campaign FROM s)
SELECT brand, product, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS deals,
       count(DISTINCT username) AS accounts, min(amount) AS min_amount,
       CAST(sum(coalesce(retweet_count, 0) + coalesce(favorite_count, 0) + coalesce(quote_count, 0)) AS BIGINT) AS engagement
FROM c GROUP BY brand, product, campaign
"""
