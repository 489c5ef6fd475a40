"""Search jobs over the archive: keywords, mentions, dollar signs, tracked terms.

Defaults follow the saved searches of the deal team: English posts about
'data' and 'engineering', and mentions of '@dealdashhq' in the 30 days
before 1 November 2025.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from promosift.operators import graphs as G
from promosift.operators import search as S
from promosift.session import ensure_utc, table

DEFAULT_WORDS = ("data", "engineering")
DEFAULT_HANDLE = "@dealdashhq"
DEFAULT_AS_OF = dt.datetime(2025, 11, 1, 0, 0, 0)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return table(spark, root, "raw_posts")


def keyword_posts(spark: SparkSession, root: str, words=DEFAULT_WORDS, lang: str = "en") -> DataFrame:
    return S.search_keywords(_raw(spark, root), list(words), lang)


def latest_keyword_posts(
    spark: SparkSession, root: str, words=DEFAULT_WORDS, lang: str = "en", n: int = 10
) -> DataFrame:
    return S.newest_first(keyword_posts(spark, root, words, lang), n)


def mention_posts(
    spark: SparkSession, root: str, handle: str = DEFAULT_HANDLE, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    return S.search_mentions(_raw(spark, root), handle, as_of)


def latest_mention_posts(
    spark: SparkSession, root: str, handle: str = DEFAULT_HANDLE,
    as_of: dt.datetime = DEFAULT_AS_OF, n: int = 100,
) -> DataFrame:
    return S.newest_first(mention_posts(spark, root, handle, as_of), n)


def mention_counts(
    spark: SparkSession, root: str, handle: str = DEFAULT_HANDLE,
    as_of: dt.datetime = DEFAULT_AS_OF, bucket: str = "hour",
) -> DataFrame:
    return S.count_by_bucket(mention_posts(spark, root, handle, as_of), bucket)


def dollar_sign_posts(spark: SparkSession, root: str) -> DataFrame:
    return S.dollar_sign_posts(_raw(spark, root))


def mention_influence(spark: SparkSession, root: str) -> DataFrame:
    """Accounts ranked by weighted PageRank over who mentions whom."""
    return G.mention_rank(_raw(spark, root))


def top_terms_daily(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    terms = S.collect_terms(table(spark, root, "track_terms"))
    return S.top_terms_daily(_raw(spark, root), terms, n)


# Reference SQL (DuckDB dialect) stating what the jobs above return with
# their default parameters.

PARSED_CREATED_AT_SQL = (
    "timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'))"
)
TOKENS_SQL = "regexp_extract_all(lower(text), '[@#]?[a-z0-9_]+')"

# Copies of one post id that differ: the most complete copy is kept (null
# flags column by column, then the smallest values), as the jobs do.
KEYWORD_POSTS_SQL = f"""
SELECT DISTINCT ON (id) * FROM (
  SELECT id, {PARSED_CREATED_AT_SQL} AS ts,
         struct_extract("user", 'name') || ':' || text AS line
  FROM raw_posts
  WHERE id IS NOT NULL AND lang = 'en'
    AND list_contains({TOKENS_SQL}, 'data')
    AND list_contains({TOKENS_SQL}, 'engineering'))
ORDER BY id, ts IS NULL, line IS NULL, ts, line
"""

LATEST_KEYWORD_POSTS_SQL = f"""
SELECT * FROM ({KEYWORD_POSTS_SQL}) ORDER BY ts DESC NULLS LAST, id DESC LIMIT 10
"""

MENTION_POSTS_SQL = f"""
SELECT DISTINCT ON (id) * FROM (
  SELECT id, {PARSED_CREATED_AT_SQL} AS ts, text,
         struct_extract("user", 'screen_name') AS screen_name
  FROM raw_posts
  WHERE id IS NOT NULL
    AND list_contains({TOKENS_SQL}, '@dealdashhq')
    AND {PARSED_CREATED_AT_SQL} >= TIMESTAMP '2025-10-02 00:00:00'
    AND {PARSED_CREATED_AT_SQL} < TIMESTAMP '2025-11-01 00:00:00')
ORDER BY id, ts IS NULL, text IS NULL, screen_name IS NULL, ts, text, screen_name
"""

LATEST_MENTION_POSTS_SQL = f"""
SELECT * FROM ({MENTION_POSTS_SQL}) ORDER BY ts DESC NULLS LAST, id DESC LIMIT 100
"""

MENTION_COUNTS_SQL = f"""
SELECT date_trunc('hour', ts) AS bucket_start, count(*) AS posts
FROM ({MENTION_POSTS_SQL}) GROUP BY 1
"""

DOLLAR_SIGN_POSTS_SQL = f"""
SELECT DISTINCT ON (id) * FROM (
  SELECT id, {PARSED_CREATED_AT_SQL} AS ts,
         concat_ws(chr(10),
           coalesce(
             coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text),
             coalesce(extended_tweet.full_text, text)),
           coalesce(quoted_status.extended_tweet.full_text, quoted_status.text)) AS full_text
  FROM raw_posts
  WHERE id IS NOT NULL AND contains(text, '$'))
ORDER BY id, ts IS NULL, full_text IS NULL, ts, full_text
"""

TOP_TERMS_DAILY_SQL = f"""
WITH terms AS (SELECT DISTINCT lower(term) AS term FROM track_terms WHERE term IS NOT NULL),
posts AS (
  SELECT DISTINCT ON (id) id, CAST({PARSED_CREATED_AT_SQL} AS DATE) AS day, {TOKENS_SQL} AS toks
  FROM raw_posts WHERE id IS NOT NULL AND {PARSED_CREATED_AT_SQL} IS NOT NULL),
counts AS (
  SELECT p.day, t.term, count(DISTINCT p.id) AS posts
  FROM posts p JOIN terms t ON list_contains(p.toks, t.term)
  GROUP BY 1, 2),
ranked AS (
  SELECT day, term, posts,
         CAST(rank() OVER (PARTITION BY day ORDER BY posts DESC) AS INTEGER) AS rank
  FROM counts)
SELECT * FROM ranked WHERE rank <= 5
"""
