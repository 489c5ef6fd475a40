"""Jobs over archived post lines: projections, typing, texts, quality and activity.

Every job takes ``(spark, root)`` with ``root`` the folder holding
``<name>.parquet`` tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promosift.functions.records import full_text, stream_record_columns
from promosift.functions.timefmt import parsed_time
from promosift.operators import activity, quality
from promosift.operators.posts import (
    author_lines,
    normalize_types,
    project_posts,
    project_stream_records,
)
from promosift.operators.search import newest_distinct
from promosift.schemas import RAW_POST_COLUMNS
from promosift.session import ensure_utc, table, work_path


def _raw(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return table(spark, root, "raw_posts")


def compact_posts(spark: SparkSession, root: str) -> DataFrame:
    """The eleven compact columns of every archived line."""
    return project_posts(_raw(spark, root))


def typed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Compact posts with fixed types (timestamp, INT counts, BIGINT epoch ms)."""
    return normalize_types(project_posts(_raw(spark, root)))


def capture_records(spark: SparkSession, root: str) -> DataFrame:
    """Nine-field capture records of the archived posts (notices give none)."""
    return project_stream_records(_raw(spark, root))


def capture_records_json(spark: SparkSession, root: str) -> DataFrame:
    """Each capture record as one JSON object, null fields written as null."""
    recs = _raw(spark, root).where(F.col("id_str").isNotNull()).select(*stream_record_columns())
    body = F.to_json(F.struct(*recs.columns), {"ignoreNullFields": "false"})
    return recs.select("id", body.alias("json"))


def post_times(spark: SparkSession, root: str) -> DataFrame:
    """id, the date text and its parsed UTC timestamp."""
    return _raw(spark, root).select("id", "created_at", parsed_time("created_at").alias("ts"))


def post_full_texts(spark: SparkSession, root: str) -> DataFrame:
    """id and all text of the post (reposted or own body, then the quoted body)."""
    return _raw(spark, root).select("id", full_text().alias("full_text"))


def post_author_lines(spark: SparkSession, root: str) -> DataFrame:
    """id and 'display name:text'."""
    return author_lines(_raw(spark, root))


def newest_posts(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` most recent distinct posts: id, ts, display name, text."""
    posts = _raw(spark, root).select(
        "id", parsed_time("created_at").alias("ts"), F.col("user.name").alias("username"), "text"
    )
    return newest_distinct(posts, n)


def validated_posts(spark: SparkSession, root: str) -> DataFrame:
    """Validate every line; failing lines land in their own quarantine folder.

    The rows are written once, partitioned by ``valid``: ``valid=false`` is
    the quarantine table with its reasons and ``valid=true`` holds the rows
    passed on.  The returned frame reads both back.
    """
    raw = _raw(spark, root)
    checked = raw.withColumn("reason", quality.validation_reason()).withColumn(
        "valid", F.col("reason").isNull()
    )
    out = work_path(spark, "validated-posts")
    checked.write.partitionBy("valid").parquet(out)
    back = spark.read.parquet(out)
    return back.select("archive", "member", "id", "reason", F.col("valid").cast("boolean"))


def posts_without_deleted(spark: SparkSession, root: str) -> DataFrame:
    """The archive rewritten without delete notices and the posts they name."""
    kept = quality.drop_deleted(_raw(spark, root)).select(*RAW_POST_COLUMNS[:-1])
    out = work_path(spark, "posts-without-deleted")
    kept.write.parquet(out)
    return spark.read.parquet(out)


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lines stored in a folder of a different month than the post's date."""
    return quality.late_folder_rows(_raw(spark, root))


def manifest_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Manifest names against unpacked lines, flagging archives never unpacked."""
    return quality.archive_inventory(table(spark, root, "archive_manifest"), _raw(spark, root))


def repost_sources(spark: SparkSession, root: str) -> DataFrame:
    return activity.repost_counts(_raw(spark, root))


def deal_account_followers(spark: SparkSession, root: str) -> DataFrame:
    return activity.follower_trend(_raw(spark, root), table(spark, root, "known_authors"))


def monthly_author_estimates(spark: SparkSession, root: str) -> DataFrame:
    return activity.distinct_authors_monthly(_raw(spark, root))


def suggested_deal_authors(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that promote as often as the allow-list's, but are missing from it."""
    return activity.author_suggestions(_raw(spark, root), table(spark, root, "known_authors"))



# Reference SQL (DuckDB dialect) stating what the jobs above return.

PARSED_CREATED_AT_SQL = (
    "timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'))"
)

COMPACT_POSTS_SQL = """
SELECT created_at,
       struct_extract("user", 'followers_count') AS follower_count,
       struct_extract("user", 'description') AS description,
       struct_extract("user", 'name') AS username,
       text, timestamp_ms, quote_count,
       struct_extract(place, 'name') AS location,
       retweet_count,
       struct_extract(quoted_status, 'retweeted') AS retweeted,
       favorite_count
FROM raw_posts
"""

TYPED_POSTS_SQL = f"""
SELECT {PARSED_CREATED_AT_SQL} AS created_at,
       TRY_CAST(struct_extract("user", 'followers_count') AS INTEGER) AS follower_count,
       struct_extract("user", 'description') AS description,
       struct_extract("user", 'name') AS username,
       text,
       CASE WHEN regexp_full_match(timestamp_ms, '-?[0-9]+')
            THEN TRY_CAST(timestamp_ms AS BIGINT) END AS timestamp_ms,
       TRY_CAST(quote_count AS INTEGER) AS quote_count,
       struct_extract(place, 'name') AS location,
       TRY_CAST(retweet_count AS INTEGER) AS retweet_count,
       struct_extract(quoted_status, 'retweeted') AS retweeted,
       favorite_count
FROM raw_posts
"""

CAPTURE_RECORDS_SQL = """
SELECT id_str AS id,
       struct_extract("user", 'screen_name') AS user_name,
       struct_extract("user", 'location') AS user_location,
       struct_extract("user", 'description') AS user_description,
       struct_extract("user", 'followers_count') AS followers_count,
       text,
       created_at AS creation_time,
       retweet_count AS retweets,
       retweeted AS is_retweet
FROM raw_posts
WHERE id_str IS NOT NULL
"""

CAPTURE_RECORDS_JSON_SQL = f"""
SELECT id, CAST(to_json(struct_pack(id, user_name, user_location, user_description,
       followers_count, text, creation_time, retweets, is_retweet)) AS VARCHAR) AS json
FROM ({CAPTURE_RECORDS_SQL})
"""

POST_TIMES_SQL = f"""
SELECT id, created_at, {PARSED_CREATED_AT_SQL} AS ts FROM raw_posts
"""

POST_FULL_TEXTS_SQL = """
SELECT id,
       concat_ws(chr(10),
         coalesce(
           coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text),
           coalesce(extended_tweet.full_text, text)),
         coalesce(quoted_status.extended_tweet.full_text, quoted_status.text)) AS full_text
FROM raw_posts
"""

POST_AUTHOR_LINES_SQL = """
SELECT id, struct_extract("user", 'name') || ':' || text AS line FROM raw_posts
"""

NEWEST_POSTS_SQL = f"""
SELECT id, ts, username, text FROM (
  SELECT DISTINCT ON (id) * FROM (
    SELECT id, {PARSED_CREATED_AT_SQL} AS ts, struct_extract("user", 'name') AS username, text
    FROM raw_posts WHERE id IS NOT NULL)
  ORDER BY id, ts IS NULL, username IS NULL, text IS NULL, ts, username, text)
ORDER BY ts DESC NULLS LAST, id DESC
LIMIT 100
"""

VALIDATED_POSTS_SQL = f"""
SELECT archive, member, id, reason, reason IS NULL AS valid FROM (
  SELECT archive, member, id,
    CASE WHEN deleted_status_id IS NOT NULL THEN 'delete_notice'
         WHEN id IS NULL THEN 'missing_id'
         WHEN id_str IS DISTINCT FROM CAST(id AS VARCHAR) THEN 'bad_id_str'
         WHEN {PARSED_CREATED_AT_SQL} IS NULL THEN 'bad_created_at'
         WHEN "user" IS NULL OR struct_extract("user", 'screen_name') IS NULL THEN 'missing_user'
         WHEN text IS NULL THEN 'missing_text'
    END AS reason
  FROM raw_posts)
"""

POSTS_WITHOUT_DELETED_SQL = """
SELECT * EXCLUDE (deleted_status_id) FROM raw_posts
WHERE deleted_status_id IS NULL
  AND (id IS NULL OR id NOT IN (
       SELECT deleted_status_id FROM raw_posts WHERE deleted_status_id IS NOT NULL))
"""

LATE_ROWS_SQL = f"""
SELECT id, member, folder_month, post_month, lag_days FROM (
  SELECT id, member,
         substr(member, 1, 4) || '-' || substr(member, 6, 2) AS folder_month,
         strftime({PARSED_CREATED_AT_SQL}, '%Y-%m') AS post_month,
         CAST(date_diff('day', CAST({PARSED_CREATED_AT_SQL} AS DATE),
              CAST(strptime(substr(member, 1, 10), '%Y/%m/%d') AS DATE)) AS INTEGER) AS lag_days
  FROM raw_posts)
WHERE post_month IS NOT NULL AND post_month <> folder_month
"""

MANIFEST_INVENTORY_SQL = r"""
WITH names AS (
  SELECT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS archive, line_no
  FROM archive_manifest),
listed AS (
  SELECT archive, count(*) AS times_listed, min(line_no) AS first_line
  FROM names WHERE archive <> '' GROUP BY archive),
unpacked AS (
  SELECT archive, count(DISTINCT member) AS members, count(*) AS lines
  FROM raw_posts GROUP BY archive)
SELECT coalesce(l.archive, u.archive) AS archive,
       CAST(coalesce(times_listed, 0) AS BIGINT) AS times_listed,
       CAST(first_line AS INTEGER) AS first_line,
       CAST(coalesce(members, 0) AS BIGINT) AS members,
       CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       coalesce(lines, 0) > 0 AS unpacked
FROM listed l FULL OUTER JOIN unpacked u ON l.archive = u.archive
"""

REPOST_SOURCES_SQL = """
SELECT source_handle, count(*) AS reposts, count(DISTINCT reposter) AS reposters FROM (
  SELECT DISTINCT ON (id) * FROM (
    SELECT id,
           lower(regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1)) AS source_handle,
           lower(struct_extract("user", 'screen_name')) AS reposter
    FROM raw_posts
    WHERE retweeted_status IS NOT NULL AND id IS NOT NULL
      AND regexp_matches(text, '^RT @[A-Za-z0-9_]+:'))
  ORDER BY id, source_handle IS NULL, reposter IS NULL, source_handle, reposter)
GROUP BY source_handle
"""

DEAL_ACCOUNT_FOLLOWERS_SQL = """
SELECT lower(struct_extract("user", 'screen_name')) AS handle,
       CAST(substr(member, 1, 4) AS INTEGER) AS year,
       CAST(substr(member, 6, 2) AS INTEGER) AS month,
       min(struct_extract("user", 'followers_count')) AS min_followers,
       max(struct_extract("user", 'followers_count')) AS max_followers,
       count(*) AS posts
FROM raw_posts
WHERE lower(struct_extract("user", 'name')) IN (SELECT name FROM known_authors)
  AND struct_extract("user", 'followers_count') IS NOT NULL
GROUP BY 1, 2, 3
"""

SUGGESTED_DEAL_AUTHORS_SQL = r"""
WITH p AS (
  SELECT lower(struct_extract("user", 'name')) AS name, id,
         bool_or(coalesce(regexp_matches(text, '\$ ?[0-9]') OR contains(lower(text), 'free'), false)) AS promotes,
         max(struct_extract("user", 'followers_count')) AS followers
  FROM raw_posts WHERE id IS NOT NULL AND struct_extract("user", 'name') IS NOT NULL GROUP BY 1, 2),
c AS (SELECT name, count(*) AS posts, count(*) FILTER (promotes) AS promotions, max(followers) AS followers FROM p GROUP BY 1),
k AS (SELECT coalesce(sum(promotions) / sum(posts), 0) AS bar FROM c WHERE name IN (SELECT name FROM known_authors))
SELECT name, posts, promotions, promotions / posts AS share, followers FROM c, k
WHERE name NOT IN (SELECT name FROM known_authors WHERE name IS NOT NULL) AND promotions > 0 AND promotions / posts >= bar
"""
