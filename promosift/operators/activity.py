"""Account activity in the archive: reposts, follower counts, distinct authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promosift.functions.patterns import mentions_free, mentions_price
from promosift.functions.timefmt import folder_month, folder_year
from promosift.operators.rows import one_per_key
from promosift.session import bounded_broadcast, checkpointed

# A repost's own text starts 'RT @handle:' naming the source account.
REPOST_PREFIX = r"^RT @([A-Za-z0-9_]+):"


def repost_counts(raw: DataFrame) -> DataFrame:
    """Per lower-cased source handle: distinct reposts and distinct reposting accounts.

    Reposts are de-duplicated by id before counting; the aggregation is
    partial (map-side) so a very popular source does not ship all its rows
    to one task.
    """
    reposts = (
        raw.where(
            F.col("retweeted_status").isNotNull()
            & F.col("id").isNotNull()
            & F.col("text").rlike(REPOST_PREFIX)
        )
        .select(
            "id",
            F.lower(F.regexp_extract("text", REPOST_PREFIX, 1)).alias("source_handle"),
            F.lower(F.col("user.screen_name")).alias("reposter"),
        )
    )
    reposts = one_per_key(reposts, "id")
    return reposts.groupBy("source_handle").agg(
        F.count(F.lit(1)).alias("reposts"), F.countDistinct("reposter").alias("reposters")
    )


def follower_trend(raw: DataFrame, authors: DataFrame) -> DataFrame:
    """Per known deal account handle and folder month: follower range and posts."""
    names = bounded_broadcast(
        authors.select(F.col("name").alias("__name")).where(F.col("__name").isNotNull()).distinct()
    )
    rows = raw.where(F.col("user.followers_count").isNotNull()).select(
        F.lower(F.col("user.name")).alias("__lname"),
        F.lower(F.col("user.screen_name")).alias("handle"),
        folder_year("member").alias("year"),
        folder_month("member").alias("month"),
        F.col("user.followers_count").alias("followers"),
    )
    known = rows.join(names, rows["__lname"] == names["__name"], "left_semi")
    return known.groupBy("handle", "year", "month").agg(
        F.min("followers").alias("min_followers"),
        F.max("followers").alias("max_followers"),
        F.count(F.lit(1)).alias("posts"),
    )


def distinct_authors_monthly(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per folder month, a HyperLogLog++ estimate of distinct posting handles.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate well within a few percent while the state per month stays a
    few kilobytes, so months of any size aggregate in one pass.
    """
    return raw.groupBy(
        folder_year("member").alias("year"), folder_month("member").alias("month")
    ).agg(F.approx_count_distinct(F.col("user.screen_name"), rsd).cast("double").alias("authors_est"))


def author_suggestions(raw: DataFrame, authors: DataFrame) -> DataFrame:
    """Accounts missing from the allow-list that promote at least as often as it does.

    Counts distinct posts per lower-cased display name; the bar is the share of
    promotions among all posts of the listed accounts.
    """
    promotes = F.coalesce(mentions_price("text") | mentions_free("text"), F.lit(False))
    posts = raw.where(F.col("id").isNotNull() & F.col("user.name").isNotNull()).groupBy(
        F.lower("user.name").alias("name"), "id"
    ).agg(F.max(promotes.cast("int")).alias("promotes"), F.max("user.followers_count").alias("followers"))
    counts = posts.groupBy("name").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("promotes").alias("promotions"), F.max("followers").alias("followers"))
    listed = authors.where(F.col("name").isNotNull()).select("name", F.lit(True).alias("listed")).distinct()
    counts = checkpointed(counts.join(bounded_broadcast(listed), "name", "left"))
    share = F.col("promotions") / F.col("posts")
    bar = counts.where("listed").agg(F.sum("promotions") / F.sum("posts")).first()[0] or 0.0
    return counts.where(F.col("listed").isNull() & (F.col("promotions") > 0) & (share >= bar)).select(
        "name", "posts", "promotions", share.alias("share"), "followers")
