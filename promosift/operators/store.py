"""Reports and maintenance over the stored deals table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promosift.functions.timefmt import display_time, month_start, parsed_time, utc_instant
from promosift.schemas import STORED_DEAL_COLUMNS


def engagement(deals: DataFrame) -> DataFrame:
    """Per author and brand: deals, summed reposts, favourites, quotes and reach."""
    def total(c):
        return F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint")

    return (
        deals.where(F.col("username").isNotNull())
        .groupBy("username", "brand")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            total("retweet_count").alias("retweets"),
            total("favorite_count").alias("favorites"),
            total("quote_count").alias("quotes"),
            F.max("follower_count").alias("reach"),
        )
    )


def _dated(deals: DataFrame) -> DataFrame:
    return deals.withColumn("ts", parsed_time("created_at")).where(F.col("ts").isNotNull())


def author_months(deals: DataFrame) -> DataFrame:
    """Per author and UTC month: deals and distinct named products."""
    rows = _dated(deals).where(F.col("username").isNotNull())
    return rows.groupBy("username", month_start("ts").alias("month_start")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.countDistinct(F.when(F.col("product") != "NULL", F.col("product"))).alias("products"),
    )


def top_brands(deals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most promoted brands of each UTC month, ties at the boundary kept."""
    counts = (
        _dated(deals).where(F.col("brand") != "NULL")
        .groupBy(month_start("ts").alias("month_start"), "brand")
        .agg(F.count(F.lit(1)).alias("deals"))
    )
    w = Window.partitionBy("month_start").orderBy(F.col("deals").desc())
    ranked = counts.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)


def brand_first_seen(deals: DataFrame) -> DataFrame:
    """Per brand: first promotion time and author, total deals and authors."""
    rows = _dated(deals).where(F.col("brand") != "NULL")
    return rows.groupBy("brand").agg(
        F.min("ts").alias("first_ts"),
        F.min_by("username", "ts").alias("first_author"),
        F.count(F.lit(1)).alias("deals"),
        F.countDistinct("username").alias("authors"),
    )


def newest_first(deals: DataFrame) -> DataFrame:
    """All stored deals plus ``ts``, ordered newest first (unparsable last)."""
    return deals.withColumn("ts", parsed_time("created_at")).orderBy(F.col("ts").desc_nulls_last())


def display_times(deals: DataFrame) -> DataFrame:
    ts = parsed_time("created_at")
    return deals.select("created_at", ts.alias("ts"), display_time(ts).alias("display"))


def distinct_rows(deals: DataFrame) -> DataFrame:
    """Exact repeats removed: distinct over all stored columns, nulls equal."""
    return deals.select(*STORED_DEAL_COLUMNS).distinct()


def fresh_rows(deals: DataFrame, as_of: dt.datetime, days: int = 30, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows posted at or after ``as_of - days``; rows with an unreadable date stay.

    ``keep`` names columns to carry besides the stored ones."""
    ts = parsed_time("created_at")
    cutoff = utc_instant(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return deals.where(ts.isNull() | (ts >= cutoff)).select(*STORED_DEAL_COLUMNS, *keep)
