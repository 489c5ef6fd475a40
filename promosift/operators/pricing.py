"""Price analytics over stored deals: amounts, monthly history, gaps, drops.

Amounts are parsed from the post text (not from the stored ``Price`` text,
which keeps the loader's quirks): '$', an optional space, plain digits or
digits with ',ddd' groups, then an optional '.' and one or two digits, as
DECIMAL(12,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promosift.functions.patterns import dollar_amount
from promosift.functions.timefmt import month_start, parsed_time


def with_amount(deals: DataFrame) -> DataFrame:
    return deals.withColumn("amount", dollar_amount("text"))


def priced_deals(deals: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Deals with a product, an amount and a parsed time (ts, month_start), and columns ``keep``."""
    ts = parsed_time("created_at")
    rows = deals.select(
        "product", "brand", "username", ts.alias("ts"), dollar_amount("text").alias("amount"), *keep
    )
    rows = rows.where(
        (F.col("product") != "NULL") & F.col("amount").isNotNull() & F.col("ts").isNotNull()
    )
    return rows.withColumn("month_start", month_start("ts"))


def price_history(deals: DataFrame) -> DataFrame:
    """Per product and month: count, min, max and mean amount, and the change
    from the product's latest earlier month present.

    The window runs over the monthly aggregate (one row per product and
    month), never over raw deals, so a very popular product stays cheap.
    """
    monthly = priced_deals(deals).groupBy("product", "month_start").agg(
        F.count(F.lit(1)).alias("deals"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"),
    )
    w = Window.partitionBy("product").orderBy("month_start")
    return (
        monthly.withColumn("prev_avg", F.lag("avg_amount").over(w))
        .withColumn("change", F.col("avg_amount") - F.col("prev_avg"))
    )


def competitor_gap(deals: DataFrame) -> DataFrame:
    """Per product, month and brand: best amount, its rank and gap to the cheapest."""
    best = (
        priced_deals(deals).where(F.col("brand") != "NULL")
        .groupBy("product", "month_start", "brand")
        .agg(F.min("amount").alias("best_amount"))
    )
    w = Window.partitionBy("product", "month_start")
    return best.select(
        "product", "month_start", "brand", "best_amount",
        F.rank().over(w.orderBy("best_amount")).cast("int").alias("price_rank"),
        (F.col("best_amount") - F.min("best_amount").over(w)).cast("decimal(12,2)").alias("gap"),
    )


def price_drops(deals: DataFrame) -> DataFrame:
    """Deals advertising a product below every strictly earlier amount for it.

    The running minimum is split by day so that a product holding a large
    share of all deals is spread over many tasks: a prefix minimum over the
    product's days (one row per day) is combined with a running minimum
    inside each product-day.  Both windows see aggregated rows only.
    """
    rows = priced_deals(deals)
    per_ts = rows.groupBy("product", "ts").agg(F.min("amount").alias("ts_min"))
    per_ts = per_ts.withColumn("day", F.to_date("ts"))
    per_day = per_ts.groupBy("product", "day").agg(F.min("ts_min").alias("day_min"))
    before_day = per_day.withColumn(
        "before_day",
        F.min("day_min").over(
            Window.partitionBy("product").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("product", "day", "before_day")
    within = per_ts.withColumn(
        "within_day",
        F.min("ts_min").over(
            Window.partitionBy("product", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    prev = within.join(before_day, ["product", "day"]).select(
        "product", "ts", F.least("before_day", "within_day").alias("previous_min")
    )
    alerts = rows.join(prev, ["product", "ts"]).where(F.col("amount") < F.col("previous_min"))
    return alerts.select("product", "ts", "username", "amount", "previous_min")


def price_quantiles(deals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per brand: amount count, approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded sketch per brand (rank error about
    n / accuracy) and returns an actual amount of the brand.
    """
    rows = deals.select("brand", dollar_amount("text").alias("amount")).where(
        (F.col("brand") != "NULL") & F.col("amount").isNotNull()
    )
    return rows.groupBy("brand").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("amount", 0.9, accuracy).cast("double").alias("p90"),
    )


def weekly_trend(deals: DataFrame) -> DataFrame:
    """Per product and UTC week (from Monday): deals, exact median amount, and its
    change from the calendar week before (null when that week has no deal)."""
    week = F.to_date(F.date_trunc("week", "ts"))
    weekly = priced_deals(deals).groupBy("product", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("deals"),
        F.percentile("amount", F.lit(0.5)).cast("decimal(13,3)").alias("median_amount"),
    )
    w = Window.partitionBy("product").orderBy("week_start")
    follows = F.lag("week_start").over(w) == F.date_sub("week_start", 7)
    return weekly.withColumn("prev_median", F.when(follows, F.lag("median_amount").over(w))).withColumn(
        "change", (F.col("median_amount") - F.col("prev_median")).cast("decimal(13,3)"))


def campaigns(deals: DataFrame, gap_hours: int = 168) -> DataFrame:
    """Runs of a brand's deals for one product with at most ``gap_hours`` between deals.

    Deals within one slot as long as the gap always belong together, so they are
    aggregated first and only slots are ordered, however popular the product.
    """
    gap = gap_hours * 3_600_000_000
    if gap <= 0:
        raise ValueError("gap_hours must be positive")
    group = ["brand", "product"]
    numbers = ("retweet_count", "favorite_count", "quote_count")
    rows = deals.distinct().withColumn("ts", parsed_time("created_at")).where(
        (F.col("brand") != "NULL") & (F.col("product") != "NULL") & F.col("ts").isNotNull())
    slots = rows.groupBy(*group, F.floor(F.unix_micros("ts") / F.lit(gap)).alias("slot"), "username").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("deals"),
        F.min(dollar_amount("text")).alias("min_amount"),
        F.sum(sum((F.coalesce(c, F.lit(0)) for c in numbers), F.lit(0))).alias("engagement"),
    )
    w = Window.partitionBy(*group).orderBy("slot")
    spans = slots.groupBy(*group, "slot").agg(F.min("first_ts").alias("start"), F.max("last_ts").alias("end"))
    apart = F.unix_micros("start") - F.unix_micros(F.lag("end").over(w)) > gap
    numbered = spans.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).select(
        *group, "slot", F.sum("apart").over(w).alias("campaign"))
    return slots.join(numbered, [*group, "slot"]).groupBy(*group, "campaign").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("deals").alias("deals"),
        F.countDistinct("username").alias("accounts"), F.min("min_amount").alias("min_amount"),
        F.sum("engagement").cast("bigint").alias("engagement"),
    ).drop("campaign")


def record_lows(deals: DataFrame) -> DataFrame:
    """Per product, ``lows``: each time its amount fell below all earlier ones, with
    the new lowest amount, as an array of (ts, amount)."""
    first = priced_deals(deals).groupBy("product", "amount").agg(F.min("ts").alias("ts"))
    # Distinct amounts from the lowest: a low is a record if no lower one came before.
    w = Window.partitionBy("product").orderBy("amount").rowsBetween(Window.unboundedPreceding, -1)
    lows = first.withColumn("before", F.min("ts").over(w)).where("before IS NULL OR ts < before")
    return lows.groupBy("product").agg(F.collect_list(F.struct("ts", "amount")).alias("lows"))


def below_stored(offers: DataFrame, lows: DataFrame) -> DataFrame:
    """Offers below every strictly earlier amount of their product in ``record_lows``."""
    earlier = F.filter("lows", lambda low: low["ts"] < F.col("ts"))
    found = offers.join(lows, "product").withColumn(
        "previous_min", F.array_min(F.transform(earlier, lambda low: low["amount"])))
    return found.where(F.col("amount") < F.col("previous_min")).drop("lows")
