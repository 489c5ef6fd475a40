"""Post search: keyword and mention matching, newest-first caps, time buckets.

Matching is done on tokens of the lower-cased text: maximal runs of
``[@#]?[a-z0-9_]+``.  A word or handle matches when, lower-cased, it equals a
whole token, so ``@deal`` does not match ``@dealdashhq``.  Posts are distinct
by id: repeated lines of one post count once and rows without an id never
match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promosift.functions.patterns import tokens
from promosift.functions.records import author_line, full_text
from promosift.functions.timefmt import parsed_time, utc_instant
from promosift.operators.rows import one_per_key
from promosift.operators.vocabulary import with_entries
from promosift.session import checkpointed


def _distinct_posts(df: DataFrame) -> DataFrame:
    """One row per non-null id; among differing copies the most complete wins."""
    return one_per_key(df, "id")


def has_all_words(words: list[str], text="text") -> Column:
    toks = tokens(text)
    cond = F.lit(True)
    for w in words:
        cond = cond & F.array_contains(toks, w.lower())
    return F.coalesce(cond, F.lit(False))


def search_keywords(posts: DataFrame, words: list[str], lang: str = "en") -> DataFrame:
    """Posts in ``lang`` whose tokens include every word: id, ts, 'name:text' line."""
    hits = posts.where((F.col("lang") == lang) & has_all_words(words)).select(
        "id", parsed_time("created_at").alias("ts"), author_line().alias("line")
    )
    return _distinct_posts(hits)


def mention_window(as_of: dt.datetime, days: int = 30) -> tuple[Column, Column]:
    end = utc_instant(as_of)
    return end - F.expr(f"INTERVAL {int(days)} DAYS"), end


def search_mentions(posts: DataFrame, handle: str, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Posts whose tokens include ``handle`` and whose time lies in [as_of - days, as_of)."""
    start, end = mention_window(as_of, days)
    ts = parsed_time("created_at")
    hits = posts.where(
        F.coalesce(F.array_contains(tokens("text"), handle.lower()), F.lit(False))
        & (ts >= start) & (ts < end)
    ).select("id", ts.alias("ts"), "text", F.col("user.screen_name").alias("screen_name"))
    return _distinct_posts(hits)


def newest_first(df: DataFrame, n: int, ts: str = "ts", key: str = "id") -> DataFrame:
    """The first ``n`` rows by ``ts`` descending (nulls last), then ``key`` descending.

    Planned as a per-partition top-n followed by one merge
    (``TakeOrderedAndProject``), so no full sort or shuffle happens.
    """
    return df.orderBy(F.col(ts).desc_nulls_last(), F.col(key).desc()).limit(n)


def newest_distinct(df: DataFrame, n: int, ts: str = "ts", key: str = "id") -> DataFrame:
    """The first ``n`` distinct ``key`` values by ``ts`` descending, then ``key``.

    Exact without shuffling every row: the top ``k`` rows come from a
    per-partition top-k and one merge; only those are de-duplicated.  Copies
    of a key share its ``ts``, so when the ``k`` rows hold fewer than ``n``
    distinct keys ``k`` grows and the step repeats.  The candidates are
    checkpointed, so the final result does not rescan the input.
    """
    order = [F.col(ts).desc_nulls_last(), F.col(key).desc()]
    rows = df.where(F.col(key).isNotNull())
    k = 2 * n
    while True:
        cand = checkpointed(rows.orderBy(*order).limit(k))
        distinct = one_per_key(cand, key)
        if cand.count() < k or distinct.count() >= n:
            return distinct.orderBy(*order).limit(n)
        k *= 4


def count_by_bucket(matches: DataFrame, bucket: str = "hour", ts: str = "ts") -> DataFrame:
    """Matches per UTC hour or day; empty buckets are left out."""
    if bucket not in ("hour", "day"):
        raise ValueError("bucket must be 'hour' or 'day'")
    return (
        matches.groupBy(F.date_trunc(bucket, F.col(ts)).alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def dollar_sign_posts(posts: DataFrame) -> DataFrame:
    """Posts whose text has any '$' (U+0024): id, parsed time and full text."""
    hits = posts.where(F.col("text").contains("$")).select(
        "id", parsed_time("created_at").alias("ts"), full_text().alias("full_text")
    )
    return _distinct_posts(hits)


# Up to so many tracked terms are written into plans as one array; more are joined.
MAX_TRACK_TERMS = 10_000


def collect_terms(terms: DataFrame, col: str = "term") -> list[str] | DataFrame:
    """Tracked terms lower-cased with repeats merged: a list, or a table with column
    ``term`` if there are more than ``MAX_TRACK_TERMS``."""
    rows = terms.select(F.lower(F.col(col)).alias("term")).where(F.col("term").isNotNull()).distinct()
    few = rows.limit(MAX_TRACK_TERMS + 1).collect()
    return rows if len(few) > MAX_TRACK_TERMS else sorted(r[0] for r in few)


def matched_terms(terms: list[str], text="text") -> Column:
    """Distinct tracked terms equal to a token of the text, in code-point order."""
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(tokens(text), F.array()), lambda t: t.isin(terms))))


def _matches(posts: DataFrame, terms: list[str] | DataFrame, text: str) -> tuple[DataFrame, Column]:
    """``posts``, joined with the terms if these are a table, and the terms that each one matched."""
    if isinstance(terms, list):
        return posts, matched_terms(terms, text)
    entries = terms.select(F.col("term").alias("key"), F.col("term").alias("entry"))
    found = with_entries(posts, text, tokens("__text"), entries, "matched")
    return found, F.coalesce(F.array_sort("matched"), F.array().cast("array<string>"))


def with_matched_terms(posts: DataFrame, terms: list[str] | DataFrame, text: str = "text") -> DataFrame:
    """``posts`` with ``matched``: the distinct tracked terms equal to a token of the
    text, in code-point order.  Terms in a table are joined, which needs a batch."""
    rows, matched = _matches(posts, terms, text)
    return rows.withColumn("matched", matched)


def top_terms_daily(posts: DataFrame, terms: list[str] | DataFrame, n: int = 5) -> DataFrame:
    """Per UTC day, the tracked terms matched by the most distinct posts, ties kept.

    Each post's tokens are intersected with the term list first, so only
    matches are exploded; the day/term counts are partial aggregates and the
    rank limit is applied per day before the final shuffle.
    """
    rows, matched = _matches(posts.where(F.col("id").isNotNull()).select("id", "created_at", "text"), terms, "text")
    dated = rows.select("id", F.to_date(parsed_time("created_at")).alias("day"), F.explode(matched).alias("term"))
    hits = dated.where(F.col("day").isNotNull())
    counts = hits.groupBy("day", "term").agg(F.countDistinct("id").alias("posts"))
    w = Window.partitionBy("day").orderBy(F.col("posts").desc())
    return (
        counts.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= n)
        .select("day", "term", "posts", F.col("rank").cast("int").alias("rank"))
    )
