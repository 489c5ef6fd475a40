"""Record shapes built from raw post columns: compact post, feed record, texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_columns() -> list[Column]:
    """The eleven compact post columns, copied unchanged from a raw post.

    ``username`` is the display name (not the handle), ``location`` the
    post's place (not the user's location) and ``retweeted`` the quoted
    post's flag.  A missing parent struct gives null.
    """
    return [
        F.col("created_at"),
        F.col("user.followers_count").alias("follower_count"),
        F.col("user.description").alias("description"),
        F.col("user.name").alias("username"),
        F.col("text"),
        F.col("timestamp_ms"),
        F.col("quote_count"),
        F.col("place.name").alias("location"),
        F.col("retweet_count"),
        F.col("quoted_status.retweeted").alias("retweeted"),
        F.col("favorite_count"),
    ]


def stream_record_columns() -> list[Column]:
    """The nine-field capture record: handle, user location and the post's own flag."""
    return [
        F.col("id_str").alias("id"),
        F.col("user.screen_name").alias("user_name"),
        F.col("user.location").alias("user_location"),
        F.col("user.description").alias("user_description"),
        F.col("user.followers_count").alias("followers_count"),
        F.col("text"),
        F.col("created_at").alias("creation_time"),
        F.col("retweet_count").alias("retweets"),
        F.col("retweeted").alias("is_retweet"),
    ]


def _body(prefix: str) -> Column:
    p = f"{prefix}." if prefix else ""
    return F.coalesce(F.col(f"{p}extended_tweet.full_text"), F.col(f"{p}text"))


def full_text() -> Column:
    """All text of a post: the reposted or own untruncated text, then the quoted text.

    Null parts are skipped; the parts are joined by one line break, and a post
    with neither gives ''.
    """
    first = F.coalesce(_body("retweeted_status"), _body(""))
    return F.concat_ws("\n", first, _body("quoted_status"))


def author_line(name="user.name", text="text") -> Column:
    """'display name:text', null when either part is null."""
    return F.concat(F.col(name), F.lit(":"), F.col(text))
