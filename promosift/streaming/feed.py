"""The live feed: decoding, filtering, capture, de-duplication and deal upserts.

Every operator here is a ``DataFrame -> DataFrame`` step that works the same
on a batch table and on a Structured Streaming frame with a ``value`` column
of raw JSON messages (plus ``seq`` and ``received_at`` where noted).  The
runners at the bottom start streaming queries with a checkpoint folder, so a
stopped capture resumes from its saved offsets without loss or repeats.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promosift.functions.records import compact_columns, stream_record_columns
from promosift.functions.timefmt import parsed_time
from promosift.operators.deals import extract_deals
from promosift.operators.search import collect_terms, with_matched_terms
from promosift.schemas import FEED_MESSAGE, RAW_JSON_LINE

def feed_source(spark: SparkSession, folder: str, table: str | None = None, max_files: int | None = None) -> DataFrame:
    """A streaming frame over Parquet files of feed messages landing in ``folder``.

    ``table`` names one table of the folder, which may be a single file or a
    folder of part files.  The schema is fixed, so no inference runs.
    """
    r = spark.readStream.schema(FEED_MESSAGE)
    if table:
        # As a pattern the path may name a file; a plain path must be a folder.
        folder = f"{folder.rstrip('/')}/{table[:-1]}[{table[-1]}]"
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def is_object(value="value") -> Column:
    """True when the text is one complete JSON object and nothing more.

    The JSON functions stop reading after the first value.  Put into an array
    and into an object, anything that follows the value breaks one of them.
    """
    v = F.col(value)
    alone = (F.json_array_length(F.concat(F.lit("["), v, F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"v":'), v, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(v).isNotNull() & alone, F.lit(False))


def has_key(key: str, value="value") -> Column:
    return F.coalesce(F.array_contains(F.json_object_keys(F.col(value)), key), F.lit(False))


def decode(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded post as struct column ``post`` (null when not a JSON object)."""
    post = F.when(is_object(value), F.from_json(F.col(value), RAW_JSON_LINE))
    return messages.withColumn("post", post)


def decoded_fields(messages: DataFrame) -> DataFrame:
    """Typed fields of each message, with undecodable messages kept in ``corrupt``."""
    d = decode(messages)
    return d.select(
        "seq",
        F.col("post.id").alias("id"),
        F.col("post.id_str").alias("id_str"),
        F.col("post.created_at").alias("created_at"),
        F.col("post.text").alias("text"),
        F.col("post.lang").alias("lang"),
        F.col("post.user.screen_name").alias("screen_name"),
        F.col("post.user.followers_count").alias("followers_count"),
        F.col("post.retweet_count").alias("retweet_count"),
        F.when(F.col("post").isNotNull(), has_key("delete")).alias("is_delete"),
        F.when(F.col("post").isNull(), F.col("value")).alias("corrupt"),
    )


def posts(messages: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Decoded posts as raw post columns; notices, blank and cut-off messages drop out."""
    d = decode(messages).where(F.col("post.id_str").isNotNull())
    return d.select(*keep, "post.*")


def records(messages: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Nine-field capture records of the post messages."""
    return posts(messages, keep).select(*keep, *stream_record_columns())


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that are not usable posts, each with its reason."""
    v = F.col("value")
    reason = (
        F.when(v.isNull() | v.rlike(r"^\s*$"), F.lit("blank"))
        .when(~is_object("value"), F.lit("malformed"))
        .when(has_key("delete"), F.lit("delete"))
        .when(has_key("limit"), F.lit("limit"))
        .when(F.get_json_object(v, "$.id_str").isNull(), F.lit("no_id"))
    )
    return messages.select("seq", "received_at", reason.alias("reason"), "value").where(
        F.col("reason").isNotNull()
    )


def track_terms(terms: DataFrame, col: str = "term") -> list[str] | DataFrame:
    """Tracked terms lower-cased with repeats merged: a list, or a table if they are many."""
    return collect_terms(terms, col)


def track_filter(posts_df: DataFrame, terms: list[str] | DataFrame) -> DataFrame:
    """Posts matching at least one tracked term, with the terms they matched.

    A stream takes a list only; a table of terms needs batches."""
    return with_matched_terms(posts_df, terms).where(F.size("matched") > 0)


# ---------------------------------------------------------------------------
# First-arrival de-duplication: each batch's first copies, merged when read.

def arrival_schema(carry: list[T.StructField] | tuple = ()) -> T.StructType:
    """Schema of ``batch_arrivals`` rows; ``carry`` are extra fields of the first copy."""
    first = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("received_at", T.TimestampType()), *carry,
    ])
    return T.StructType([
        T.StructField("id_str", T.StringType()),
        T.StructField("first", first),
        T.StructField("copies", T.LongType()),
    ])


def batch_arrivals(batch: DataFrame, carry: list[str] | tuple = ()) -> DataFrame:
    """Per post id of one micro-batch: its first arrival (smallest seq) and copies.

    Nothing is kept between batches, so a message counts however late it comes;
    ``first_arrivals`` merges the batches' rows.
    """
    return batch.groupBy("id_str").agg(F.min(F.struct("seq", "received_at", *carry)).alias("first"), F.count(F.lit(1)).alias("copies"))


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Merge the batches' rows into one row per id: the first copy's fields, all copies."""
    return arrivals.groupBy("id_str").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies")
    ).select("id_str", "first.*", "copies")


def hourly_term_counts(first_posts: DataFrame, terms: list[str] | DataFrame) -> DataFrame:
    """Distinct posts per UTC hour of posting and tracked term.

    ``first_posts`` holds one row per post id (its first copy) with
    ``created_at`` and ``text``; posts whose date cannot be read are left
    out.  Each post's tokens are intersected with the terms before the
    explode, and the counts are partial aggregates.
    """
    dated = with_matched_terms(first_posts, terms).select(
        F.date_trunc("hour", parsed_time("created_at")).alias("hour_start"), F.explode("matched").alias("term")
    )
    return (
        dated.where(F.col("hour_start").isNotNull())
        .groupBy("hour_start", "term").agg(F.count(F.lit(1)).alias("posts"))
    )


def stream_deal_rows(messages: DataFrame, authors: DataFrame, tagger) -> DataFrame:
    """Deals of the post messages with ``post_id`` = the post id (and ``seq`` kept)."""
    p = posts(messages, keep=["seq"])
    compact = p.select(*compact_columns(), F.col("id").alias("post_id"), "seq")
    return extract_deals(compact, authors, tagger, keep=["post_id", "seq"])


# ---------------------------------------------------------------------------
# Changelog tables: update-mode results materialised append-only.

def write_changelog(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's updates to ``path/batch_id=N``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def latest_by_key(changes: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """The last update of every key in a changelog (largest ``order`` wins).

    ``max_by`` is a partial aggregate, so a key updated many times is reduced
    map-side before the shuffle.  A null ``order`` loses to any value.
    """
    rest = [c for c in changes.columns if c not in keys and c != order]
    rank = F.struct(F.col(order).isNotNull(), F.col(order))
    best = changes.groupBy(*keys).agg(F.max_by(F.struct(*rest), rank).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in rest])


def read_changelog(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)  # no batch has arrived yet


def upsert_view(base: DataFrame, winners: DataFrame, key: str = "post_id") -> DataFrame:
    """The deals table after merging: base rows without a newer feed row, plus winners.

    Base rows with a null key always stay; the anti join shuffles on the key
    (or broadcasts the winners when Spark's size estimate allows).
    """
    keys = winners.select(F.col(key).alias("__k")).distinct()
    kept = base.join(keys, base[key] == keys["__k"], "left_anti")
    return kept.unionByName(winners.select(*base.columns))

