"""Feed jobs: the live message table consumed as a stream, results read back.

Each job treats ``stream_messages.parquet`` under ``root`` as the landing
folder of a feed, runs a Structured Streaming query over everything that has
arrived (``availableNow``), with its checkpoint and output under the shared
work folder, and returns the output read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promosift.functions.records import stream_record_columns
from promosift.operators.entities import lexicon_tagger
from promosift.operators.pricing import below_stored, priced_deals, record_lows
from promosift.schemas import STORED_DEAL, STORED_DEAL_COLUMNS, STREAM_RECORD
from promosift.session import checkpointed, ensure_utc, table, work_path
from promosift.streaming import feed as FD
from promosift.streaming import sinks as SK

FEED_TABLE = "stream_messages.parquet"
# Default capture quota: 5 files of 1,001 records.
DEFAULT_QUOTA = 5005


def _feed(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return FD.feed_source(spark, root, FEED_TABLE)


def _terms(spark: SparkSession, root: str) -> list[str] | DataFrame:
    return FD.track_terms(table(spark, root, "track_terms"))


def _tracked(spark: SparkSession, root: str) -> DataFrame:
    """The stream of posts that match a tracked term, with ``seq`` and ``matched``."""
    posts, terms = FD.posts(_feed(spark, root), keep=["seq"]), _terms(spark, root)
    if isinstance(terms, list):
        return FD.track_filter(posts, terms)
    return SK.batchwise(posts, lambda batch: FD.track_filter(batch, terms), "tracked-posts")


def decoded_messages(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every feed message, undecodable ones kept in ``corrupt``."""
    ensure_utc(spark)
    return FD.decoded_fields(table(spark, root, "stream_messages"))


def _run_parquet(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    out, ckpt = work_path(spark, name), work_path(spark, name + "-checkpoint")
    SK.run_available(SK.parquet_writer(rows, out, ckpt))
    return spark.read.schema(rows.schema).parquet(out)


def quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that are not usable posts, written to their own table with a reason."""
    return _run_parquet(spark, FD.quarantine(_feed(spark, root)), "quarantine")


def ingested_records(spark: SparkSession, root: str) -> DataFrame:
    """Nine-field records of every post message; undecodable messages are skipped."""
    return _run_parquet(spark, FD.records(_feed(spark, root)), "ingest")


def tracked_posts(spark: SparkSession, root: str) -> DataFrame:
    """Post messages matching a tracked term: seq, id and the terms matched."""
    hits = _tracked(spark, root).select("seq", F.col("id_str").alias("id"), "matched")
    return _run_parquet(spark, hits, "tracked")


def capture_to_json(spark: SparkSession, records: DataFrame, cap: int = SK.CAPTURE_FILE_RECORDS,
                    out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Write capture records as JSON Lines files of at most ``cap`` records; read back."""
    out = out or work_path(spark, "capture")
    checkpoint = checkpoint or work_path(spark, "capture-checkpoint")
    SK.run_available(SK.json_lines_writer(records, out, checkpoint, cap))
    return spark.read.schema(STREAM_RECORD).json(out)


def captured_records(spark: SparkSession, root: str, quota: int | None = None) -> DataFrame:
    """The capture: tracked posts as nine-field records in JSON files of at most 1,001.

    With a ``quota`` the stream carries a streaming limit, so no more than
    ``quota`` records are ever written.
    """
    hits = _tracked(spark, root).select(*stream_record_columns())
    return capture_to_json(spark, hits.limit(quota) if quota else hits)


def rolling_json_records(spark: SparkSession, root: str, cap: int = SK.CAPTURE_FILE_RECORDS) -> DataFrame:
    """Every post record in JSON Lines files of at most ``cap`` records; nothing lost."""
    return capture_to_json(spark, FD.records(_feed(spark, root)), cap)


def bounded_capture(spark: SparkSession, root: str, quota: int = DEFAULT_QUOTA, continuous: bool = False,
                    out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Records until the quota is written, then the capture stops.

    By default everything that has arrived is processed (``availableNow``);
    with ``continuous`` the capture keeps polling the feed and is stopped as
    soon as the quota has been written.  A capture that goes on from ``out`` and
    ``checkpoint`` of an earlier run counts what that run wrote, and doesn't
    start at all if the quota is reached.
    """
    out, checkpoint = out or work_path(spark, "capture"), checkpoint or work_path(spark, "capture-checkpoint")
    left = quota - SK.written_records(spark, out)
    if left > 0:
        query = SK.json_lines_writer(SK.counted(FD.records(_feed(spark, root)).limit(quota)), out, checkpoint)
        if continuous:
            SK.stop_at_quota(query.trigger(processingTime="1 second").start(), left)
        else:
            SK.run_available(query)
    return spark.read.schema(STREAM_RECORD).json(out)


def _first_copies(spark: SparkSession, root: str, name: str, carry: list[T.StructField] | tuple = ()) -> DataFrame:
    """The first copy of every post id, from per-batch rows in a changelog."""
    changes, kept = work_path(spark, name), [f.name for f in carry]
    posts = FD.posts(_feed(spark, root), keep=["seq", "received_at"])
    SK.run_available(
        posts.writeStream.option("checkpointLocation", work_path(spark, f"{name}-checkpoint"))
        .foreachBatch(lambda df, bid: FD.write_changelog(FD.batch_arrivals(df, kept), bid, changes))
    )
    return FD.first_arrivals(FD.read_changelog(spark, changes, FD.arrival_schema(carry)))


def first_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """One row per post id: first arrival's seq and time, and the copies delivered."""
    return _first_copies(spark, root, "first-arrivals")


def hourly_track_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts per UTC hour of posting and tracked term, late posts included.

    The counts are taken over the first copy of every post, so redelivered or
    altered copies never count twice and late posts land in their own hour.
    """
    carry = [T.StructField("created_at", T.StringType()), T.StructField("text", T.StringType())]
    return FD.hourly_term_counts(_first_copies(spark, root, "hourly-terms", carry), _terms(spark, root))


def _stream_deals(spark: SparkSession, root: str) -> DataFrame:
    tagger = lexicon_tagger(table(spark, root, "entity_lexicon"))
    authors = table(spark, root, "known_authors")
    if tagger.per_row:
        return FD.stream_deal_rows(_feed(spark, root), authors, tagger)
    return SK.batchwise(_feed(spark, root), lambda batch: FD.stream_deal_rows(batch, authors, tagger), "tagged-deals")


def streamed_deals(spark: SparkSession, root: str) -> DataFrame:
    """Deals of the feed appended batch by batch, with the post id."""
    rows = _stream_deals(spark, root).select(*STORED_DEAL_COLUMNS)
    return _run_parquet(spark, rows, "stream-deals")


def upserted_deals(spark: SparkSession, root: str) -> DataFrame:
    """The deals table merged with the feed: newer feed copies replace stored deals.

    Each micro-batch appends its winning row per post id (largest seq) to a
    changelog under ``batch_id=N``; a replayed batch rewrites only its own
    folder, so merging is idempotent.  The current table is the stored rows
    whose post id has no feed deal, plus the latest feed row of every post id.
    """
    deals = _stream_deals(spark, root)
    changes = work_path(spark, "deal-changes")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        FD.write_changelog(_winners(batch), batch_id, changes)

    SK.run_available(
        deals.writeStream.option("checkpointLocation", work_path(spark, "deal-changes-checkpoint"))
        .foreachBatch(merge_batch)
    )
    schema = T.StructType(list(STORED_DEAL.fields) + [T.StructField("seq", T.LongType())])
    log = FD.read_changelog(spark, changes, schema).drop("batch_id")
    latest = FD.latest_by_key(log, ["post_id"], order="seq")
    return FD.upsert_view(table(spark, root, "deal_store").select(*STORED_DEAL_COLUMNS), latest)


def _winners(batch: DataFrame) -> DataFrame:
    """The row with the largest seq of every post id in one batch."""
    ordered = batch.withColumn("__order", F.col("seq"))
    return FD.latest_by_key(ordered, ["post_id"], order="__order")


def price_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Feed deals below every earlier stored amount of their product, each once.

    Every batch writes its alerts as it completes and nothing is kept between
    batches, so late posts alert too; repeats are merged when read.
    """
    lows = checkpointed(record_lows(table(spark, root, "deal_store")))
    changes = work_path(spark, "price-alerts")
    schema = "post_id long, product string, ts timestamp, username string, amount decimal(12,2), previous_min decimal(12,2)"
    columns = T.StructType.fromDDL(schema)

    def alerts(batch: DataFrame, batch_id: int) -> None:
        found = below_stored(priced_deals(batch, ["post_id"]), lows).select(columns.names).distinct()
        FD.write_changelog(found, batch_id, changes)

    SK.run_available(
        _stream_deals(spark, root).writeStream.option("checkpointLocation", work_path(spark, "price-alerts-checkpoint"))
        .foreachBatch(alerts)
    )
    return FD.read_changelog(spark, changes, columns).drop("batch_id").distinct()
