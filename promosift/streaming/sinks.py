"""Running streaming queries to completion and reading their results back."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from promosift.schemas import STREAM_RECORD
from promosift.session import work_path

# Records per output file of a capture, as the capture tool has always used.
CAPTURE_FILE_RECORDS = 1001


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, then stop; progress stays in the checkpoint."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def batchwise(stream: DataFrame, step: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """The stream of what ``step`` makes of each batch of ``stream``.

    For steps that a streaming plan can't hold, such as grouping the rows of one
    batch.  Everything available is processed first and lands in a folder of its
    own, batch by batch; a batch that is run again replaces its files.
    """
    spark = stream.sparkSession
    landing = work_path(spark, name)
    step(spark.createDataFrame([], stream.schema)).write.parquet(f"{landing}/batch-none")  # a feed may be empty
    schema = spark.read.parquet(f"{landing}/batch-none").schema
    run_available(
        stream.writeStream.option("checkpointLocation", work_path(spark, f"{name}-checkpoint"))
        .foreachBatch(lambda batch, i: step(batch).write.mode("overwrite").parquet(f"{landing}/batch-{i}"))
    )
    return spark.readStream.schema(schema).parquet(f"{landing}/batch-*")


QUOTA_METRIC = "capture"


def counted(records: DataFrame, name: str = QUOTA_METRIC) -> DataFrame:
    """Attach a per-batch row count to a stream; it shows up in query progress."""
    return records.observe(name, F.count(F.lit(1)).alias("rows"))


def stop_at_quota(query: StreamingQuery, quota: int, name: str = QUOTA_METRIC,
                  poll_seconds: float = 1.0, timeout_seconds: float | None = None) -> int:
    """Stop ``query`` once ``quota`` rows have passed its ``counted`` metric.

    The plan itself carries a streaming ``limit(quota)``, so no more than
    ``quota`` rows are ever written; this only ends a continuously running
    capture once nothing more can be written.  Returns the rows counted.
    """
    started = time.monotonic()
    counted_rows = 0
    seen = set()
    while query.isActive:
        for p in query.recentProgress:
            if p.get("batchId") in seen:
                continue
            seen.add(p.get("batchId"))
            metric = (p.get("observedMetrics") or {}).get(name)
            if metric is not None:
                counted_rows += int(metric["rows"])
        if counted_rows >= quota or (
            timeout_seconds is not None and time.monotonic() - started > timeout_seconds
        ):
            query.stop()
            break
        query.awaitTermination(poll_seconds)
    return counted_rows


def json_lines_writer(records: DataFrame, out: str, checkpoint: str,
                      cap: int = CAPTURE_FILE_RECORDS) -> DataStreamWriter:
    """JSON Lines files of at most ``cap`` records each, null fields written as null.

    The file sink commits each micro-batch's files atomically through its
    metadata log, so a restart from ``checkpoint`` neither loses nor repeats
    records, and file names carry a unique id so they never collide.
    """
    return (
        records.writeStream.format("json")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", cap)
        .option("ignoreNullFields", "false")
        .outputMode("append")
    )


def written_records(spark: SparkSession, out: str) -> int:
    """Records that the capture in ``out`` has committed; 0 if it never ran."""
    try:
        return spark.read.schema(STREAM_RECORD).json(out).count()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def parquet_writer(rows: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    return (
        rows.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
