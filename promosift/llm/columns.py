"""Small helpers shared by the text operators: Arrow text columns as numpy
arrays, whole-document chunks of bounded size, and stable folds of documents."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Bytes of text that one vectorised step works on.  A longer document is a
# step of its own, so memory follows the longest document, not the batch.
CHUNK_BYTES = 1 << 18
# Bytes of rows that Spark hands to a Python worker at once.
BATCH_BYTES = 4 << 20


def bounded_batches(spark: SparkSession) -> None:
    """Let Python workers of this session take rows by size, not only by number.

    Ten thousand long documents in one batch would fill buffers of a hundred
    megabytes on both sides, which an executor keeps for its later tasks.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offsets; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges ``(start, stop)`` of whole documents of about ``max_bytes`` together."""
    _, offsets = text_buffer(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


def fold(doc_id: str | Column, folds: int) -> Column:
    """A stable fold number of a document: the CRC-32 of its id as text, modulo
    ``folds``.  A null id falls in the fold of the empty text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    Spark removes them once the driver has collected the tables they belong
    to, which can take long; a job of several large steps would meanwhile keep
    the files of all of them.  Call this after a step's checkpoint.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    release_memory(spark)


def release_memory(spark: SparkSession) -> None:
    """Have the executors collect garbage and return heap that they don't need.

    A JVM keeps the largest heap it ever needed, and Python workers of the next
    step find that much less memory.  A task on each core asks for a collection;
    an executor that none of them reaches only keeps its heap.
    """
    cores = spark.sparkContext.defaultParallelism
    collected = F.java_method(F.lit("java.lang.System"), F.lit("gc"))
    spark.range(0, cores, 1, cores).select(collected.alias("collected")).write.format("noop").mode("overwrite").save()
