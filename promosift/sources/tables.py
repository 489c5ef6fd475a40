"""Writing whole tables: appends and safe rewrites of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from promosift.session import checkpointed


def _reads_from(df: DataFrame, path: str) -> bool:
    want = os.path.normpath(path.replace("file:", ""))
    for f in df.inputFiles():
        if os.path.normpath(f.replace("file:", "")).startswith(want):
            return True
    return False


def rewrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with the rows of ``df`` and read it back.

    When ``df`` is derived from the table itself (a cleanup or de-duplication
    in place), its rows are first checkpointed to the shared folder so that
    the overwrite never deletes files the job still reads.
    """
    spark: SparkSession = df.sparkSession
    if _reads_from(df, path):
        df = checkpointed(df)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` to the Parquet table at ``path`` (created if missing)."""
    if _reads_from(df, path):
        df = checkpointed(df)
    df.write.mode("append").parquet(path)
