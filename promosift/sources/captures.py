"""Reading feed captures stored as files that each hold one JSON array of records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promosift.schemas import STREAM_RECORD


@dataclass
class CaptureScan:
    """``records`` of all complete files, and ``rejected``: file, bytes and reason of the others."""

    records: DataFrame
    rejected: DataFrame


def read_captures(spark: SparkSession, folder: str, record: T.StructType = STREAM_RECORD) -> CaptureScan:
    """Every element of every file under ``folder`` as one row with the fields of ``record``.

    A file counts as a whole: one that is cut off, empty or anything but one
    JSON array gives no row and is listed in ``rejected``.  Missing and null
    fields give null, as do all fields of an element that is no object.  A file
    is read by one task, so it has to stay small, as captures of a bounded
    number of records do; the number of files may be any.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
    # The JSON functions ignore what follows the first value; inside another array it counts.
    alone = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1
    complete = F.coalesce(F.json_array_length("value").isNotNull() & alone, F.lit(False))
    elements = files.where(complete).select(F.explode(F.from_json("value", T.ArrayType(T.StringType()))).alias("element"))
    reason = F.when(F.trim(F.regexp_replace("value", r"\s+", " ")) == "", "empty").otherwise("not one complete JSON array")
    return CaptureScan(elements.select(F.from_json("element", record).alias("r")).select("r.*"),
                       files.where(~complete).select("file", "bytes", reason.alias("reason")))
