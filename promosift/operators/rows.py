"""Choosing one row per key when a table holds several copies of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per non-null ``key``, chosen the same way whatever the partitioning.

    Copies of a post can differ when a field was lost in one of them; the
    most complete copy wins: fewest nulls, compared column by column in
    column order, then the smallest values.  The choice is a ``min`` over a
    struct, a partial aggregate, so a key with many copies is reduced
    map-side before the shuffle.
    """
    cols = [c for c in df.columns if c != key]
    if not cols:
        return df.where(F.col(key).isNotNull()).distinct()
    nulls = [F.col(c).isNull().alias(f"__null{i}") for i, c in enumerate(cols)]
    best = F.min(F.struct(*nulls, *[F.col(c) for c in cols])).alias("__best")
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    return picked.select(key, *[F.col(f"__best.{c}").alias(c) for c in cols])
