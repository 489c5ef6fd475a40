"""Finding the entries of a large vocabulary in texts, by joins.

Small vocabularies are written into the plan and looked up row by row.  A large
one can't be; its entries are joined with the keys of each distinct text
instead, so neither side has to fit anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_entries(rows: DataFrame, text: str, keys: Column, entries: DataFrame, out: str,
                 fits: Column | None = None) -> DataFrame:
    """``rows`` with array column ``out``: the vocabulary entries that share a key with the text.

    ``keys`` lists the keys of the text in column ``text``; ``entries`` has
    columns ``key`` and ``entry``.  ``fits`` is a further condition on ``text``
    and ``entry``, checked before anything is grouped.  Texts without an entry
    get null.  Each distinct text is looked up once, however often it is posted.
    """
    texts = rows.select(F.col(text).alias("__text")).where("__text is not null").distinct()
    keyed = texts.select("__text", F.explode(F.array_distinct(keys)).alias("key"))
    found = keyed.join(entries, "key")
    if fits is not None:
        found = found.where(fits)
    found = found.groupBy("__text").agg(F.collect_set("entry").alias(out))
    return rows.join(found, rows[text] == found["__text"], "left").drop("__text")
