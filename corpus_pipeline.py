"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept, as a table read
back from Parquet, and returns a DataFrame with the same columns; the last one
returns the encoded documents.  All stages run on the same executors, so each
first frees what the one before it left in their memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promosift.llm import benchmark_leaks, byte_pairs, jaccard_join, language_models, repeated_spans
from promosift.llm.columns import release_memory
from promosift.session import checkpointed, table, work_path


def whole_rows(docs: DataFrame) -> F.Column:
    """A row of ``docs`` as one column ``row``, which no column added beside it can replace."""
    return F.struct(*docs.columns).alias("row")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fit none of the languages, or have no letters.

    Languages are learned from the labelled documents; if there are none, every
    document stays.  Each row is judged by itself, repeated rows alike.
    """
    release_memory(spark)
    models = language_models.train(docs)
    if models is None:
        return docs
    return language_models.identify_language(docs.select(whole_rows(docs), "text"), models, keep_text=False).where("not rejected").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Documents are known by their id and text.  Rows that agree in both are
    copies too, of which one stays; a text without words has no copies.
    """
    release_memory(spark)
    found = jaccard_join.similar_documents(docs).where("n_links > 0")
    first = F.min(F.struct("doc_id", "text_hash"))
    firsts = checkpointed(found.groupBy("class_id").agg(first.alias("first"), F.count(F.lit(1)).alias("n")))
    known = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text_hash").alias("known")
    grouped = found.select("class_id", known, F.struct("doc_id", "text_hash").alias("own"))
    # Rows to drop, and rows that stay but occur more than once.
    marked = grouped.join(firsts, "class_id").groupBy("known").agg(
        F.max(F.col("own") == F.col("first")).alias("stays"), F.count(F.lit(1)).alias("rows"))
    marked = checkpointed(marked.where("not stays or rows > 1"))
    own = F.xxhash64(F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")), F.xxhash64("text"))
    rows = docs.select(whole_rows(docs), own.alias("known"))
    left = rows.join(marked.select("known"), "known", "left_anti")
    repeated = rows.join(marked.where("stays").select("known"), "known", "left_semi").dropDuplicates(["known"])
    return left.union(repeated).select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that already occur earlier, and drops documents that end up empty."""
    release_memory(spark)
    cut = repeated_spans.remove_repeated_spans(docs).where("trim(text) != ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    release_memory(spark)
    leaks = benchmark_leaks.find_leaks(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(checkpointed(leaks), docs.doc_id.eqNullSafe(leaks.doc_id), "left_anti")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the decoded bytes."""
    release_memory(spark)
    return byte_pairs.encode_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("benchmark", without_benchmark_items),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the result of the last."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
