"""Benchmark decontamination: documents that hold passages of benchmark items.

Windows as long as a benchmark item get a 64-bit SimHash of their words.
Fingerprints are cut into ``RADIUS + 1`` blocks: two that differ in at most
``RADIUS`` bits agree in a whole block, so equal blocks find every item within
the radius.  The weighted similarity of the five-word shingles then decides.

Only windows that share a shingle with some item, at the place where they
would line up with it, are fingerprinted; no other window can reach the
similarity.  All steps are DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promosift.session import bounded_broadcast, checkpointed, table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Texts that reach the similarity differ in 6 bits on average; 15 leave 3.5 deviations of room.
RADIUS = 15

# Four bits of a hash at a time are spread over four 16-bit counters of a long.
_SPREAD, _LANES = 0x0000200040008001, 0x0001000100010001


def words(text: str | Column) -> Column:
    """Lower-case runs of letters and digits."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(of: str) -> Column:
    """Hash of each ``SHINGLE_WORDS`` consecutive words, in order; none in shorter lists."""
    return F.expr(f"""IF(size({of}) < {SHINGLE_WORDS}, CAST(array() AS array<bigint>),
        transform(sequence(1, size({of}) - {SHINGLE_WORDS - 1}), i -> xxhash64(slice({of}, i, {SHINGLE_WORDS}))))""")


def simhash(of: str) -> Column:
    """64-bit SimHash of a list of words: each bit is the majority of the words' hashes."""
    counts = f"""aggregate(transform({of}, w -> xxhash64(w)), array_repeat(0L, 16), (acc, h) ->
        zip_with(acc, sequence(0, 60, 4), (n, s) -> n + (((shiftrightunsigned(h, s) & 15L) * {_SPREAD}L) & {_LANES}L)))"""
    return F.expr(f"""aggregate(transform(sequence(0, 63), b -> named_struct('b', b)), named_struct('n', {counts}, 'bits', 0L),
        (acc, x) -> named_struct('n', acc.n, 'bits', acc.bits | IF(
            2 * (shiftrightunsigned(element_at(acc.n, CAST(x.b DIV 4 AS int) + 1), 16 * (x.b % 4)) & 65535L) > size({of}),
            shiftleft(1L, x.b), 0L)), acc -> acc.bits)""")


def blocks(fingerprint: str) -> Column:
    """The fingerprint's blocks as (number, value) pairs."""
    width = 64 // (RADIUS + 1)
    return F.expr(f"""transform(sequence(0, {RADIUS}), b -> named_struct('block', b,
        'value', shiftrightunsigned({fingerprint}, b * {width}) & IF(b = {RADIUS}, -1L, {(1 << width) - 1}L)))""")


def weighted_similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two shingle lists; a shingle weighs as often as it occurs."""
    shared = f"""aggregate(array_distinct(array_intersect({a}, {b})), 0, (n, s) ->
        n + least(size(filter({a}, x -> x = s)), size(filter({b}, x -> x = s))))"""
    return F.expr(f"{shared} / (size({a}) + size({b}) - {shared})")


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """doc_id, item_id, similarity and first word of the best match of each pair found.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  Null texts hold nothing, and items of fewer than
    ``SHINGLE_WORDS`` words are too short to be told from chance and never
    match.  Repeated documents or items give one row for each pair of ids.
    """
    items = checkpointed(benchmark.select("item_id", words("text").alias("words")).where(F.size("words") >= SHINGLE_WORDS)
                         .distinct().select("item_id", F.size("words").alias("length"), shingles("words").alias("item_shingles"),
                                            simhash("words").alias("item_print")))
    places = bounded_broadcast(items.select("length", F.posexplode("item_shingles").alias("place", "shingle")).distinct())

    listed = docs.select("doc_id", words("text").alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    hits = listed.select("doc_id", "words", F.posexplode(shingles("words")).alias("at", "shingle")).join(places, "shingle")
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.size("words") - F.col("length")))
    windows = hits.select("doc_id", "length", start.alias("start"), F.slice("words", start + 1, F.col("length")).alias("window")).distinct()
    printed = checkpointed(windows.select("doc_id", "length", "start", shingles("window").alias("shingles"), simhash("window").alias("print")))

    item_blocks = bounded_broadcast(items.select("*", F.inline(blocks("item_print"))))
    near = (printed.select("*", F.inline(blocks("print"))).join(item_blocks, ["length", "block", "value"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS))
    near = near.drop("block", "value").distinct()  # a pair can agree in several blocks
    scored = near.select("doc_id", "item_id", "start", weighted_similarity("shingles", "item_shingles").alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")
    return scored.where(F.col("similarity") >= threshold).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.before")).alias("first_word"))


def documents_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the documents of ``root``."""
    return find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
