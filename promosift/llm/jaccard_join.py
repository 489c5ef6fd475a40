"""Similarity join of documents on word shingles by the chosen-path method.

Sets that are alike share many tokens, so a random choice of tokens that
depends on the tokens alone often picks the same one from both.  Each run
splits the sets on chosen shared tokens, each part again on further tokens,
``DEPTH`` times; a set can go several ways.  Sets that end in the same part
are compared: all pairs in small parts; in large ones every set meets a few
pivots, and those that this leaves outside the part's main group meet all
others of the part.  ``RUNS`` independent runs bring the recall to its target.

Equal sets are joined once as one *text*.  Pairs pass a sketch estimate, the
groups that these form are gathered, and exact similarities of all pairs inside
a group decide.  Groups and parts too large for one task are cut into blocks,
and every two blocks meet; only link counts and a few links that hold the
classes together leave them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promosift.llm.columns import release_shuffles
from promosift.llm.shingles import mix, shingle_sets
from promosift.operators.graphs import components_of_links
from promosift.session import bounded_broadcast, checkpointed, ship_package, table

SIMILARITY = 0.8
RUNS = 8
DEPTH = 3
# Tokens that two sets at the threshold choose in common at each split, on average.
# With these figures such a pair meets in a run with a chance of 0.5 and in one of
# all runs with 0.995; more similar pairs meet more often.
SHARED_CHOICES = 1.2
SMALL_PART = 24  # texts that are all compared with each other
PIVOTS = 3  # texts that all others of a larger part are compared with first
SKETCH = 128
BLOCK_TEXTS = 2_000  # texts that one task compares with each other, or with as many others

_SEEDS = mix(np.arange(1, RUNS + 1, dtype=np.uint64))


def chosen_paths(tokens: np.ndarray, threshold: float) -> np.ndarray:
    """Hashes of the paths on which the set travels through all runs."""
    chance = min(1.0, SHARED_CHOICES / (threshold * len(tokens)))
    limit = np.uint64(min(int(chance * 2.0 ** 64), (1 << 64) - 1))
    paths = _SEEDS
    for _ in range(DEPTH):
        picks = mix(tokens[None, :] ^ paths[:, None])
        at, token = np.nonzero(picks <= limit)
        paths = np.unique(mix(picks[at, token] + paths[at]))
    return paths


def sketch(tokens: np.ndarray) -> np.ndarray:
    """The smallest token in each of ``SKETCH`` ranges as 16 bits; 0 in empty ranges."""
    edges = np.arange(SKETCH, dtype=np.uint64) << np.uint64(64 - SKETCH.bit_length() + 1)
    at = np.searchsorted(tokens, edges)
    filled = np.diff(at, append=len(tokens)) > 0
    return np.where(filled, tokens[np.minimum(at, len(tokens) - 1)].astype(np.uint16) | np.uint16(1), 0).astype(np.uint16)


def _describe(threshold: float):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, paths, sketches = [], [], []
            for tokens in shingle_sets(batch.column("text")):
                if len(tokens):
                    keys.append(int(mix(np.array([np.bitwise_xor.reduce(mix(tokens)) + np.uint64(len(tokens))]))[0].astype(np.int64)))
                    paths.append(chosen_paths(tokens, threshold).astype(np.int64))
                    sketches.append(sketch(tokens).tobytes())
                else:
                    keys.append(None), paths.append(None), sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(keys, pa.int64()),
                 pa.array(paths, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "text_hash", "node", "paths", "sketch"])

    return describe


def _pairs_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs to compare from rows (path, node) sorted by path; holds a small part at most."""
    path, part, size = None, [], 0
    for batch in batches:
        paths, nodes = batch.column("path").to_numpy(), batch.column("node").to_numpy()
        edges = np.flatnonzero(np.diff(paths, prepend=paths[:1] - 1, append=paths[-1:] + 1))
        left, right = [], []

        def close() -> None:
            if 1 < size <= SMALL_PART:
                i, j = np.triu_indices(size, 1)
                left.append(part[i]), right.append(part[j])

        for a, b in zip(edges[:-1], edges[1:]):
            if paths[a] != path:
                if size > 1:
                    close()
                path, part, size = paths[a], nodes[a:b][:0], 0
            new = nodes[a:b]
            if size <= SMALL_PART < size + len(new):  # from here on only the pivots are needed
                new = np.concatenate([part, new])
                part, size = new[:PIVOTS], 0
                i, j = np.triu_indices(PIVOTS, 1)
                left.append(part[i]), right.append(part[j])
                new, size = new[PIVOTS:], SMALL_PART + 1
            if size > SMALL_PART:
                left.append(np.repeat(part, len(new))), right.append(np.tile(new, len(part)))
            else:
                part, size = np.concatenate([part, new]), size + len(new)
        if left:
            yield _pair_batch(np.concatenate(left), np.concatenate(right))
    if 1 < size <= SMALL_PART:
        i, j = np.triu_indices(size, 1)
        yield _pair_batch(part[i], part[j])


def _pair_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _alike(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether sketches don't rule the similarity out (by 3.5 deviations)."""
    ranges = ((a != 0) | (b != 0)).sum(axis=1)
    least = threshold - 3.5 * np.sqrt(threshold * (1 - threshold) / ranges)
    return ((a == b) & (a != 0)).sum(axis=1) >= least * ranges


def _sketches(values) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint16).reshape(-1, SKETCH)


def _likely(threshold: float):
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keep = _alike(*(_sketches(batch.column(c).to_pylist()) for c in ("sa", "sb")), threshold)
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return likely


def _connected(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of ``links`` the first column that links connect it
    to; the number of columns for rows without a link."""
    none = links.shape[1]
    columns = np.arange(none)
    while True:
        rows = np.where(links, columns[None, :], none).min(axis=1)
        new = np.minimum(columns, np.where(links, rows[:, None], none).min(axis=0))
        if (new == columns).all():
            return rows, columns
        columns = new


def _meet_part(threshold: float):
    """Links that connect all likely pairs between two blocks of one part."""

    def meet(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if some.empty or others.empty:
            return pd.DataFrame({"a": [], "b": []})
        left, right = _sketches(some.sketch), _sketches(others.sketch)
        row, column = _connected(np.stack([_alike(x[None, :], right, threshold) for x in left]))
        a, b = some.node.to_numpy(), others.node.to_numpy()
        linked = row < len(b)
        out = pd.DataFrame({"a": np.concatenate([a[linked], b]), "b": np.concatenate([b[row[linked]], b[column]])})
        return out[out.a != out.b]

    return meet


def _links_in_large_parts(parts: DataFrame, groups: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join what likely pairs in large parts connect beyond ``groups``.

    Texts of one group need no further link between them, so only those outside
    the largest group of a part are compared with the whole part.
    """
    sizes = parts.groupBy("path").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > SMALL_PART)
    large = checkpointed(parts.join(sizes, "path").join(groups, "node", "left").select(
        "path", "node", F.coalesce("root", "node").alias("root"), "size"))
    most = large.groupBy("path", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("path").agg(
        F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("size")).where("size > most.n")
    blocks = lambda n: F.ceil(n / BLOCK_TEXTS).cast("int")
    mixed = checkpointed(large.drop("size").join(most, "path").select(
        "path", "node", (F.col("root") != F.col("most.root")).alias("apart"),
        blocks(F.col("size") - F.col("most.n")).alias("m"), blocks(F.col("size")).alias("n")).join(texts.select("node", "sketch"), "node"))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = mixed.where("apart").select("path", own("m").alias("i"), every("n").alias("j"), "node", "sketch")
    right = mixed.select("path", every("m").alias("i"), own("n").alias("j"), "node", "sketch")
    keys = ["path", "i", "j"]
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(_meet_part(threshold), "a long, b long").distinct()


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 32-bit tokens of each text beside its row's other columns."""
    for batch in batches:
        tokens = [t.astype(np.uint32).tobytes() for t in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("grp"), batch.column("copies"), batch.column("blocks"),
                                          pa.array(tokens, pa.binary())], ["node", "grp", "copies", "blocks", "tokens"])


def _similar(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets of ``left`` and ``right`` have a similarity of ``threshold`` or more."""
    sets = left + right
    sizes = np.array([len(s) for s in sets], np.float32)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    common = count > 1  # a token of one set is shared by none
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    step = max(1, (16 << 20) // (4 * len(sets)))
    for a in range(0, int(common.sum()), step):  # a slice of the tokens at a time keeps memory small
        i, j = np.searchsorted(column, [a, a + step])
        has = np.zeros((len(sets), min(step, int(common.sum()) - a)), np.float32)
        has[row[i:j], column[i:j] - a] = 1
        shared += has[:len(left)] @ has[len(left):].T
    return shared >= np.float32(threshold - 1e-6) * (sizes[:len(left), None] + sizes[len(left):] - shared)


def _compare_blocks(threshold: float):
    """Exact link counts between two blocks of a group, or inside one, and for each
    text another (``mate``) such that mates connect what links connect."""

    def compare(texts: pd.DataFrame) -> pd.DataFrame:
        inside = texts.i.iloc[0] == texts.j.iloc[0]
        left = texts[texts.block == texts.i]
        right = texts[texts.block == texts.j]
        if left.empty or right.empty:
            return pd.DataFrame({"node": [], "mate": [], "links": []})
        sets = lambda side: [np.unique(np.frombuffer(t, np.uint32)) for t in side.tokens]
        links = _similar(sets(left), sets(right), threshold)
        row, column = _connected(links)
        a, b = left.node.to_numpy(), right.node.to_numpy()
        found = pd.DataFrame({"node": a, "mate": np.where(row < len(b), b[np.minimum(row, len(b) - 1)], a), "links": links @ right.copies.to_numpy()})
        if inside:
            return found
        return pd.concat([found, pd.DataFrame({"node": b, "mate": b[column], "links": left.copies.to_numpy() @ links})])

    return compare


def similar_documents(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, text_hash, class_id and n_links.

    ``class_id`` is the smallest doc_id of the documents that links connect;
    ``n_links`` counts the other documents with a similarity of ``threshold``
    or more, equal texts included.  Null texts and texts without words are like
    nothing, not even each other.  Rows with a null id take part; repeated
    rows are documents of their own.  Columns besides doc_id and text are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    described = checkpointed(rows.mapInArrow(
        _describe(threshold), "doc_id long, text_hash long, node long, paths array<long>, sketch binary"))
    texts = checkpointed(described.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash", "paths", "sketch")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("node", "first.*", "copies"))

    parts = texts.select("node", F.explode("paths").alias("path"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = parts.repartition(n, "path").sortWithinPartitions("path", "node").mapInArrow(_pairs_of_parts, "a long, b long").distinct()
    side = lambda x: texts.select(F.col("node").alias(x), F.col("sketch").alias("s" + x))
    links = checkpointed(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_likely(threshold), "a long, b long"))

    release_shuffles(spark)
    groups = checkpointed(components_of_links(links))
    further = checkpointed(_links_in_large_parts(parts, groups, texts, threshold))
    if not further.isEmpty():
        groups = checkpointed(components_of_links(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(further)))
    sizes = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).cast("int").alias("blocks"))
    grouped = groups.join(sizes, "root").select("node", F.col("root").alias("grp"), "blocks")
    wanted = checkpointed(grouped.join(texts.select("node", "doc_id", "text_hash", "copies"), "node"))
    # The texts again, now only those that have a partner, one document for each.
    once = rows.join(bounded_broadcast(wanted), on=[
        rows.doc_id.eqNullSafe(wanted.doc_id), rows.text_hash == wanted.text_hash]).select("node", "grp", "copies", "blocks", "text")
    tokens = once.mapInArrow(_tokens, "node long, grp long, copies long, blocks int, tokens binary").dropDuplicates(["grp", "node"])
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = tokens.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "grp", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "copies", "tokens")
    compared = checkpointed(met.groupBy("grp", "i", "j").applyInPandas(_compare_blocks(threshold), "node long, mate long, links long"))
    degree = compared.groupBy("node").agg((F.sum("links") - 1).alias("links"))
    found = checkpointed(components_of_links(compared.select("node", "mate")).join(degree, "node"))
    classes = texts.select("node", "doc_id", "copies").join(found, "node", "left").select(
        "node", "doc_id", F.coalesce("root", "node").alias("root"), F.coalesce("links", F.col("copies") - 1).alias("n_links"))
    first = classes.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    named = classes.join(first, "root").select("node", "class_id", "n_links")
    return described.select("doc_id", "text_hash", "node").join(named, "node", "left").select(
        "doc_id", "text_hash", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def documents_similarity_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class and link count of every document of ``root``."""
    return similar_documents(table(spark, root, "documents")).drop("text_hash")
