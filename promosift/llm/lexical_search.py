"""Exact ranked search of many items in all documents, by a dual-tree search.

Documents and items are vectors over the items' terms: how much an occurrence
count is worth in a document of its length, and how rare the item's term is.  A
score is their product.  Documents form a hierarchy, and so do items; each node
holds the largest value of every coordinate below it, so the product of two
nodes bounds the score of every pair below them.  A pair of nodes whose bound
stays under the weakest ``k``-th best score of the node's items is dropped whole.

Spark spreads the documents.  A first pass scores the most promising leaf for
each group of items everywhere; the best scores found over all tasks are the
floor from which the second, complete pass starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promosift.llm.columns import row_slices, text_buffer
from promosift.llm.shingles import word_hashes
from promosift.session import checkpointed, ship_package, table

BEST = 10
LENGTH_PERCENT = 75  # how much of a document's worth follows its length
# Words of items searched for at once; more items take several rounds.
ROUND_WORDS = 100_000
LEAF_ITEMS = 8
LEAF_DOCS = 32
FAN_OUT = 8
BLOCK_DOCS = 4_096  # documents under one root
BLOCK_CELLS = 1 << 24  # values that the leaves of a hierarchy may hold
NO_DOC = np.iinfo(np.int64).max  # stands for a null id, and ranks behind all others


@dataclass
class ItemNode:
    """Items that are searched together, and the largest weight of each of their terms."""

    items: np.ndarray
    terms: np.ndarray
    largest: np.ndarray
    weights: np.ndarray | None = None  # terms x items, in leaves
    below: list[ItemNode] = field(default_factory=list)


def item_tree(vectors: list[tuple[np.ndarray, np.ndarray]], items: np.ndarray) -> ItemNode:
    """Halves the items by the term that tells most of their weight apart, until few are left.

    ``vectors`` has the terms of each item and their weights.
    """
    terms, of = np.unique(np.concatenate([vectors[i][0] for i in items]), return_inverse=True)
    weights = np.concatenate([vectors[i][1] for i in items])
    largest = np.zeros(len(terms), np.int64)
    np.maximum.at(largest, of, weights)
    node = ItemNode(items, terms, largest)
    if len(items) <= LEAF_ITEMS:
        node.weights = np.zeros((len(terms), len(items)), np.int64)
        node.weights[of, np.repeat(np.arange(len(items)), [len(vectors[i][0]) for i in items])] = weights
        return node
    holders = np.bincount(of)
    split = terms[np.argmax(np.bincount(of, weights) * (len(items) - holders))]
    has = np.array([split in vectors[i][0] for i in items])
    if not 1 / 8 <= has.mean() <= 7 / 8:  # no term tells enough of them apart
        has = np.arange(len(items)) < len(items) // 2
    node.below = [item_tree(vectors, items[has]), item_tree(vectors, items[~has])]
    return node


class DocumentTree:
    """A block of documents whose nodes know the largest value of every term below them."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, value: np.ndarray, n_docs: int, rarity: np.ndarray):
        # Documents that owe most to the same term lie side by side.
        worth = value * rarity[term]
        order = np.lexsort((worth, doc))
        main = np.full(n_docs, -1, np.int64)
        main[doc[order]] = term[order]  # the last one written is the largest
        self.docs = np.argsort(main, kind="stable")
        place = np.empty(n_docs, np.int64)
        place[self.docs] = np.arange(n_docs)
        order = np.argsort(place[doc], kind="stable")
        self.term, self.value = term[order], value[order]
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(place[doc], minlength=n_docs))])
        leaves = np.zeros((-(-n_docs // LEAF_DOCS), len(rarity)), np.float32)  # exact: values are a million at most
        np.maximum.at(leaves, (place[doc] // LEAF_DOCS, term), value.astype(np.float32))
        self.levels = [leaves]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FAN_OUT), axis=0))

    def bounds(self, item: ItemNode, level: int, nodes: np.ndarray) -> np.ndarray:
        """At least the score of any item of ``item`` in any document below each node."""
        product = self.levels[level][np.ix_(nodes, item.terms)].astype(float) @ item.largest.astype(float)
        return product * (1 + 1e-9)  # for rounding in sums beyond 2**53

    def scores(self, item: ItemNode, leaf: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a leaf, and their scores for each item of a leaf of items."""
        first, last = leaf * LEAF_DOCS, min((leaf + 1) * LEAF_DOCS, len(self.docs))
        part = slice(self.ends[first], self.ends[last])
        at = np.minimum(np.searchsorted(item.terms, self.term[part]), len(item.terms) - 1)
        known = item.terms[at] == self.term[part]
        doc = np.repeat(np.arange(last - first), np.diff(self.ends[first:last + 1]))
        values = np.zeros((last - first, len(item.terms)), np.int64)
        values[doc[known], at[known]] = self.value[part][known]
        return self.docs[first:last], values @ item.weights


class Ranking:
    """The ``k`` best documents of each item so far, and the score to reach."""

    def __init__(self, floor: np.ndarray, k: int):
        self.k, self.floor = k, floor.copy()
        none = np.zeros(0, np.int64)
        self.best = [(none, none)] * len(floor)

    def add(self, item: ItemNode, ids: np.ndarray, scores: np.ndarray) -> None:
        reached = scores >= np.maximum(self.floor[item.items], 1)
        for column in np.flatnonzero(reached.any(axis=0)):
            i, new = item.items[column], reached[:, column]
            score = np.concatenate([self.best[i][0], scores[new, column]])
            doc = np.concatenate([self.best[i][1], ids[new]])
            order = np.lexsort((doc, -score))[:self.k]
            self.best[i] = score[order], doc[order]
            if len(order) == self.k:
                self.floor[i] = max(self.floor[i], score[order[-1]])


def search(item: ItemNode, docs: DocumentTree, level: int, nodes: np.ndarray, ids: np.ndarray, found: Ranking) -> None:
    """Adds to ``found`` every document below ``nodes`` that may rank for an item of ``item``."""
    bounds = docs.bounds(item, level, nodes)
    for part in np.split(np.argsort(-bounds, kind="stable"), [1]):  # the best first: it may rule out the rest
        part = part[bounds[part] >= max(found.floor[item.items].min(), 1)]
        if not len(part):
            return
        if level == 0 and not item.below:
            for leaf in nodes[part]:
                rows, scores = docs.scores(item, leaf)
                found.add(item, ids[rows], scores)
            continue
        under = nodes[part]
        if level:
            under = (under[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            under = under[under < len(docs.levels[level - 1])]
        for child in item.below or [item]:
            search(child, docs, max(level - 1, 0), under, ids, found)


def probe(item: ItemNode, docs: DocumentTree, ids: np.ndarray, found: Ranking) -> None:
    """Adds the documents of the most promising leaf for each leaf of items."""
    for child in item.below:
        probe(child, docs, ids, found)
    if not item.below:
        bounds = docs.bounds(item, 0, np.arange(len(docs.levels[0])))
        rows, scores = docs.scores(item, int(np.argmax(bounds)))
        found.add(item, ids[rows], scores)


def _term_counts(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Number of terms of each text, and which ones of the vocabulary it holds how often."""
    sizes, ends, terms, counts = [], [np.zeros(1, np.int64)], [], []
    for a, b in row_slices(column):
        words, at = word_hashes(*text_buffer(column[a:b]))
        place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        known = vocabulary[place] == words
        text = np.repeat(np.arange(b - a), np.diff(at))
        pairs, times = np.unique(text[known] * len(vocabulary) + place[known], return_counts=True)
        sizes.append(np.diff(at))
        terms.append(pairs % len(vocabulary))
        counts.append(times)
        ends.append(ends[-1][-1] + np.cumsum(np.bincount(pairs // len(vocabulary), minlength=b - a)))
    ends = pa.array(np.concatenate(ends), pa.int32())
    flat = [np.concatenate([np.zeros(0, np.int64), *x]) for x in (terms, counts)]
    return (np.concatenate([np.zeros(0, np.int64), *sizes]), pa.ListArray.from_arrays(ends, pa.array(flat[0], pa.int32())),
            pa.ListArray.from_arrays(ends, pa.array(flat[1], pa.int64())))


def _count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, terms, counts = _term_counts(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), terms, counts], ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


@dataclass
class Query:
    """What every task needs to search for one round of items."""

    root: ItemNode
    rarity: np.ndarray
    documents: int  # that hold a term
    words: int  # of all documents

    def trees(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, DocumentTree]]:
        """The ids and the hierarchy of each block of documents."""
        size = min(BLOCK_DOCS, max(1, BLOCK_CELLS // len(self.rarity)) * LEAF_DOCS)
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                rows = batch.slice(start, size)
                held = np.diff(rows.column("terms").offsets.to_numpy())
                doc = np.repeat(np.arange(rows.num_rows), held)
                term = rows.column("terms").flatten().to_numpy().astype(np.int64)
                times = rows.column("counts").flatten().to_numpy()
                n = rows.column("n").to_numpy()
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * self.documents // self.words
                value = 1_000_000_000 * times // (1_000 * times + 8 * length[doc])
                yield rows.column("doc_id").fill_null(NO_DOC).to_numpy(), DocumentTree(doc, term, value, rows.num_rows, self.rarity)


def _best_documents(vectors: DataFrame, query: Query, floor: np.ndarray, k: int, complete: bool) -> DataFrame:
    """Up to ``k`` documents of each task for each item: (item, doc_id, score)."""
    shared = vectors.sparkSession.sparkContext.broadcast((query, floor))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, floor = shared.value
        found = Ranking(floor, k)
        for ids, docs in query.trees(batches):
            if complete:
                search(query.root, docs, len(docs.levels) - 1, np.zeros(1, np.int64), ids, found)
            else:
                probe(query.root, docs, ids, found)
        items = np.repeat(np.arange(len(found.best)), [len(s) for s, _ in found.best])
        score, doc = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found.best))
        yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(doc, mask=doc == NO_DOC), pa.array(score)], ["item", "doc_id", "score"])

    return vectors.select("doc_id", "n", "terms", "counts").mapInArrow(rank, "item long, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_round(docs: DataFrame, items: list, k: int) -> DataFrame | None:
    """The ranked documents of a bounded number of ``items``, rows of item_id and text."""
    spark = docs.sparkSession
    hashes, at = word_hashes(*text_buffer(pa.array([r.text for r in items], pa.string())))
    if not len(hashes):
        return None
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    vectors = checkpointed(_count_terms(docs, vocabulary))
    n_docs, words = vectors.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    if not n_docs:
        return None
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a term of the items
        holders[term] = n
    rarity = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
    weights = []
    for a, b in zip(at[:-1], at[1:]):
        own, times = np.unique(terms[a:b], return_counts=True)
        weights.append((own, times * rarity[own]))
    query = Query(item_tree(weights, np.flatnonzero(np.diff(at))), rarity, n_docs, words)
    floor = np.zeros(len(items), np.int64)
    first = _ranked(_best_documents(vectors, query, floor, k, complete=False), k).where(F.col("rank") == k)
    for row in first.collect():  # one row an item
        floor[row["item"]] = row["score"]
    found = _ranked(_best_documents(vectors, query, floor, k, complete=True), k)
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(items)], "item long, item_id long")
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_items(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents of ``docs`` with the highest scores above 0 for each item:
    item_id, rank (from 1), doc_id and score; equal scores go by ascending doc_id.

    Terms are runs of ASCII letters and digits and of other non-ASCII
    characters; only A to Z count in lower case.  They are told apart by 64-bit
    hashes.  Every row of ``docs`` counts as a document, repeated ones too; null
    ids rank last among equal scores.  Null and empty texts hold no term and are
    never found.  Repeated rows of ``items`` count once; rows that share an id
    but not the text are ranked apart.  An empty table on either side gives an
    empty result.  Other columns of both tables are ignored.

    Items are searched for in rounds of about ``ROUND_WORDS`` words, each over
    all documents, so a task's memory does not grow with the number of items.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    rounds = -(-words // (5 * ROUND_WORDS))  # a word and the space behind it take about five characters
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for i in range(rounds):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == i).orderBy("item_id", "text").collect()
        found = _search_round(docs, some, k)
        if found is not None:
            out = out.unionByName(found)
    return out


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents of ``root`` for each benchmark item."""
    return search_items(table(spark, root, "documents"), table(spark, root, "benchmark"))
