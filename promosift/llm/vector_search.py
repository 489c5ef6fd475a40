"""Approximate nearest neighbours with balanced posting lists.

A bounded sample of the vectors is clustered so that clusters hold about
equally many vectors.  Every vector goes to the posting list of its nearest
centroid and, near a boundary, to further lists too; these are found by walking
an in-memory neighbour graph.  A query reads all lists whose centroid is at most
a fixed ratio farther than the nearest ones, and distances inside the lists are
exact, so only the choice of lists is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from promosift.session import checkpointed, ship_package, table

SAMPLE_ROWS = 20_000  # vectors that the clustering learns from
LIST_ROWS = 400  # vectors a posting list should hold
MOST_LISTS = 2_000
BOUNDARY_RATIO = 1.1  # a vector joins lists whose centroid is at most this much farther
MOST_COPIES = 3
SEARCH_RATIO = 1.35  # a query reads lists whose centroid is at most this much farther than its ...
NEAR_LISTS = 4  # ... fourth nearest: a query inside a tight cluster has its own centroid at hand
READ_FACTOR = 30  # and goes on until the lists hold this many vectors for each neighbour wanted
BLOCK_ROWS = 2_000  # vectors, or queries, of one list that meet in one group


@dataclass
class CentroidGraph:
    """Centroids with links to their nearest neighbours, for beam search."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, sample: np.ndarray, lists: int, rounds: int = 12, degree: int = 16) -> CentroidGraph:
        """Cluster ``sample`` into ``lists`` of about equal size."""
        rng = np.random.default_rng(7)
        centroids = sample[rng.choice(len(sample), lists, replace=False)].copy()
        load = np.zeros(lists)
        for _ in range(rounds):
            near = np.empty(len(sample), np.int64)
            for a in range(0, len(sample), 2_000):
                d = _squared(sample[a:a + 2_000], centroids)
                # Full clusters look farther away, which evens out their sizes.
                near[a:a + 2_000] = (d * (1 + 0.2 * np.clip(load - 1, 0, 4))).argmin(axis=1)
            size = np.bincount(near, minlength=lists)
            load = size / (len(sample) / lists)
            sums = np.zeros_like(centroids)
            np.add.at(sums, near, sample)
            centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], sample[rng.integers(0, len(sample), lists)])
        links = np.empty((lists, min(degree, lists)), np.int64)
        for a in range(0, lists, 1_000):
            links[a:a + 1_000] = np.argsort(_squared(centroids[a:a + 1_000], centroids), axis=1)[:, :links.shape[1]]
        # The last link is a long one, so that the walk reaches every region.
        if lists > degree:
            links[:, -1] = rng.permutation(lists)
        return cls(centroids, links)

    def nearest(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Centroids near each vector, nearest first, and their distances."""
        lists = len(self.centroids)
        beam = min(beam, lists)
        rows = np.arange(len(vectors))[:, None]
        entry = np.linspace(0, lists - 1, beam).astype(np.int64)
        seen = np.full((len(vectors), lists), np.inf, np.float32)
        seen[:, entry] = _squared(vectors, self.centroids[entry])
        top = np.broadcast_to(entry, (len(vectors), beam))
        while True:
            new = self.links[top].reshape(len(vectors), -1)
            unseen = np.isinf(seen[rows, new])
            if not unseen.any():
                break
            r, k = np.nonzero(unseen)
            c = new[r, k]
            seen[r, c] = np.square(vectors[r] - self.centroids[c]).sum(axis=1)
            best = np.argpartition(seen, beam - 1, axis=1)[:, :beam]
            if (np.sort(best, axis=1) == np.sort(top, axis=1)).all():
                break
            top = best
        order = np.argsort(seen[rows, top], axis=1, kind="stable")
        top = np.take_along_axis(top, order, axis=1)
        return top, np.sqrt(seen[rows, top])

    def lists_to_join(self, vectors: np.ndarray) -> np.ndarray:
        """Mask over ``nearest``: the nearest list and those just across a boundary,
        save lists on the side of one already joined."""
        top, d = self.nearest(vectors, 8)
        take = np.zeros(top.shape, bool)
        take[:, 0] = True
        for k in range(1, top.shape[1]):
            apart = np.sqrt(np.square(self.centroids[top[:, k]][:, None] - self.centroids[top[:, :k]]).sum(axis=2))
            hidden = (take[:, :k] & (apart < d[:, k:k + 1])).any(axis=1)
            take[:, k] = (d[:, k] <= BOUNDARY_RATIO * d[:, 0]) & ~hidden & (take.sum(axis=1) < MOST_COPIES)
        return top, take

    def lists_to_read(self, vectors: np.ndarray, sizes: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """All lists, nearest first, and a mask of those that a query reads.  Every
        centroid is measured, since any number of lists can lie within the ratio."""
        d = np.sqrt(_squared(vectors, self.centroids))
        top = np.argsort(d, axis=1, kind="stable")
        d = np.take_along_axis(d, top, axis=1)
        nearer = np.cumsum(sizes[top], axis=1) - sizes[top]
        return top, (d <= SEARCH_RATIO * d[:, min(NEAR_LISTS, d.shape[1]) - 1][:, None]) | (nearer < wanted)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _matrix(column) -> np.ndarray:
    return np.array(column.to_pylist() if hasattr(column, "to_pylist") else column.tolist(), np.float64)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """One finite, non-zero vector per ``vec_id``, as doubles; the smallest if an id has several."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def _assign(graph, sizes: np.ndarray | None = None, wanted: int = 0):
    """Adds each vector's posting lists: those to join, or, given the lists' sizes,
    those that a query reads to see ``wanted`` vectors at least."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, whole.num_rows, 1_000):
                batch = whole[a:a + 1_000]
                vectors = _matrix(batch.column("embedding"))
                if sizes is not None:
                    top, take = graph.value.lists_to_read(vectors, sizes, wanted)
                else:
                    top, take = graph.value.lists_to_join(vectors)
                row, k = np.nonzero(take)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(top[row, k], pa.int64()), batch.column("vec_id").take(pa.array(row)),
                     batch.column("embedding").take(pa.array(row))], ["list", "vec_id", "embedding"])

    return assign


def _meet(k: int):
    def meet(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors = vectors.sort_values("vec_id")
        ids, own, q, v = vectors.vec_id.to_numpy(), queries.vec_id.to_numpy(), _matrix(queries.embedding), _matrix(vectors.embedding)
        out = []
        for i in range(len(q)):
            d = np.sqrt(np.square(v - q[i]).sum(axis=1))
            d[ids == own[i]] = np.inf
            best = np.argsort(d, kind="stable")[:k]
            best = best[np.isfinite(d[best])]
            out.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[best], "score": d[best]}))
        return pd.concat(out)

    return meet


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and Euclidean distance (``score``) of the ``k`` nearest
    vectors found for each query, nearest first, ties to the smaller vec_id.

    Both tables have vec_id and embedding.  A query's own id is no candidate.
    Vectors that are null, zero or hold null or non-finite parts take no part,
    nor do those whose length is not the most common one.  With fewer than
    ``k`` candidates all that were found are returned; empty tables give none.
    """
    spark = rows.sparkSession
    ship_package(spark)
    schema = "query_id long, vec_id long, score double"
    vectors = checkpointed(usable_vectors(rows))
    common = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors, queries = vectors.where(F.size("embedding") == common.n), usable_vectors(queries).where(F.size("embedding") == common.n)
    # Of equal vectors only the smallest ids can be among the nearest (one may be the query itself).
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")

    near = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / float(1 << 30) <= SAMPLE_ROWS / common["count"]
    sample = _matrix(vectors.where(near).select("embedding").limit(2 * SAMPLE_ROWS).toPandas().embedding)
    if not len(sample):
        sample = _matrix(vectors.select("embedding").limit(1).toPandas().embedding)
    lists = int(np.clip(common["count"] // LIST_ROWS, 1, min(MOST_LISTS, max(1, len(sample) // 8))))
    graph = spark.sparkContext.broadcast(CentroidGraph.build(sample, lists))

    placed = "list long, vec_id long, embedding array<double>"
    postings = checkpointed(vectors.mapInArrow(_assign(graph), placed))
    sizes = np.zeros(lists, np.int64)
    for r in postings.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    probes = checkpointed(queries.mapInArrow(_assign(graph, sizes, READ_FACTOR * k), placed))
    # Long lists, and lists that many queries read, are cut into blocks that meet pairwise.
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))
    cut = F.broadcast(blocks(postings, "v").join(blocks(probes, "q"), "list"))  # a row per list at most
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = probes.join(cut, "list").select("list", own("q").alias("qb"), every("v").alias("vb"), "vec_id", "embedding")
    right = postings.join(cut, "list").select("list", every("q").alias("qb"), own("v").alias("vb"), "vec_id", "embedding")
    keys = ["list", "qb", "vb"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(_meet(k), schema)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embeddings_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding of ``root``."""
    rows = table(spark, root, "embeddings")
    return nearest_neighbours(rows, rows.where("vec_id % 100 = 0"))
