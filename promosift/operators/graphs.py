"""Graph jobs: deal clusters (connected components) and mention influence (PageRank).

Both are iterative joins and aggregations over edge tables; neither emits
pairs of rows within a group.  Lineage is cut with reliable checkpoints in
the shared folder every few iterations, so a lost executor recomputes at
most a few steps and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promosift.functions.patterns import tokens
from promosift.operators.rows import one_per_key
from promosift.session import checkpointed

# Iterations between checkpoints of an iterative job.
CHECKPOINT_EVERY = 10


def normalized_text(text="text") -> Column:
    """Lower-cased text without link runs ('http' up to white space), white
    space collapsed to one space and trimmed."""
    t = F.lower(F.col(text) if isinstance(text, str) else text)
    t = F.regexp_replace(t, r"http\S*", "")
    t = F.regexp_replace(t, r"\s+", " ")
    return F.trim(t)


def deal_link_keys(deals: DataFrame) -> DataFrame:
    """Distinct (node, key) pairs: a post id and each link or wording it carries."""
    url_key = F.when(F.col("url").isNotNull() & (F.col("url") != ""), F.concat(F.lit("u:"), "url"))
    norm = normalized_text("text")
    text_key = F.when(norm != "", F.concat(F.lit("t:"), norm))
    keyed = deals.where(F.col("post_id").isNotNull()).select(
        F.col("post_id").alias("node"), F.explode(F.array(url_key, text_key)).alias("key")
    )
    return keyed.where(F.col("key").isNotNull()).distinct()


def components_of_links(links: DataFrame, max_iter: int | None = None) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node it is connected to) of every
    node that occurs in ``links``, whose two columns are the ends of each link.

    Alternates the large-star and small-star steps: every node points its
    larger neighbours, then its smaller ones, at the smallest node it knows.
    A chain of n links settles in about log n rounds.  Each step is a partial
    aggregation and an equi-join that adaptive execution splits when skewed.
    A given ``max_iter`` that is reached before the components settle raises.
    """
    a, b = links.columns
    down = lambda df: df.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()
    state = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    nodes = links.select(F.explode(F.array(a, b)).alias("node"))
    stars = checkpointed(down(links.select(F.col(a).alias("u"), F.col(b).alias("v"))))
    last = state(stars)
    steps = 0
    while last[0]:
        if max_iter is not None and steps >= max_iter:
            raise RuntimeError(f"components did not settle within {max_iter} steps")
        steps += 1
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = down(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        stars = checkpointed(down(large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)))
        now = state(stars)
        if now == last:
            break
        last = now
    return nodes.distinct().join(stars.select(F.col("u").alias("node"), F.col("v").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_iter: int | None = None) -> DataFrame:
    """Smallest node id of each node's component in a node-key bipartite graph.

    ``nodes`` has column ``node``; ``edges`` has ``node`` and ``key``.  Nodes
    that share a key are linked through the key's smallest node, so a key of
    n nodes gives n links, and keys are read and shuffled once.
    """
    key_min = edges.groupBy("key").agg(F.min("node").alias("first"))
    links = edges.join(key_min, "key").where("node != first").select("node", "first").distinct()
    roots = components_of_links(checkpointed(links), max_iter)
    return nodes.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("label"))


def deal_clusters(deals: DataFrame) -> DataFrame:
    """Per stored post id: the smallest post id of its cluster and the cluster size."""
    nodes = deals.where(F.col("post_id").isNotNull()).select(F.col("post_id").alias("node")).distinct()
    labels = connected_components(nodes, deal_link_keys(deals))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("post_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def mention_edges(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges, nodes) of the mention graph of distinct posts with an author handle.

    Edge weight = number of posts of ``src`` mentioning ``dst``; self
    mentions are dropped.  Nodes are every author and mentioned handle.
    The mentioned handles are extracted before posts are de-duplicated by
    id, so only ids, authors and short handle lists are shuffled, never the
    texts.
    """
    handles = F.array_distinct(F.filter(tokens("text"), lambda t: t.startswith("@")))
    posts = (
        raw.where(F.col("user.screen_name").isNotNull() & F.col("id").isNotNull())
        .select("id", F.lower(F.col("user.screen_name")).alias("src"),
                F.coalesce(handles, F.array()).alias("handles"))
    )
    posts = one_per_key(posts, "id")
    mentions = posts.select("src", F.explode("handles").alias("tok")).select(
        "src", F.substr("tok", F.lit(2)).alias("dst")
    ).where(F.col("src") != F.col("dst"))
    edges = mentions.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    nodes = posts.select(F.col("src").alias("node")).union(mentions.select(F.col("dst").alias("node"))).distinct()
    return edges, nodes


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
             tol: float = 1e-10, max_iter: int = 400) -> DataFrame:
    """Stationary weighted PageRank with uniform teleport; ranks sum to one.

    Nodes without out-edges spread their rank evenly over all nodes.  Both
    the teleport and that dangling mass are uniform, so the stationary
    vector is ``r = x / sum(x)`` where ``x = 1 + d * P^T x`` with the rows of
    dangling nodes left at zero.  Iterating ``x`` needs no global sum per
    step: each step is one join of ``x`` with the transition table and one
    aggregation by target node.  The transition table is hash-partitioned by
    source like ``x`` is by node, so the join itself shuffles nothing.
    Convergence is checked once per checkpoint block.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = checkpointed(nodes.select("node").distinct())
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    trans = checkpointed(
        edges.join(out_w, "src")
        .select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out_weight")).alias("p"))
        .repartition(parts, "src")
    )
    ones = nodes.select("node", F.lit(1.0).alias("x"))
    x = checkpointed(ones.repartition(parts, "node"))
    last = x
    for i in range(1, max_iter + 1):
        contrib = trans.join(x.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), (F.col("p") * F.col("x")).alias("x")
        )
        x = contrib.unionByName(ones).groupBy("node").agg(F.sum("x").alias("x"))
        if i % CHECKPOINT_EVERY == 0 or i == max_iter:
            x = checkpointed(x)
            change, total = x.join(last.withColumnRenamed("x", "old"), "node").agg(
                F.sum(F.abs(F.col("x") - F.col("old"))), F.sum("x")
            ).collect()[0]
            last = x
            if total and change / total < tol:
                break
    else:
        raise RuntimeError(f"ranks did not settle within {max_iter} steps")
    total = x.agg(F.sum("x")).collect()[0][0]
    return x.select(F.col("node").alias("handle"), (F.col("x") / F.lit(total)).alias("rank"))


def mention_rank(raw: DataFrame, damping: float = 0.85) -> DataFrame:
    edges, nodes = mention_edges(raw)
    return pagerank(checkpointed(edges), nodes, damping)
