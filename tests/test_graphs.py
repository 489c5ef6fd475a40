"""Connected components and PageRank on small graphs the tests build."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from promosift.operators import graphs as G
from promosift.schemas import STORED_DEAL


def _deals(spark, rows):
    full = []
    for pid, url, text in rows:
        r = {f.name: None for f in STORED_DEAL.fields}
        r.update(post_id=pid, url=url, text=text)
        full.append(tuple(r[f.name] for f in STORED_DEAL.fields))
    return spark.createDataFrame(full, STORED_DEAL)


def test_deal_clusters_are_transitive(spark):
    # Made-up deals: 1-2 share a link, 2-3 share wording once links and case are removed,
    # 4 has only an empty link and its own text, 5 repeats 4's post id, null ids are ignored.
    deals = _deals(spark, [
        (1, "https://a.example/x", "Blender $20"),
        (2, "https://a.example/x", "Kettle  for $9 https://b.example"),
        (3, "", "kettle for $9   http://c.example/zz"),
        (4, "", "Only mine"),
        (4, "", "Only mine"),
        (5, "", "https://only.link"),
        (None, "https://a.example/x", "Blender $20"),
    ])
    got = sorted(tuple(r) for r in G.deal_clusters(deals).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_components_run_until_labels_settle(spark):
    # A made-up chain 0-1-...-11 (node i and i+1 share key i): the smallest
    # label needs one step per link, so a three-step cap cannot finish it.
    n = 12
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node long")
    edges = spark.createDataFrame(
        [(i, f"k{i}") for i in range(n - 1)] + [(i + 1, f"k{i}") for i in range(n - 1)], "node long, key string"
    )
    got = {(r.node, r.label) for r in G.connected_components(nodes, edges).collect()}
    assert got == {(i, 0) for i in range(n)}
    with pytest.raises(RuntimeError):
        G.connected_components(nodes, edges, max_iter=3)


def test_a_long_chain_settles_in_few_steps(spark):
    # A made-up chain of 1,000 links: labels may not travel one link per step.
    links = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    assert G.components_of_links(links, max_iter=15).where("root = 0").count() == 1001


def _numpy_pagerank(edges, nodes, d=0.85):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    out = collections.Counter()
    for (s, t), w in edges.items():
        out[s] += w
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        c = np.zeros(n)
        for (s, t), w in edges.items():
            c[idx[t]] += r[idx[s]] * w / out[s]
        dm = sum(r[idx[v]] for v in nodes if out[v] == 0)
        r = (1 - d) / n + d * (c + dm / n)
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_power_iteration(spark):
    edges = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("c", "a"): 3, ("d", "c"): 1, ("e", "b"): 1}
    nodes = {"a", "b", "c", "d", "e", "f"}  # f has no edges at all, b's only target is c
    e = spark.createDataFrame([(s, t, w) for (s, t), w in edges.items()], "src string, dst string, w long")
    n = spark.createDataFrame([(v,) for v in nodes], "node string")
    got = {r.handle: r.rank for r in G.pagerank(e, n).collect()}
    want = _numpy_pagerank(edges, nodes)
    assert set(got) == nodes
    assert max(abs(got[v] - want[v]) for v in nodes) < 1e-10
    assert abs(sum(got.values()) - 1.0) < 1e-12


def test_mention_edges(spark):
    # Made-up posts: repeated post ids count once, self mentions and '@dealx' vs '@deal' differ.
    raw = spark.createDataFrame(
        [(1, "A", "hi @B and @b @deal"), (1, "A", "hi @B and @b @deal"), (2, "a", "@a @dealx"),
         (3, None, "@b"), (None, "c", "@b"), (4, "C", None)],
        "id long, screen_name string, text string",
    ).select("id", F.struct(F.col("screen_name").alias("screen_name")).alias("user"), "text")
    edges, nodes = G.mention_edges(raw)
    assert sorted(tuple(r) for r in edges.collect()) == [("a", "b", 1), ("a", "deal", 1), ("a", "dealx", 1)]
    assert sorted(r.node for r in nodes.collect()) == ["a", "b", "c", "deal", "dealx"]
