"""URL filter: written rules first, then trust spread over the link graph of hosts.

Rules name a host and the start of a path, and say ``allow`` or ``block``.
Urls without a rule are judged by their host: personalised PageRank carries
*trust* from hosts with allowed pages along links, and *distrust* from hosts
with blocked pages against the links, to those who link to them.  A host
whose distrust clearly outweighs its trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promosift.session import checkpointed, table

# (verdict, host, start of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
DAMPING = 0.85
# Scores are finished when the steps between two checkpoints add less than this share to every
# host's score.  A host that is reached for the first time gains all of it, so none is left out.
TOLERANCE = 1e-4
STEPS_PER_CHECKPOINT = 6
# A host without a rule is blocked when its distrust is this many times its trust.
BLOCK_RATIO = 2.0
_HREF = r"""(?i)<a\b[^>]*?\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def _lower(c: Column) -> Column:
    """A to Z in lower case; other letters stay as they are."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (after the first ``://``) and path of a url; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return _lower(F.regexp_extract(url, rest, 1)), F.regexp_extract(url, rest, 2)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null.  A rule fits
    its host and all subdomains when the path starts with the rule's path."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, weighted by the number of pages that hold them.

    ``pages`` has ``host`` and ``html``.  Besides the links written in pages,
    a host and its parent domain are linked both ways once, since they share
    an owner; top-level names are nobody's parent.
    """
    written = pages.where("host != ''").select(
        F.col("host").alias("src"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_HREF), F.lit(1)))).alias("dst")
    ).select("src", _lower(F.col("dst")).alias("dst"))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    owned = pages.select("host", parent.alias("parent")).where("parent != ''").distinct()
    both = owned.select(F.explode(F.array(
        F.struct(F.col("host").alias("src"), F.col("parent").alias("dst")),
        F.struct(F.col("parent").alias("src"), F.col("host").alias("dst")))).alias("e")).select("e.*").distinct()
    return written.where("src != dst and dst != ''").unionByName(both).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of two kinds at once: columns host, trust, distrust.

    ``seeds`` has one row per host with the ``trust`` and ``distrust`` it gives
    out.  Trust follows links from ``src`` to ``dst``, distrust goes back from
    ``dst`` to ``src``; each host passes on its score in proportion to the
    link weights.  Steps go on until every score is finished, along the longest
    chain of links too.  Hosts that nothing reaches are absent.
    """
    directed = links.select(F.lit("trust").alias("kind"), "src", "dst", "w").union(
        links.select(F.lit("distrust"), "dst", "src", "w"))
    out = directed.groupBy("kind", "src").agg(F.sum("w").alias("total"))
    moves = checkpointed(directed.join(out, ["kind", "src"]).select(
        "kind", "src", "dst", (F.lit(damping) * F.col("w") / F.col("total")).alias("share")))
    start = checkpointed(seeds.select("host", F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("trust").alias("given")),
        F.struct(F.lit("distrust").alias("kind"), F.col("distrust").alias("given")))).alias("s"))
        .select("s.kind", "host", (F.lit(1 - damping) * F.col("s.given")).alias("score")).where("score > 0"))
    score, finished = start, False
    while not finished:
        last = score.withColumnRenamed("score", "last")
        for _ in range(STEPS_PER_CHECKPOINT):
            passed = moves.join(score.withColumnRenamed("host", "src"), ["kind", "src"]).select(
                "kind", F.col("dst").alias("host"), (F.col("share") * F.col("score")).alias("score"))
            score = passed.unionByName(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        score = checkpointed(score)
        grown = F.col("score") - F.coalesce("last", F.lit(0.0)) > tolerance * F.col("score")
        finished = score.join(last, ["kind", "host"], "left").where(grown).isEmpty()
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return score.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules=RULES, block_ratio: float = BLOCK_RATIO) -> DataFrame:
    """page_id, host, path, rule and verdict of every page, with its host's scores.

    ``pages`` needs page_id, url and html; other columns are ignored.  Null
    urls and urls without ``://`` have an empty host, fit no rule and are
    allowed, as is every host that no seed reaches.  Repeated rows give
    repeated results, and count as pages of their own in the seeds.
    """
    host, path = host_and_path("url")
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), F.col("html"))
    ruled = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).drop("html")
    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.where("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    scores = spread(checkpointed(host_links(rows)), seeds)
    judged = ruled.join(scores, "host", "left")
    by_graph = F.when(F.col("distrust") > block_ratio * F.col("trust"), "block").otherwise("allow")
    return judged.select(
        F.col("page_id").cast("long").alias("page_id"), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), by_graph).alias("verdict"), "trust", "distrust")


def pages_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the url of every page of ``root``."""
    return judge_urls(table(spark, root, "pages"))
