"""Deal jobs over the post archive: selection, tagging, enrichment and counts.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promosift.operators import deals as D
from promosift.operators import entities as E
from promosift.operators import entity_model as M
from promosift.operators.posts import project_posts
from promosift.session import ensure_utc, table, work_path


def _raw(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return table(spark, root, "raw_posts")


def _tagger(spark: SparkSession, root: str) -> E.DictionaryTagger | E.JoinedTagger:
    return E.lexicon_tagger(table(spark, root, "entity_lexicon"))


def known_author_posts(spark: SparkSession, root: str) -> DataFrame:
    """Compact posts whose lower-cased display name is on the allow-list."""
    return D.filter_known_authors(project_posts(_raw(spark, root)), table(spark, root, "known_authors"))


def price_mention_posts(spark: SparkSession, root: str) -> DataFrame:
    """Compact posts whose text has '$', at most one space, then a digit."""
    return D.filter_price_mention(project_posts(_raw(spark, root)))


def free_mention_posts(spark: SparkSession, root: str) -> DataFrame:
    """Compact posts whose lower-cased text contains 'free' anywhere."""
    return D.filter_free_mention(project_posts(_raw(spark, root)))


def deal_posts(spark: SparkSession, root: str) -> DataFrame:
    """Compact posts by known authors that mention a price or 'free'."""
    return D.filter_deals(project_posts(_raw(spark, root)), table(spark, root, "known_authors"))


def archive_deals(spark: SparkSession, root: str) -> DataFrame:
    """The 15-column deals of the whole archive: the flagship job."""
    return D.extract_deals(
        project_posts(_raw(spark, root)), table(spark, root, "known_authors"), _tagger(spark, root)
    )


def deals_per_folder_month(spark: SparkSession, root: str) -> DataFrame:
    """Number of deals stored in each archive folder month."""
    raw = _raw(spark, root)
    posts = D.compact_with_member(raw)
    deals = D.filter_deals(posts, table(spark, root, "known_authors"))
    return D.count_by_folder_month(deals)


def post_prices(spark: SparkSession, root: str) -> DataFrame:
    """id, text and the first dollar amount as written, for every archived line."""
    return D.add_price(_raw(spark, root).select("id", "text"))


def post_links(spark: SparkSession, root: str) -> DataFrame:
    """id, text and the first link-like run, for every archived line."""
    return D.add_url(_raw(spark, root).select("id", "text"))


def post_entities(spark: SparkSession, root: str) -> DataFrame:
    """id and the tagged entities of every archived line."""
    return _tagger(spark, root).tag(_raw(spark, root).select("id", "text")).select("id", "entities")


def post_entity_buckets(spark: SparkSession, root: str) -> DataFrame:
    """id and the ORG, PRODUCT, WORK_OF_ART and PERSON entity lists of every line."""
    tagged = _tagger(spark, root).tag(_raw(spark, root).select("id", "text"))
    return tagged.select("id", *E.bucket_columns("entities"))


def post_brands(spark: SparkSession, root: str) -> DataFrame:
    return _tagger(spark, root).tag(_raw(spark, root).select("id", "text")).select("id", "text", E.brand().alias("brand"))


def post_products(spark: SparkSession, root: str) -> DataFrame:
    return _tagger(spark, root).tag(_raw(spark, root).select("id", "text")).select("id", "text", E.product().alias("product"))


def post_brands_products(spark: SparkSession, root: str) -> DataFrame:
    """Brand and product of every line from a single tagging of its text."""
    return E.add_brand_product(_raw(spark, root).select("id", "text"), _tagger(spark, root))


def post_entities_by_model(spark: SparkSession, root: str) -> DataFrame:
    """id and the entities a statistical span model finds in every line.

    The model is trained first: the dictionary tagger labels the archive,
    per-word label counts are aggregated and stored under the shared work
    folder, and the model backend loads that table once per Python worker.
    """
    raw = _raw(spark, root)
    tagged = _tagger(spark, root).tag(raw.select("text"))
    model_path = work_path(spark, "entity-model")
    M.train_counts(tagged).write.parquet(model_path)
    model = E.ModelTagger(M.span_model_loader(model_path), spark)
    return raw.select("id", model.entities("text").alias("entities"))



def post_entities_by_pretrained_model(spark: SparkSession, root: str) -> DataFrame:
    """id and the entities that the pretrained model of ``root`` finds in every line."""
    tagger = E.ModelTagger(M.feature_model_loader(table(spark, root, "entity_model")), spark)
    return _raw(spark, root).select("id", tagger.entities("text").alias("entities"))


# Reference SQL (DuckDB dialect) stating what the jobs above return; the
# tables are views named after their files.  Tagging has no SQL form here:
# RE2 has no look-around, so the entity jobs are checked against a
# plain-Python statement of the rules instead.

COMPACT_SELECT_SQL = """
created_at,
struct_extract("user", 'followers_count') AS follower_count,
struct_extract("user", 'description') AS description,
struct_extract("user", 'name') AS username,
text, timestamp_ms, quote_count,
struct_extract(place, 'name') AS location,
retweet_count,
struct_extract(quoted_status, 'retweeted') AS retweeted,
favorite_count"""

KNOWN_AUTHOR_POSTS_SQL = f"""
SELECT {COMPACT_SELECT_SQL}
FROM raw_posts
WHERE lower(struct_extract("user", 'name')) IN (SELECT name FROM known_authors)
"""

PRICE_MENTION_POSTS_SQL = rf"""
SELECT {COMPACT_SELECT_SQL}
FROM raw_posts
WHERE regexp_matches(text, '\$ ?[0-9]')
"""

FREE_MENTION_POSTS_SQL = f"""
SELECT {COMPACT_SELECT_SQL}
FROM raw_posts
WHERE contains(lower(text), 'free')
"""

DEAL_POSTS_SQL = rf"""
SELECT {COMPACT_SELECT_SQL}
FROM raw_posts
WHERE lower(struct_extract("user", 'name')) IN (SELECT name FROM known_authors)
  AND (regexp_matches(text, '\$ ?[0-9]') OR contains(lower(text), 'free'))
"""

DEALS_PER_FOLDER_MONTH_SQL = r"""
SELECT CAST(substr(member, 1, 4) AS INTEGER) AS year,
       CAST(substr(member, 6, 2) AS INTEGER) AS month,
       count(*) AS deals
FROM raw_posts
WHERE lower(struct_extract("user", 'name')) IN (SELECT name FROM known_authors)
  AND (regexp_matches(text, '\$ ?[0-9]') OR contains(lower(text), 'free'))
GROUP BY 1, 2
"""

POST_PRICES_SQL = r"""
SELECT id, text, regexp_extract(text, '\$ ?[0-9]+([^\n][0-9]+)?', 0) AS Price
FROM raw_posts
"""

POST_LINKS_SQL = r"""
SELECT id, text, regexp_extract(text, 'http[A-Za-z0-9_./:]*', 0) AS url
FROM raw_posts
"""
