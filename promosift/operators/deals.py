"""Deal selection and enrichment over compact posts.

A deal is a compact post whose lower-cased display name is on the allow-list
of deal accounts and whose text mentions a dollar price or the word 'free'.
The allow-list is compared as given: it is not trimmed or lower-cased, so
list entries with capitals never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promosift.functions.patterns import mentions_free, mentions_price, price_text, url_text
from promosift.functions.records import compact_columns
from promosift.functions.timefmt import folder_month, folder_year
from promosift.operators.entities import add_brand_product
from promosift.schemas import DEAL_COLUMNS
from promosift.session import bounded_broadcast

_KEY = "__author_key"


def filter_known_authors(
    posts: DataFrame, authors: DataFrame, name_col: str = "username", list_col: str = "name"
) -> DataFrame:
    """Keep posts whose lower-cased ``name_col`` equals an allow-list entry.

    A left-semi join: repeated list names never repeat posts, and null names
    never match.  The list is broadcast when its size is proven small;
    otherwise the join shuffles both sides on the name.
    """
    names = authors.select(F.col(list_col).alias(_KEY)).where(F.col(_KEY).isNotNull()).distinct()
    names = bounded_broadcast(names)
    return posts.join(names, F.lower(posts[name_col]) == names[_KEY], "left_semi")


def filter_price_mention(posts: DataFrame, text: str = "text") -> DataFrame:
    return posts.where(mentions_price(text))


def filter_free_mention(posts: DataFrame, text: str = "text") -> DataFrame:
    return posts.where(mentions_free(text))


def filter_deals(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Known authors AND (a price mention OR 'free'); cheap text tests run first."""
    by_text = posts.where(mentions_price("text") | mentions_free("text"))
    return filter_known_authors(by_text, authors)


def add_price(df: DataFrame, text: str = "text") -> DataFrame:
    return df.withColumn("Price", price_text(text))


def add_url(df: DataFrame, text: str = "text") -> DataFrame:
    return df.withColumn("url", url_text(text))


def extract_deals(compact: DataFrame, authors: DataFrame, tagger, keep: list[str] | None = None) -> DataFrame:
    """Deals with brand, product, price text and link: the 15-column deal row.

    ``keep`` names extra input columns to carry after the 15 (for example a
    post id or the folder month).  No shuffle is needed: the author list is
    broadcast and everything else is a per-row expression.
    """
    deals = filter_deals(compact, authors)
    deals = add_brand_product(deals, tagger)
    deals = add_url(add_price(deals))
    return deals.select(*DEAL_COLUMNS, *(keep or []))


def count_by_folder_month(rows: DataFrame) -> DataFrame:
    """Rows per archive folder year and month (months with no rows are absent)."""
    return (
        rows.groupBy(folder_year("member").alias("year"), folder_month("member").alias("month"))
        .agg(F.count(F.lit(1)).alias("deals"))
    )


def compact_with_member(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Compact columns plus ``member`` (and ``extra``) so folder months stay available."""
    return raw.select(*compact_columns(), "member", *(extra or []))

