"""The lasting deals table, and the jobs that keep it current.

``refresh`` does everything in one scheduled run; ``append_new``, ``remove_stale``,
``remove_repeats`` and ``merge_feed`` are its parts as jobs of their own.  Each
of them changes the table in one step, and changes nothing when run again on
the same input.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promosift.functions.records import compact_columns
from promosift.operators.deals import extract_deals
from promosift.operators.entities import lexicon_tagger
from promosift.operators.store import distinct_rows, fresh_rows
from promosift.plans.loading import new_deals
from promosift.schemas import STORED_DEAL, STORED_DEAL_COLUMNS
from promosift.session import checkpointed, ensure_utc, lasting_dir, table
from promosift.sources.versioned import VersionedTable
from promosift.streaming import feed as FD

DEFAULT_AS_OF = dt.datetime(2025, 11, 1)
DEFAULT_DAYS = 30


def open_deals_table(spark: SparkSession, path: str, first_rows: DataFrame) -> VersionedTable:
    """The deals table at ``path``; ``first_rows`` fill it when it is new."""
    deals = VersionedTable(spark, path, STORED_DEAL)
    if not deals.version():
        deals.replace(first_rows)
    return deals


def feed_deals(messages: DataFrame, authors: DataFrame, tagger) -> DataFrame:
    """Deals among feed messages, with ``post_id`` and ``seq``."""
    return FD.stream_deal_rows(messages, authors, tagger).where(F.col("post_id").isNotNull())


def archive_deals(raw: DataFrame, authors: DataFrame, tagger) -> DataFrame:
    """Deals among archived posts, with ``post_id``."""
    posts = raw.where(F.col("id").isNotNull()).select(*compact_columns(), F.col("id").alias("post_id"))
    return extract_deals(posts, authors, tagger, keep=["post_id"])


def deleted_posts(raw: DataFrame, messages: DataFrame) -> DataFrame:
    """``post_id`` of every post that a delete notice names, in the archive or the feed."""
    noticed = FD.decode(messages).select(F.col("post.delete.status.id").alias("post_id"))
    return raw.select(F.col("deleted_status_id").alias("post_id")).union(noticed).where(F.col("post_id").isNotNull()).distinct()


def merged_deals(stored: DataFrame, feed: DataFrame, archive: DataFrame, deleted: DataFrame,
                 as_of: dt.datetime, days: int) -> DataFrame:
    """The stored deals brought up to date: each row once, without deleted posts and stale deals.

    A post takes the newest of its ``feed`` rows, else its stored rows, else its
    ``archive`` rows.  Stored rows without ``post_id`` stay; they are kept out of
    the joins, where they would all meet in one task.
    """
    def standing(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        return fresh_rows(rows, as_of, days, keep).join(deleted, "post_id", "left_anti")

    newest = checkpointed(FD.latest_by_key(standing(feed, ("seq",)), ["post_id"], order="seq"))
    known = standing(stored.where(F.col("post_id").isNotNull()))
    without_id = fresh_rows(stored.where(F.col("post_id").isNull()), as_of, days)
    in_feed = newest.select("post_id")
    taken = in_feed.union(known.select("post_id")).distinct()
    parts = [newest, known.join(in_feed, "post_id", "left_anti"), standing(archive).join(taken, "post_id", "left_anti"), without_id]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part.select(*STORED_DEAL_COLUMNS))
    return distinct_rows(out)


def refresh(deals: VersionedTable, raw: DataFrame, messages: DataFrame, authors: DataFrame, tagger,
            as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> bool:
    """Bring ``deals`` up to date from the archive and the feed; False if nothing changed."""
    deleted = checkpointed(deleted_posts(raw, messages))
    archive = checkpointed(archive_deals(raw, authors, tagger))
    feed = feed_deals(messages, authors, tagger)
    return deals.update(lambda stored: merged_deals(stored, feed, archive, deleted, as_of, days))


def append_new(deals: VersionedTable, raw: DataFrame, authors: DataFrame, tagger) -> bool:
    """Add the archive deals whose post is not in the table yet."""
    return deals.append(new_deals(raw, authors, tagger, deals.read()))


def remove_stale(deals: VersionedTable, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> bool:
    """Drop deals posted more than ``days`` before ``as_of``."""
    return deals.update(lambda rows: fresh_rows(rows, as_of, days))


def remove_repeats(deals: VersionedTable) -> bool:
    """Keep one of each set of equal rows."""
    return deals.update(distinct_rows)


def merge_feed(deals: VersionedTable, messages: DataFrame, authors: DataFrame, tagger) -> bool:
    """Replace stored deals by the newest feed deal of their post, and add new ones."""
    newest = checkpointed(FD.latest_by_key(feed_deals(messages, authors, tagger), ["post_id"], order="seq"))
    return deals.update(lambda rows: FD.upsert_view(rows, newest))


def refreshed_deals(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The whole deals table after a scheduled refresh from the tables in ``root``.

    The table lasts at ``path``, by default in the shared folder under a name
    that follows from ``root``; when new, it starts with the stored deals of ``root``.
    """
    ensure_utc(spark)
    path = path or f"{lasting_dir(spark)}/deals-{zlib.crc32(root.rstrip('/').encode()):08x}"
    deals = open_deals_table(spark, path, table(spark, root, "deal_store"))
    refresh(deals, table(spark, root, "raw_posts"), table(spark, root, "stream_messages"),
            table(spark, root, "known_authors"), lexicon_tagger(table(spark, root, "entity_lexicon")))
    return deals.read()
