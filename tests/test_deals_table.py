"""The lasting deals table: one-step changes, runs that die, and the refresh against a plain statement of its rules."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from promosift.operators.entities import DictionaryTagger
from promosift.plans import deals_table as D
from promosift.plans import feed as feed_jobs
from promosift.schemas import STORED_DEAL_COLUMNS
from promosift.session import ensure_utc, table
from promosift.sources.versioned import VersionedTable

COLUMNS = STORED_DEAL_COLUMNS


def _bag(df):
    return collections.Counter(tuple(r) for r in df.select(*df.columns).collect())


@pytest.fixture
def numbers(spark, tmp_path):
    return VersionedTable(spark, f"file://{tmp_path}/numbers", spark.range(1).withColumn("name", F.lit(None).cast("string")).schema)


def _rows(spark, values):
    return spark.createDataFrame(values, "id long, name string")


def test_versions_change_only_with_the_rows(spark, numbers):
    assert numbers.version() == 0 and numbers.read().count() == 0
    first = [(1, "a"), (2, None), (2, None)]
    assert numbers.replace(_rows(spark, first)) and numbers.version() == 1
    assert not numbers.replace(_rows(spark, first[::-1]).repartition(3)) and numbers.version() == 1
    assert not numbers.append(_rows(spark, [])) and numbers.version() == 1
    assert numbers.append(_rows(spark, [(3, "c")])) and _bag(numbers.read()) == collections.Counter([*first, (3, "c")])
    assert not numbers.replace(_rows(spark, [*first, (3, "c")]))
    assert numbers.update(lambda rows: rows.where("id < 3").distinct())
    assert _bag(numbers.read()) == collections.Counter([(1, "a"), (2, None)]) and _bag(numbers.read(1)) == collections.Counter(first)
    assert numbers.replace(_rows(spark, [])) and numbers.read().count() == 0 and not numbers.replace(_rows(spark, []))
    assert len(numbers.unused_folders(1)) == 3


def test_a_run_that_dies_leaves_the_table_whole(spark, numbers, monkeypatch):
    numbers.replace(_rows(spark, [(1, "a")]))

    def die(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "_commit", die)
        with pytest.raises(KeyboardInterrupt):
            numbers.replace(_rows(spark, [(2, "b")]))
    broken = _rows(spark, [(3, "c")]).select("id", F.raise_error(F.lit("made to fail")).cast("string").alias("name"))
    with pytest.raises(Exception, match="made to fail"):
        numbers.append(broken)
    assert _bag(numbers.read()) == collections.Counter([(1, "a")]) and numbers.version() == 1


def test_two_runs_cannot_take_the_same_version(spark, numbers):
    numbers.replace(_rows(spark, [(1, "a")]))
    with pytest.raises(RuntimeError, match="another run"):
        numbers._commit(1, {"folders": [], "rows": 0, "digest": "0"})
    assert numbers.read().count() == 1


def _refreshed(spark, root, as_of=D.DEFAULT_AS_OF, days=D.DEFAULT_DAYS):
    """The refresh on Python lists, from the deals of the archive and the feed."""
    authors, tagger = table(spark, root, "known_authors"), DictionaryTagger(table(spark, root, "entity_lexicon"))
    raw, messages = table(spark, root, "raw_posts"), table(spark, root, "stream_messages")
    gone = {r[0] for r in raw.select("deleted_status_id").collect()}
    gone |= {int(r[0]) for r in messages.select(F.get_json_object("value", "$.delete.status.id")).collect() if r[0]}
    gone.discard(None)

    def fresh(r):
        try:
            return dt.datetime.strptime(r[0][4:], "%b %d %H:%M:%S %z %Y") >= (as_of - dt.timedelta(days)).replace(tzinfo=dt.timezone.utc)
        except (ValueError, TypeError):
            return True

    stands = lambda rows: [r for r in rows if r[15] not in gone and fresh(r)]
    feed = {}
    for r in sorted(stands([tuple(r) for r in D.feed_deals(messages, authors, tagger).select(*COLUMNS, "seq").collect()]), key=lambda r: r[16]):
        feed[r[15]] = {r[:16]}
    stored, archive = collections.defaultdict(set), collections.defaultdict(set)
    for rows, into in ((table(spark, root, "deal_store"), stored), (D.archive_deals(raw, authors, tagger), archive)):
        for r in stands([tuple(r) for r in rows.select(*COLUMNS).collect()]):
            into[r[15]].add(r)
    rows = set(stored.pop(None, ()))
    for post in {*feed, *stored, *archive}:
        rows |= feed.get(post) or stored.get(post) or archive[post]
    return collections.Counter(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh(spark, tmp_path, scale):
    ensure_utc(spark)
    root, path = data_dir(scale), f"file://{tmp_path}/deals"
    assert _bag(D.refreshed_deals(spark, root, path)) == _refreshed(spark, root)
    deals = D.open_deals_table(spark, path, None)
    version = deals.version()
    D.refreshed_deals(spark, root, path)
    assert deals.version() == version == 2  # the stored deals, then the first refresh


def test_each_job_changes_nothing_the_second_time(spark, tmp_path):
    ensure_utc(spark)
    root = data_dir("odd")
    authors, tagger = table(spark, root, "known_authors"), DictionaryTagger(table(spark, root, "entity_lexicon"))
    raw, messages = table(spark, root, "raw_posts"), table(spark, root, "stream_messages")
    store = table(spark, root, "deal_store")
    deals = D.open_deals_table(spark, f"file://{tmp_path}/deals", store)
    assert D.merge_feed(deals, messages, authors, tagger)
    assert _bag(deals.read()) == _bag(feed_jobs.upserted_deals(spark, root))
    jobs = [lambda: D.append_new(deals, raw, authors, tagger), lambda: D.remove_stale(deals), lambda: D.remove_repeats(deals)]
    assert all([job() for job in jobs])
    assert not D.remove_stale(deals) and not D.remove_repeats(deals) and not D.remove_repeats(deals)
    fresh = D.open_deals_table(spark, f"file://{tmp_path}/fresh", store)
    assert D.append_new(fresh, raw, authors, tagger) and not D.append_new(fresh, raw, authors, tagger)
    assert D.merge_feed(fresh, messages, authors, tagger) and not D.merge_feed(fresh, messages, authors, tagger)
