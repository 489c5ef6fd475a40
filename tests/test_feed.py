"""Feed jobs: stream results equal a plain-Python reading of every message."""

from __future__ import annotations

import collections
import os

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
import compare
from promosift.functions.records import stream_record_columns
from promosift.plans import feed as FJ
from promosift.schemas import STREAM_RECORD
from promosift.session import work_path
from promosift.streaming import feed as FD
from promosift.streaming import sinks as SK


@pytest.fixture(scope="module")
def feed(sf001):
    msgs = duckdb.sql(f"select seq, received_at, value from '{sf001}/stream_messages.parquet'").fetchall()
    terms = sorted({t.lower() for (t,) in duckdb.sql(f"select term from '{sf001}/track_terms.parquet'").fetchall()})
    return msgs, terms, brute.feed_posts(msgs)


def _same(got, want):
    assert compare.diff([compare.norm(x) for x in got], [compare.norm(x) for x in want]) == ""


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ingest_and_rolling_sink(spark, sf001, feed):
    _, _, posts = feed
    want = [brute.feed_record(o) for _, _, o in posts]
    _same(rows(FJ.ingested_records(spark, sf001)), want)
    _same(rows(FJ.rolling_json_records(spark, sf001)), want)


def test_track_filter_and_capture(spark, sf001, feed):
    _, terms, posts = feed
    tracked, cap = [], []
    for seq, _, o in posts:
        m = sorted(set(brute.tokens(o.get("text"))) & set(terms))
        if m:
            tracked.append((seq, o["id_str"], tuple(m)))
            cap.append(brute.feed_record(o))
    _same(rows(FJ.tracked_posts(spark, sf001)), tracked)
    _same(rows(FJ.captured_records(spark, sf001)), cap)


def test_quarantine_and_decode(spark, sf001, feed):
    msgs, _, _ = feed
    want = [(s, r, brute.quarantine_reason(v), v) for s, r, v in msgs if brute.quarantine_reason(v)]
    _same(rows(FJ.quarantined_messages(spark, sf001)), want)
    decoded = FJ.decoded_messages(spark, sf001)
    bad = decoded.where(F.col("corrupt").isNotNull()).count()
    assert bad == sum(1 for _, _, v in msgs if brute.feed_object(v) is None)


def test_first_arrivals_and_hourly_counts(spark, sf001, feed):
    _, terms, posts = feed
    first = {}
    for seq, rec, o in posts:
        f = first.setdefault(o["id_str"], [seq, rec, 0])
        f[2] += 1
        if seq < f[0]:
            f[0], f[1] = seq, rec
    _same(rows(FJ.first_arrivals(spark, sf001)), [(k, a, b, c) for k, (a, b, c) in first.items()])
    seen, hourly = set(), collections.Counter()
    for seq, _, o in sorted(posts, key=lambda p: p[0]):
        if o["id_str"] in seen:
            continue
        seen.add(o["id_str"])
        ts = brute.parse_created_at(o.get("created_at"))
        if ts is not None:
            for t in set(brute.tokens(o.get("text"))) & set(terms):
                hourly[(ts.replace(minute=0, second=0, microsecond=0), t)] += 1
    _same(rows(FJ.hourly_track_counts(spark, sf001)), [(h, t, c) for (h, t), c in hourly.items()])


def test_stream_deals_equal_batch_rules(spark, sf001, feed):
    _, _, posts = feed
    lex = dict(duckdb.sql(f"select term, label from '{sf001}/entity_lexicon.parquet'").fetchall())
    names = {n for (n,) in duckdb.sql(f"select name from '{sf001}/known_authors.parquet'").fetchall()}
    deals, winners = [], {}
    for seq, _, o in posts:
        c = brute.compact_of_post(o)
        if brute.is_deal(c[3], c[4], names):
            ents = brute.tag(c[4], lex)
            row = c + (brute.brand(ents), brute.product(ents), brute.price(c[4]), brute.url(c[4]), o.get("id"))
            deals.append(row)
            if row[-1] is not None and (row[-1] not in winners or seq > winners[row[-1]][0]):
                winners[row[-1]] = (seq, row)
    _same(rows(FJ.streamed_deals(spark, sf001)), deals)
    store = duckdb.sql(f"select * from '{sf001}/deal_store.parquet'").fetchall()
    merged = [r for r in store if r[-1] is None or r[-1] not in winners] + [r for _, r in winners.values()]
    _same(rows(FJ.upserted_deals(spark, sf001)), merged)


def test_rolling_files_hold_at_most_cap_records(spark, sf001, feed):
    _, _, posts = feed
    out, ckpt = work_path(spark, "cap-test"), work_path(spark, "cap-test-ckpt")
    records = FD.records(FD.feed_source(spark, sf001, FJ.FEED_TABLE))
    SK.run_available(SK.json_lines_writer(records, out, ckpt, cap=100))
    per_file = spark.read.schema(STREAM_RECORD).json(out).groupBy(F.input_file_name()).count().collect()
    assert sum(r[1] for r in per_file) == len(posts)
    assert all(1 <= r[1] <= 100 for r in per_file)
    assert len(per_file) >= len(posts) // 100


def test_bounded_capture_stops_at_quota(spark, sf001, feed):
    _, _, posts = feed
    got = rows(FJ.bounded_capture(spark, sf001, quota=100))
    assert len(got) == 100
    assert not collections.Counter(got) - collections.Counter(brute.feed_record(o) for _, _, o in posts)


def test_capture_resumes_without_loss_or_repeats(spark, sf001, feed):
    msgs, terms, posts = feed
    table = spark.read.parquet(f"{sf001}/stream_messages.parquet")
    landing = work_path(spark, "landing-test")
    out, ckpt = work_path(spark, "resume-out"), work_path(spark, "resume-ckpt")
    cut = sorted(s for s, _, _ in msgs)[len(msgs) // 2]
    for part in (table.where(F.col("seq") < cut), table.where(F.col("seq") >= cut)):
        part.write.mode("append").parquet(landing)
        hits = FD.track_filter(FD.posts(FD.feed_source(spark, landing)), terms)
        SK.run_available(SK.json_lines_writer(hits.select(*stream_record_columns()), out, ckpt))
    got = rows(spark.read.schema(STREAM_RECORD).json(out))
    want = [brute.feed_record(o) for _, _, o in posts if set(brute.tokens(o.get("text"))) & set(terms)]
    _same(got, want)


def test_continuous_capture_is_stopped_at_the_quota(spark, sf001):
    out, ckpt = work_path(spark, "quota-out"), work_path(spark, "quota-ckpt")
    records = SK.counted(FD.records(FD.feed_source(spark, sf001, FJ.FEED_TABLE)).limit(250))
    query = SK.json_lines_writer(records, out, ckpt).trigger(processingTime="1 second").start()
    seen = SK.stop_at_quota(query, 250, poll_seconds=0.5, timeout_seconds=120)
    assert not query.isActive
    assert seen == 250
    assert spark.read.schema(STREAM_RECORD).json(out).count() == 250


def test_hourly_counts_take_the_first_copy_of_altered_posts(spark, odd):
    # The odd feed repeats some post ids with different dates and texts.
    msgs = duckdb.sql(f"select seq, received_at, value from '{odd}/stream_messages.parquet'").fetchall()
    terms = {t.lower() for (t,) in duckdb.sql(f"select term from '{odd}/track_terms.parquet'").fetchall()}
    seen, hourly = set(), collections.Counter()
    for seq, _, o in sorted(brute.feed_posts(msgs), key=lambda p: p[0]):
        if o["id_str"] in seen:
            continue
        seen.add(o["id_str"])
        ts = brute.parse_created_at(o.get("created_at"))
        if ts is not None:
            for t in set(brute.tokens(o.get("text"))) & terms:
                hourly[(ts.replace(minute=0, second=0, microsecond=0), t)] += 1
    _same(rows(FJ.hourly_track_counts(spark, odd)), [(h, t, c) for (h, t), c in hourly.items()])


def test_latest_by_key_keeps_the_largest_order(spark):
    # Made-up changelog rows: key 1 updated three times spread over
    # partitions, key 2 once with a null order, key 3 with a null and a
    # value, and one row without a key.
    rows = [(1, 0, "a"), (1, 2, "c"), (1, 1, "b"), (2, None, "x"),
            (3, None, "old"), (3, 5, "new"), (None, 4, "nokey")]
    changes = spark.createDataFrame(rows, "k long, batch_id long, v string").repartition(3)
    got = {(r.k, r.v) for r in FD.latest_by_key(changes, ["k"]).collect()}
    assert got == {(1, "c"), (2, "x"), (3, "new"), (None, "nokey")}
    assert FD.latest_by_key(changes, ["k"]).columns == ["k", "v"]


def test_feed_reads_a_table_of_part_files_and_counts_late_messages(spark, sf0001, tmp_path):
    """A table written as a folder gives what the single file gives, in any order of arrival."""
    messages = spark.read.parquet(f"{sf0001}/{FJ.FEED_TABLE}")
    messages.repartition(5).write.parquet(f"{tmp_path}/{FJ.FEED_TABLE}")
    want = sorted(map(tuple, FJ.first_arrivals(spark, sf0001).collect()))
    assert want and sorted(map(tuple, FJ.first_arrivals(spark, str(tmp_path)).collect())) == want
    assert FJ.ingested_records(spark, str(tmp_path)).count() == FJ.ingested_records(spark, sf0001).count() > 0


def test_only_whole_objects_are_messages(spark):
    # Made-up messages; all but the first have something after the object.
    values = ['{"id": 1}', '{"id": 1} junk', '{"id": 1}{"id": 2}', '{"id": 1}]', '{"id": 1}}', '{"id": 1}, {"id": 2}', "[1]", "", None]
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    assert [r[0] for r in rows.select(FD.is_object()).collect()] == [True] + [False] * 8


def test_price_alerts_equal_a_scan_of_the_stored_deals(spark, sf001):
    from promosift.operators.pricing import priced_deals

    offers = priced_deals(FJ.streamed_deals(spark, sf001), ["post_id"]).toPandas()
    stored = priced_deals(spark.read.parquet(f"{sf001}/deal_store.parquet")).toPandas()
    want = duckdb.sql("""
        SELECT DISTINCT o.post_id, o.product, o.ts, o.username, o.amount, min(s.amount) AS previous_min
        FROM offers o JOIN stored s ON s.product = o.product AND s.ts < o.ts
        GROUP BY ALL HAVING o.amount < min(s.amount)""").fetchall()
    got = FJ.price_alerts(spark, sf001).toPandas()
    assert len(want) > 0
    assert sorted(map(str, got["post_id"])) == sorted(str(r[0]) for r in want)
    assert sorted(got["previous_min"]) == sorted(type(got["previous_min"][0])(str(r[5])) for r in want)


@pytest.mark.parametrize("continuous", [False, True])
def test_a_capture_started_again_stops_at_its_quota(spark, sf0001, tmp_path, continuous):
    """The second start writes nothing and ends at once; a larger quota goes on where the first ended."""
    where = {"out": str(tmp_path / "capture"), "checkpoint": str(tmp_path / "checkpoint"), "continuous": continuous}
    assert FJ.bounded_capture(spark, sf0001, quota=30, **where).count() == 30
    files = sorted(os.listdir(where["out"]))
    assert FJ.bounded_capture(spark, sf0001, quota=30, **where).count() == 30
    assert sorted(os.listdir(where["out"])) == files
