"""Column expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from promosift.functions import patterns as P
from promosift.functions.timefmt import display_time, folder_month, folder_year, parsed_time
from promosift.operators import entities as E

PRICE_CASES = [
    # text, price mention, free mention, Price, url
    ("for $50 + free shipping - https://t.co/ab12", True, True, "$50", "https://t.co/ab12"),
    ("$6, more https://t.co/A by... https://t.co/B", True, False, "$6", "https://t.co/A"),
    ("$ 7.25", True, False, "$ 7.25", ""),
    ("$  7", False, False, "", ""),
    ("$1,299.99 https://my-shop.example/a?b=1", True, False, "$1,299", "https://my"),
    ("$10-20", True, False, "$10-20", ""),
    ("$5 4 left", True, False, "$5 4", ""),
    ("only $.99", False, False, "", ""),
    ("was $30, now $20 http://example.com/x.", True, False, "$30", "http://example.com/x."),
    ("Freedom httpd", False, True, "", "httpd"),
    ("HTTP://X", False, False, "", ""),
    ("20$ and ＄30", False, False, "", ""),
    ("sugar-free $5\nline two", True, True, "$5", ""),
    ("$5\n6", True, False, "$5", ""),
    (None, None, None, None, None),
]


def test_price_and_link_patterns(spark):
    df = spark.createDataFrame([(c[0],) for c in PRICE_CASES], "text string")
    got = df.select(
        "text", P.mentions_price("text"), P.mentions_free("text"), P.price_text("text"), P.url_text("text")
    ).collect()
    assert [tuple(r) for r in got] == [tuple(c) for c in PRICE_CASES]


def test_price_law_nonempty_exactly_when_mentioned(spark, sf001):
    df = spark.read.parquet(f"{sf001}/raw_posts.parquet").where(F.col("text").isNotNull())
    bad = df.where(P.mentions_price("text") != (P.price_text("text") != "")).count()
    assert bad == 0


AMOUNT_CASES = [
    ("$1,299.99", Decimal("1299.99")), ("$ 7.25", Decimal("7.25")), ("$10-20", Decimal("10.00")),
    ("$.99", None), ("＄30", None), ("20$", None), ("was $30, now $20", Decimal("30.00")),
    ("$12345678901234", None), ("$5.999", Decimal("5.99")), ("$1,29", Decimal("1.00")), (None, None),
]


def test_dollar_amount(spark):
    df = spark.createDataFrame([(c[0],) for c in AMOUNT_CASES], "text string")
    got = [r[0] for r in df.select(P.dollar_amount("text")).collect()]
    assert got == [c[1] for c in AMOUNT_CASES]


def test_tokens(spark):
    df = spark.createDataFrame([("Hi @Deal_Dash #Sale a@b @@x, data-Engineering!",), (None,)], "text string")
    got = [r[0] for r in df.select(P.tokens("text")).collect()]
    assert got[0] == ["hi", "@deal_dash", "#sale", "a", "@b", "@x", "data", "engineering"]
    assert got[1] is None


TIME_CASES = [
    ("Wed Jun 06 20:19:24 +0000 2018", dt.datetime(2018, 6, 6, 20, 19, 24), "June 06 2018, 08:19:24 PM"),
    ("Sat Jun 30 23:30:00 -0200 2018", dt.datetime(2018, 7, 1, 1, 30), "July 01 2018, 01:30:00 AM"),
    ("Sat Feb 31 00:00:00 +0000 2018", None, None),
    ("not a date", None, None),
    ("", None, None),
    ("2025-06-01T10:00:00Z", None, None),
    (None, None, None),
]


def test_parse_and_display_time(spark):
    df = spark.createDataFrame([(c[0],) for c in TIME_CASES], "created_at string")
    ts = parsed_time("created_at")
    got = df.select(ts.alias("ts"), display_time(ts).alias("d")).collect()
    assert [(r.ts, r.d) for r in got] == [(c[1], c[2]) for c in TIME_CASES]


def test_folder_month_is_the_storage_folder(spark):
    df = spark.createDataFrame([("2025/06/01/00/03.json.bz2",)], "member string")
    assert df.select(folder_year("member"), folder_month("member")).first() == (2025, 6)


# Dictionary for the tagging rules; the texts below are made up for the test.
LEXICON = [
    ("Acme", "ORG"), ("Acme Pro 5", "PRODUCT"), ("Pro 5", "PRODUCT"), ("Robin Vale", "PERSON"),
    ("Winter Atlas", "WORK_OF_ART"), ("Black Friday", "EVENT"), ("Zoë & Co", "ORG"), ("C++", "PRODUCT"),
]
TAG_CASES = [
    ("Acme Pro 5 now", [("Acme Pro 5", "PRODUCT")]),
    ("AcmePro 5", []),
    ("Acme,Pro 5!", [("Acme", "ORG"), ("Pro 5", "PRODUCT")]),
    ("Acme_ Pro 5x", []),
    ("Robin Vale loves Acme and Acme", [("Robin Vale", "PERSON"), ("Acme", "ORG"), ("Acme", "ORG")]),
    ("Winter Atlas on Black Friday", [("Winter Atlas", "WORK_OF_ART"), ("Black Friday", "EVENT")]),
    ("Zoë & Co sells C++ books", [("Zoë & Co", "ORG"), ("C++", "PRODUCT")]),
    ("acme lower case", []),
    (None, []),
]


@pytest.fixture(scope="module")
def tagger(spark):
    return E.DictionaryTagger(spark.createDataFrame(LEXICON, "term string, label string"))


def test_dictionary_tagger(spark, tagger):
    df = spark.createDataFrame([(c[0],) for c in TAG_CASES], "text string")
    got = [[tuple(e) for e in r[0]] for r in df.select(tagger.entities("text")).collect()]
    assert got == [c[1] for c in TAG_CASES]


SELECT_CASES = [
    ([("a", "ORG"), ("b", "WORK_OF_ART"), ("c", "PRODUCT")], "a", "c"),
    ([("a", "PERSON"), ("b", "WORK_OF_ART")], "a", "b"),
    ([("a", "PERSON"), ("b", "ORG")], "b", "a"),
    ([("a", "ORG"), ("b", "ORG")], "a", "a"),
    ([("a", "PRODUCT")], "NULL", "a"),
    ([("a", "MONEY")], "NULL", "NULL"),
    ([], "NULL", "NULL"),
]


def test_brand_and_product_rules(spark):
    df = spark.createDataFrame(
        [([{"text": t, "label": l} for t, l in c[0]],) for c in SELECT_CASES],
        "entities array<struct<text:string,label:string>>",
    )
    got = df.select(E.brand("entities"), E.product("entities")).collect()
    assert [tuple(r) for r in got] == [(c[1], c[2]) for c in SELECT_CASES]
    nulls = df.select(E.brand("entities", missing=None)).collect()
    assert nulls[-1][0] is None


def test_lexicon_pattern_escapes_literals_and_prefers_longer_terms():
    import re

    pat = E.lexicon_pattern(["a.b", "C++", "x", "ab", "abc", "abd"])
    assert "\\." in pat and "C\\+\\+" in pat
    # The JVM pattern uses only syntax Python's engine reads the same way.
    rx = re.compile(pat)
    assert [m.group(0) for m in rx.finditer("abc abd ab abx a.b C++ x")] == ["abc", "abd", "ab", "a.b", "C++", "x"]
