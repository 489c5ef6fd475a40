"""The operators for training data against brute-force versions, on small made-up rows.

All texts, insults, pages and vectors here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from promosift.llm import (benchmark_leaks, byte_pairs, jaccard_join, language_models, main_text, repeated_spans,
                           token_files, toxicity, url_trust, vector_search)

DOCS = "doc_id long, text string, lang string, node string, row int"  # the last two clash with inner names


def _text(rng: random.Random, words: int, syllables=("ka", "lo", "mi", "ten", "sur", "ba", "do", "fel", "ni", "ro")) -> str:
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies and shared passages, and odd rows."""
    rng = random.Random(5)
    base = [_text(rng, 150) for _ in range(12)]
    passage = _text(rng, 60)
    near = base[0].split()
    near[70] = "changed"
    rows = [*base, base[3], base[3], " ".join(near), base[5][:300] + passage, base[6][:200] + " " + passage, passage,
            None, "", "  \n\t ", "a", "é" * 130, "é" * 130, "ab " * 900, "don't  we'll\n\n x's ''s 12 3½ 日本"]
    rows = [(i, t) for i, t in enumerate(rows)] + [(None, "no id " + base[1]), (2, base[2]), (4, "same id, other text " + base[4])]
    return spark.createDataFrame([(i, t, "xx", "n", 1) for i, t in rows], DOCS).repartition(5)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _repeats(rows, size=repeated_spans.MATCH_BYTES):
    """Each row's text without the bytes that a ``size``-byte string starting earlier covers."""
    first: dict[bytes, int] = {}
    key = lambda i: repeated_spans.NULL_DOC if i is None else i
    for i, t in rows:
        b = (t or "").encode()
        for s in range(len(b) - size + 1):
            first[b[s:s + size]] = min(first.get(b[s:s + size], key(i)), key(i))
    for i, t in rows:
        b, own, gone = (t or "").encode(), set(), set()
        for s in range(len(b) - size + 1):
            w = b[s:s + size]
            if first[w] < key(i) or w in own:
                gone.update(range(s, s + size))
            own.add(w)
        yield i, bytes(c for k, c in enumerate(b) if k not in gone)


def test_repeated_spans_equal_brute_force(docs, rows, none):
    want = sorted((str(i), kept.decode("utf-8", "ignore")) for i, kept in _repeats(rows))
    got = repeated_spans.remove_repeated_spans(docs)
    assert got.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in got.collect()) == want
    assert repeated_spans.remove_repeated_spans(none).count() == 0


def test_frequent_anchors_take_the_other_way(docs, rows, monkeypatch):
    import pyarrow as pa

    # One anchor beyond the limit: its suffixes come out one by one, with fingerprints.
    monkeypatch.setattr(repeated_spans, "GROUP_BYTES", 200)
    content = [("x" * 150).encode(), ("x" * 120 + "y" * 30).encode()]
    batch = pa.RecordBatch.from_pydict({"anchor": [7, 7], "doc_id": [1, 2], "text_hash": [1, 2],
                                        "start": pa.array([0, 0], pa.int32()), "content": content})
    out = pa.Table.from_batches(list(repeated_spans._order_suffixes(iter([batch]))))
    assert out["suffix"].null_count == 0 and len(out) == 102


def test_similar_documents_equal_brute_force(docs, rows, none):
    def shingles(t):
        w = "".join(c.lower() if c.isascii() and c.isalnum() or not c.isascii() else " " for c in t or "").split()
        return frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()

    sets = [shingles(t) for _, t in rows]
    alike = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    want = sorted((str(i), sum(bool(alike(s, o)) for o in sets) - bool(s)) for (i, _), s in zip(rows, sets))
    found = jaccard_join.similar_documents(docs).collect()
    assert sorted((str(r.doc_id), r.n_links) for r in found) == want
    classes = {r.doc_id: r.class_id for r in found}
    assert classes[12] == classes[13] == 3 and classes[14] == 0
    assert jaccard_join.similar_documents(none).count() == 0


def test_large_groups_of_near_copies_are_compared_in_full(spark, monkeypatch):
    # A block of 40 texts instead of 2,000 makes this group of 150 invented near copies a large one.
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 40)
    rng = random.Random(3)
    base = [f"w{k}" for k in range(200)]
    texts = []
    for i in range(150):
        words = list(base)
        for k in rng.sample(range(200), rng.randint(0, 4)):
            words[k] = f"new{i}x{k}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(196)} for t in texts]
    want = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert 0 < min(want) < max(want)
    found = jaccard_join.similar_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert [r.n_links for r in sorted(found)] == want and {r.class_id for r in found} == {0}


def test_byte_pairs_equal_the_library_and_round_trip(spark, docs, rows, none):
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = sorted((str(i), tuple(library.encode_ordinary(t or "")), (t or "").encode()) for i, t in rows)
    found = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert sorted((str(r.doc_id), tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.decoded)) for r in found) == want
    assert byte_pairs.encode(none, ranks).count() == 0


def test_token_files_hold_the_library_ids(docs, rows, none, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, at, want = Tokenizer.from_file(path), 0, []
    for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = library.encode(t or "", add_special_tokens=False).ids + [1]
        want.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    manifest = token_files.write_token_files(docs, str(tmp_path / "full"), path, end_id=1, parts=3)
    got = token_files.read_token_files(manifest, str(tmp_path / "full")).orderBy("start").collect()
    assert [tuple(r) for r in got] == want
    assert token_files.write_token_files(none, str(tmp_path / "none"), path, end_id=1).count() == 0


def test_word_encoder_equals_the_library(monkeypatch):
    """Random strings, some of them with letters that lower case changes; words are forgotten and met again."""
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 500)
    encode = token_files.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(12)
    texts = ["".join(rng.choice("aBcéİßΣ1 .,!?'\u0307日\n") for _ in range(rng.randint(0, 9))) for _ in range(4_000)] * 2
    expected = [e.ids for e in encode.tokenizer.encode_batch(texts, add_special_tokens=False)]
    got = [np.frombuffer(x, f"<u{encode.width}").tolist() for a in range(0, len(texts), 100) for x in encode(texts[a:a + 100])]
    assert [t for t, g, e in zip(texts, got, expected) if g != e] == []


def test_benchmark_leaks(spark, docs, none):
    rng = random.Random(9)
    items = [_text(rng, 40) for _ in range(4)]
    altered = items[1].split()
    altered[-1] = "other"
    texts = [_text(rng, 30) + " " + items[0].upper() + ". " + _text(rng, 30), " ".join(altered), items[2][:60], None, "", _text(rng, 500)]
    held = spark.createDataFrame([(i, t, "xx", "n", 1) for i, t in enumerate(texts)] * 2, DOCS)
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short"), (0, items[0])], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_leaks.find_leaks(held, bench).collect()}
    assert set(found) == {(0, 0), (1, 1)}
    assert found[0, 0].similarity == 1 and found[0, 0].first_word == 30 and 0.8 <= found[1, 1].similarity < 1
    assert benchmark_leaks.find_leaks(none, bench).count() == benchmark_leaks.find_leaks(held, bench.limit(0)).count() == 0


def test_language_models(spark, none):
    rng = random.Random(2)
    kinds = {"aa": ("ka", "lo", "mi", "ten"), "bb": ("strø", "vix", "qu", "zeb"), "cc": ("она", "ми", "где", "то")}
    rows = [
        (k * 3 + j, _text(rng, 40, s), lang, "n", 1) for k in range(30) for j, (lang, s) in enumerate(kinds.items())]
    models = language_models.train(spark.createDataFrame(rows, DOCS))
    new = [(i, _text(rng, 25, s), lang, "n", 1) for i, (lang, s) in enumerate(kinds.items())]
    odd = [(10, None, None, "n", 1), (11, "12 !?", None, "n", 1), (12, "ωψξ " * 50, None, "n", 1)]
    got = {r.doc_id: r for r in language_models.identify_language(spark.createDataFrame(new + odd, DOCS), models).collect()}
    assert [got[i].lang_pred for i in range(3)] == list(kinds) and not any(got[i].rejected for i in range(3))
    assert [(got[i].lang_pred, got[i].score) for i in (10, 11)] == [("und", 0.0)] * 2
    assert all(got[i].rejected for i in (10, 11, 12))
    assert language_models.train(none) is None and language_models.identify_language(none, None).count() == 0


INSULTS = ["grumblox", "snarfle", "wubbert", "zug"]  # invented for the tests


def _labelled(rng: random.Random, most: int, docs: int = 150):
    """Toxic documents with one to ``most`` insults each, and as many clean ones."""
    toxic = [_text(rng, 100).split() for _ in range(docs)]
    for words in toxic:
        for k in rng.sample(range(100), rng.randint(1, most)):
            words[k] = rng.choice(INSULTS)
    return [" ".join(w) for w in toxic], [_text(rng, 100) for _ in range(docs)]


def _model(toxic, clean):
    return toxicity.ToxicityModel(*([re.findall(toxicity.SENTENCE_PART, t) for t in texts] for texts in (toxic, clean)))


@pytest.mark.parametrize("most", [5, 40])
def test_toxicity_rises_with_insults(most):
    rng = random.Random(most)
    model = _model(*_labelled(rng, most))
    words = _text(rng, 100).split()
    scores = model.score([" ".join((INSULTS * 10)[:n] + words[n:]) for n in range(41)])
    assert (np.diff(scores) >= 0).all() and scores[0] < toxicity.TOXIC_SCORE <= scores[1]
    altered = ["zug", "z u g", "g r u m b l o x", "gru-mb.lox", "snarfxle", "grumbblox"]
    assert (model.score([" ".join([*words, x]) for x in altered]) >= toxicity.TOXIC_SCORE).all()
    assert (model.score([None, "", *(_text(rng, 60) for _ in range(50))]) < toxicity.TOXIC_SCORE).all()


def test_toxicity_of_held_out_and_odd_documents(spark, none):
    rng = random.Random(8)
    toxic, clean = _labelled(rng, 5, 120)
    toxic[:100] = [t + " " + _text(rng, 3_000) if k % 10 == 0 else t for k, t in enumerate(toxic[:100])]  # long texts take part
    texts = [*toxic[:100], *clean[:100]]
    held = [*toxic[100:], *clean[100:], None, "", clean[0]]
    docs = spark.createDataFrame([(i, t, "xx", "n", 1) for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(200)] + [(0, 0), (3, None), (999, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = toxicity.score_toxicity(spark.createDataFrame([(i, t, "xx", "n", 1) for i, t in enumerate(held)], DOCS), model).collect()
    assert [r.predicted for r in sorted(found)] == [1] * 20 + [0] * 23
    assert toxicity.score_toxicity(none, model).count() == 0
    untaught = toxicity.train(none, labels)
    assert (untaught.score(["grumblox", None]) < toxicity.TOXIC_SCORE).all()


def test_nearest_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    v = rng.normal(size=(300, 8)).round(3)
    v[50:80] = v[50]  # equal vectors: ties go to the smaller id
    data = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (3, v[3].tolist())]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got = vector_search.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 300, 50):
        d = np.sqrt(np.square(v - v[q]).sum(axis=1))
        d[q] = np.inf
        want += [(q, n + 1, int(i), d[i]) for n, i in enumerate(np.lexsort((np.arange(300), d))[:5])]
    assert [tuple(r) for r in got] == want
    assert vector_search.nearest_neighbours(table.limit(0), table).count() == 0


def test_queries_read_every_list_within_the_ratio(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_ROWS", 8)
    v = np.random.default_rng(6).normal(size=(1_000, 16))  # no clusters: neighbours are spread over many of the 125 lists
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in vector_search.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()}
    d = np.sqrt(np.square(v[::50, None] - v[None]).sum(axis=2))
    want = {(q * 50, int(i)) for q in range(20) for i in np.argsort(d[q])[1:11]}
    assert len(found & want) >= 0.98 * len(want)


def test_url_rules_and_trust(spark):
    link = lambda host: f'<p><a class=x href="https://{host}/a">x</a></p>'
    pages = spark.createDataFrame([
        (1, "https://News.Example.ORG/es/1", ""), (2, "http://example.org/en/12?q", ""), (3, "https://a.org/x", link("friend.net")),
        (4, "https://b.com/de/1", ""), (5, "https://lure.net/p", link("b.com")), (6, "https://friend.net/", ""),
        (7, None, None), (8, "no address", "x"), (9, "https://org", ""), (9, "https://org", ""),
    ], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(pages).collect()}
    assert got == {
        1: ("news.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("a.org", "/x", "org/", "allow"), 4: ("b.com", "/de/1", "com/de/", "block"), 5: ("lure.net", "/p", None, "block"),
        6: ("friend.net", "/", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("org", "", None, "allow")}
    assert url_trust.judge_urls(pages.limit(0)).count() == 0


def test_trust_equals_power_iteration_on_a_chain(spark):
    """Distrust of the last host of a chain reaches the first; a side branch shares it out."""
    n = 50
    links = [(f"h{k}", f"h{k + 1}", 1) for k in range(n - 1)] + [("h10", "h30", 2), ("h20", "h5", 1)]
    seeds = {f"h{n - 1}": (0.0, 1.0), "h3": (0.5, 0.0)}
    got = {r.host: (r.trust, r.distrust) for r in url_trust.spread(
        spark.createDataFrame(links, "src string, dst string, w long"),
        spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double")).collect()}
    for kind in (0, 1):
        move = np.zeros((n, n))
        for src, dst, w in links:
            a, b = int(src[1:]), int(dst[1:])
            move[(a, b) if kind == 0 else (b, a)] = w
        move /= np.maximum(move.sum(axis=1, keepdims=True), 1)
        given = np.array([seeds.get(f"h{k}", (0, 0))[kind] for k in range(n)])
        want = np.linalg.solve(np.eye(n) - url_trust.DAMPING * move.T, (1 - url_trust.DAMPING) * given)
        assert np.allclose([got.get(f"h{k}", (0, 0))[kind] for k in range(n)], want, rtol=1e-2, atol=0)


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><article>{}</article><div class="sidebar"><p>Other news of the day</div></div>',
    '<div id="search-page"><article>{}</article></div><div id="comments"><article>I liked this a lot</article></div>',
    '<div class="widget-area"><article>Teaser of another page</article></div><div class="nav-layout"><main>{}</main></div>',
    '<form id="page"><article>{}</article></form><nav><article>Menu</article></nav>',
    '<div class="with-sidebar"><div>{}</div></div>',
])
def test_main_text_inside_named_wrappers(page):
    text = "The quick story of a fox that went to town and came back with more than it had hoped for."
    assert main_text.main_text(page.format(f"<p>{text}</p>"), main_text.learn_tree(main_text.LABELLED_BLOCKS)) == text


TREE = main_text.learn_tree(main_text.LABELLED_BLOCKS)


def test_main_text_of_generated_pages():
    """Pages built from blocks that are known to be main text or not, under many names."""
    rng = random.Random(21)
    inside = ["side-effects", "share-price", "social-science", "search-results-explained", "has-sidebar", "adsorption", "menuet", "intro", "notice-period"]
    outside = ["ad", "ads top", "cookie-notice", "sidebar-left", "site-header", "comments", "comment-list", "widget_2", "nav main-nav", "newsletter-signup", "social-share"]
    for number in range(300):
        want, body = [], []

        def block(tag: str, words: int) -> str:
            want.append(_text(rng, words))
            return f'<{tag} title="a > b" data-x=\'1 > 0\'>{want[-1]}</{tag}>'

        aside = lambda: f'<div {rng.choice(["class", "id"])}="{rng.choice(outside)}"><p>{_text(rng, rng.randint(1, 60))}</p></div>'
        menu = "<nav>" + "".join(f"<li><a href=/{k}>{_text(rng, 1)}</a></li>" for k in range(rng.randint(1, 6))) + "</nav>"
        body.append(block("h1", rng.randint(1, 8)))
        for _ in range(rng.randint(1, 6)):
            body.append(f'<section class="{rng.choice(inside)}">{block("h2", rng.randint(1, 4))}{block("p", rng.randint(1, 90))}</section>')
            if rng.random() < 0.4:
                body.append(aside())
        page = f'{menu}{aside()}<div class="{rng.choice(inside)}"><article>{"".join(body)}</article></div>{aside()}<footer>{_text(rng, 9)}</footer>'
        assert main_text.main_text(page, TREE) == "\n\n".join(want), (number, page)


@pytest.mark.parametrize("title", ["News", "A fox in town"])
def test_short_titles_after_menus_stay(title):
    story = "The quick story of a fox that went to town and came back with more than it had hoped for."
    for page in ("<nav><a href=/>Home</a></nav><article><h1>{}</h1><p>{}</article>", "<ul><li><a href=/>Home</a></ul><h1>{}</h1><p>{}"):
        assert main_text.main_text(page.format(title, story), TREE) == f"{title}\n\n{story}"


def test_main_text(spark):
    page = """<html><head><title>T</title></head><body><header><a href=/>Home</a></header><div id="cookie-notice">We use cookies</div>
        <article><h1>Title</h1><p>One &amp; <b>two</b>&nbsp;<br>three<p>Short.</p><aside>Ad</aside></article>
        <div class="comments"><p>I liked this long read very much indeed</p></div><footer>&copy; x</footer><p"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (3, "u", "plain words")], "page_id long, url string, html string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect())
    want = "Title\n\nOne & two three\n\nShort."
    assert got == [(1, want, len(want)), (2, "", 0), (3, "", 0), (3, "plain words", 11)]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_digests_describe_the_kept_bytes(spark, tmp_path):
    text = "".join(chr(97 + k % 23) for k in range(240))
    spark.createDataFrame([(1, text), (2, "new " + text[:150])], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in repeated_spans.documents_repeated_spans(spark, str(tmp_path)).collect()}
    assert got[2].n_removed == 150 and got[2].n_spans == 1 and got[2].kept_sha256 == hashlib.sha256(b"new ").hexdigest()
