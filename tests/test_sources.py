"""Archive, compact-table and JDBC sources on small files the tests build.

All posts, names and texts below are made up for the test.
"""

from __future__ import annotations

import bz2
import collections
import io
import json
import os
import tarfile
import uuid

from promosift.operators.entities import lexicon_tagger
from promosift.schemas import RAW_POST_COLUMNS, STORED_DEAL_COLUMNS
from promosift.sources import archive as A
from promosift.sources import captures as R

POSTS = [
    ("postdump-2025-06-01.tar", "2025/06/01/10/00.json.bz2",
     {"id": 1, "id_str": "1", "created_at": "Sun Jun 01 10:00:00 +0000 2025", "text": "Deal $5",
      "user": {"name": "Shop A", "screen_name": "shopa"}, "place": {"name": "Lyon"}}),
    ("postdump-2025-06-01.tar", "2025/06/01/10/00.json.bz2",
     {"id": 2, "id_str": "2", "created_at": "Sat May 31 23:00:00 +0000 2025", "text": "late €",
      "user": {"name": "Shop B"}, "quoted_status": {"retweeted": True}}),
    ("postdump-2025-06-01.tar", "2025/06/01/11/07.json.bz2",
     {"delete": {"status": {"id": 1, "id_str": "1"}}, "timestamp_ms": "1748772000000"}),
    ("postdump-2025-07-02.tar", "2025/07/02/08/30.json.bz2",
     {"id": 3, "id_str": "3", "text": "July post 😀", "user": None}),
]
CUT_OFF = '{"id": 4, "id_str": "4", "text": "cut'


def _write_archive(root):
    by_member = {}
    for archive, member, post in POSTS:
        by_member.setdefault((archive, member), []).append(json.dumps(post, ensure_ascii=False))
    by_member[("postdump-2025-07-02.tar", "2025/07/02/08/30.json.bz2")].append(CUT_OFF)
    for (archive, member), lines in by_member.items():
        path = os.path.join(root, archive, member)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with bz2.open(path, "wt", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    return by_member


def test_json_archive_scan(spark, tmp_path):
    root = str(tmp_path / "archive")
    _write_archive(root)
    df = A.read_json_archive(spark, root)
    assert df.columns == RAW_POST_COLUMNS + [A.CORRUPT]
    rows = {(r.member, r.id, r.deleted_status_id): r for r in df.collect()}
    assert len(rows) == 5
    notice = rows[("2025/06/01/11/07.json.bz2", None, 1)]
    assert notice.timestamp_ms == "1748772000000" and notice.text is None
    cut = [r for r in df.collect() if r[A.CORRUPT] is not None]
    assert len(cut) == 1 and cut[0][A.CORRUPT] == CUT_OFF
    assert rows[("2025/07/02/08/30.json.bz2", 3, None)].text == "July post 😀"
    assert {r.archive for r in df.collect()} == {"postdump-2025-06-01.tar", "postdump-2025-07-02.tar"}
    june = A.read_json_archive(spark, root, months=[6])
    assert {r.member[:7] for r in june.collect()} == {"2025/06"}
    assert june.count() == 3


def test_tar_scan_through_manifest(spark, tmp_path):
    folder = tmp_path / "tars"
    folder.mkdir()
    with tarfile.open(folder / "postdump-2025-06-01.tar", "w") as tar:
        for member, lines in (("2025/06/01/10/00.json.bz2", ["{\"id\": 1}", "{\"id\": 2}"]),
                              ("2025/06/01/10/01.json.bz2", ["{\"id\": 3}"])):
            # The second member is two concatenated bz2 streams.
            data = b"".join(bz2.compress((l + "\n").encode()) for l in lines)
            info = tarfile.TarInfo(member)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    manifest = spark.createDataFrame(
        [(1, "postdump-2025-06-01.tar"), (2, "postdump-2025-06-01.tar  "), (3, ""),
         (4, "postdump-2025-06-01.tar\r"), (5, "postdump-2025-06-02.tar")],
        "line_no int, line string",
    )
    lines = A.scan_tar_archives(manifest, "file:" + str(folder), tasks=3)
    got = sorted((r.archive, r.member, r.line) for r in lines.collect())
    assert [g[2] for g in got] == ['{"id": 1}', '{"id": 2}', '{"id": 3}']
    parsed = A.parse_lines(lines)
    assert sorted(r.id for r in parsed.collect()) == [1, 2, 3]


def _deal_rows(spark):
    schema = ", ".join(f"{c} {'bigint' if c in ('follower_count', 'quote_count', 'retweet_count', 'favorite_count', 'post_id') else 'boolean' if c == 'retweeted' else 'string'}" for c in STORED_DEAL_COLUMNS)
    base = ["Mon Jun 02 10:00:00 +0000 2025", 10, None, "Shop A", "line1\nline2 😀 é", None, None,
            None, 0, None, None, "NULL", "NULL", "", "", None]
    other = list(base)
    other[1], other[4], other[13], other[15] = None, "$5 deal", "$5", 7
    return spark.createDataFrame([tuple(base), tuple(other)], schema)


def test_tar_posts_report_broken_lines_and_missing_archives(spark, tmp_path):
    folder = tmp_path / "tars"
    folder.mkdir()
    by_archive = {}
    for archive, member, post in POSTS:
        by_archive.setdefault(archive, {}).setdefault(member, []).append(json.dumps(post, ensure_ascii=False))
    by_archive["postdump-2025-07-02.tar"]["2025/07/02/08/30.json.bz2"].append(CUT_OFF)
    for archive, members in by_archive.items():
        with tarfile.open(folder / archive, "w") as tar:
            for member, lines in members.items():
                data = bz2.compress("\n".join(lines).encode())
                info = tarfile.TarInfo(member)
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
    lines = ["postdump-2025-07-02.tar\r", " postdump-2025-06-01.tar", "postdump-2025-08-01.tar", "postdump-2025-08-01.tar ", ""]
    scan = A.scan_tar_posts(spark.createDataFrame([(x,) for x in lines], "line string"), f"file:{folder}")
    assert scan.posts.columns == RAW_POST_COLUMNS
    assert sorted((r.archive, r.member, str(r.id), str(r.deleted_status_id)) for r in scan.posts.collect()) == sorted(
        (a, m, str(p.get("id")), "1" if "delete" in p else "None") for a, m, p in POSTS)
    assert [tuple(r) for r in scan.rejected.collect()] == [("postdump-2025-07-02.tar", "2025/07/02/08/30.json.bz2", CUT_OFF)]
    assert [r.archive for r in scan.missing.collect()] == ["postdump-2025-08-01.tar"]


def test_json_captures(spark, tmp_path):
    """Arrays in any layout; files that are not one complete array are reported."""
    record = {"id": "1", "user_name": "A", "text": "two\nlines \u2028 é 😀 \"q\" \\ ]", "followers_count": 5, "retweets": None, "is_retweet": True}
    good = {"indented.json": json.dumps([record, record], indent=4), "raw/one_line.json": " \n" + json.dumps([record], ensure_ascii=False) + "\n",
            "none.json": "[]", "other.json": json.dumps([{"id": 7, "more": [1]}, 3, None])}
    bad = {"cut.json": good["indented.json"][:-3], "object.json": json.dumps(record), "two.json": "[] []", "after.json": "[] x", "empty.json": " \n"}
    for name, text in (good | bad).items():
        path = tmp_path / "captures" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    scan = R.read_captures(spark, str(tmp_path / "captures"))
    rows = [tuple(r) for r in scan.records.collect()]
    want = ("1", "A", None, None, 5, record["text"], None, None, True)
    assert rows.count(want) == 3 and len(rows) == 6 and sum(r[0] == "7" for r in rows) == 1
    rejected = {os.path.basename(r.file): r.reason for r in scan.rejected.collect()}
    assert set(rejected) == set(bad) and rejected["empty.json"] == "empty"
