"""Removal of long passages that already occur earlier, byte-exact.

A byte goes when some ``MATCH_BYTES``-byte string that covers it also starts
earlier: in a document with a smaller id, or earlier in the same document.
That is the longest-previous-factor test: in suffix order, the nearest
suffixes that start earlier lie among those sharing the prefix, so a suffix
is a repeat when an earlier position stands in the same run of equal prefixes.

Suffixes are sorted group by group.  Equal strings of ``MATCH_BYTES`` bytes
have the same *anchor*, the ``ANCHOR_BYTES``-byte piece with the smallest
hash inside them, so all suffixes that could match meet under their anchor.
Neighbouring suffixes with a common anchor travel as one *stretch*:

1. Stretches are compared by hash.  A later copy of a whole stretch is
   removed; an anchor found in different stretches is looked at closer.
2. Those stretches are fetched from the texts, and their suffixes ordered by
   a 64-bit fingerprint of the first ``MATCH_BYTES`` bytes and by position.
3. Suffixes of anchors that are too frequent for one task are shuffled by
   their fingerprint instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promosift.llm.columns import release_shuffles, text_buffer
from promosift.llm.shingles import mix, powers
from promosift.session import checkpointed, ship_package, table

MATCH_BYTES = 100
ANCHOR_BYTES = 24
SEGMENT_BYTES = 1 << 20  # longer texts are cut into overlapping segments
GROUP_BYTES = 4 << 20  # stretches of one anchor that a task orders by itself
NULL_DOC = np.iinfo(np.int64).min

_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_SPAN = "doc_id long, text_hash long, start int, stop int"


class Fingerprints:
    """Hashes of any substring of a byte array in constant time."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[:-1])])

    def __call__(self, start, stop) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.down[start])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray):
    """Runs of suffixes with a common anchor: row, first and last start within the
    row (exclusive), hash of the anchor, hash of the run's bytes."""
    width = MATCH_BYTES - ANCHOR_BYTES + 1
    if len(data) < MATCH_BYTES:
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    prints = Fingerprints(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    piece = prints(at, at + ANCHOR_BYTES)
    low = np.uint64((1 << 24) - 1)
    anchor = (_sliding_min(piece & ~low | at.astype(np.uint64), width) & low).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = np.arange(len(anchor)) + MATCH_BYTES <= offsets[row + 1]
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    end = inside.copy()
    end[:-1] &= (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | ~inside[1:]
    last = np.flatnonzero(end) + 1
    return (row[first], first - offsets[row[first]], last - offsets[row[first]], mix(piece[anchor[first]]),
            prints(first, last + MATCH_BYTES - 1))


def _segments(texts: pa.Array):
    """Bytes and offsets of whole texts of up to a segment together, or of the
    overlapping segments of a longer one: first row, place in it, data, offsets."""
    data, offsets = text_buffer(texts)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + SEGMENT_BYTES, "right")) - 1)
        if b == a + 1:
            for at in range(offsets[a], max(offsets[b] - MATCH_BYTES + 1, offsets[a] + 1), SEGMENT_BYTES):
                end = min(at + SEGMENT_BYTES + MATCH_BYTES - 1, offsets[b])
                yield a, at - offsets[a], data[at:end], np.array([0, end - at])
        else:
            yield a, 0, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        a = b


def _all_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, at, data, offsets in _segments(batch.column("text")):
            row, first, last, anchor, content = stretches(data, offsets)
            row = pa.array(row + a)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), batch.column("doc_id").take(row),
                 batch.column("text_hash").take(row), pa.array((first + at).astype(np.int32)), pa.array((last + at).astype(np.int32))],
                ["anchor", "content", "doc_id", "text_hash", "start", "stop"])


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _first_of(new: np.ndarray) -> np.ndarray:
    """Index of the first row of each row's run."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def earlier_elsewhere(key: np.ndarray, doc: np.ndarray, text: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For rows sorted by (key, doc, text, start): whether the key occurs in a document
    with a smaller id, or earlier in the same text."""
    return (doc > doc[_first_of(_changes(key))]) | (start > start[_first_of(_changes(key, doc, text))])


def _compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches sorted by (anchor, content, doc_id, text_hash, start): later copies
    (``closer`` false), and what remains under anchors with several contents."""
    names = ["anchor", "content", "doc_id", "text_hash", "start", "stop"]
    held, settled = None, np.zeros(0, bool)  # rows of the last anchor that later rows depend on
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(c).to_numpy() for c in names]
        if held is not None:
            rows = [np.concatenate([h, r]) for h, r in zip(held, rows)]
        settled = np.concatenate([settled, np.zeros(batch.num_rows, bool)])
        anchor, content, doc, text, start, stop = rows
        new_anchor, new_content = _changes(anchor), _changes(anchor, content)
        group = np.cumsum(new_anchor) - 1
        several = np.bincount(group, new_content)[group] > 1
        first_content = _first_of(new_content)
        first_text = _first_of(_changes(anchor, content, doc, text))
        copy = (doc > doc[first_content]) | (start > start[first_text])
        send = ~settled & (copy | several)
        last = group == group[-1]
        keep = last & ~copy & ~several & ~settled if (last & ~copy).sum() < 10_000 else np.zeros(len(anchor), bool)
        if not keep.any() and not several[-1]:
            send |= last & ~copy & ~settled  # too many to hold: looked at closer whether needed or not
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[send]) for x in rows] + [pa.array(~copy[send])], [*names, "closer"])
        settled = settled | send
        keep[[np.flatnonzero(last)[0], first_content[-1], first_text[-1]]] = True
        held, settled = [x[keep] for x in rows], settled[keep]


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed stretch, from rows with a text and its list."""
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        lists = batch.column("wanted")
        wanted = lists.flatten()
        anchor, start, stop = (wanted.field(k).to_numpy() for k in range(3))
        row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        for a in range(0, len(row), 20_000):
            r, s, e = row[a:a + 20_000], start[a:a + 20_000], stop[a:a + 20_000]
            sizes = e - s + MATCH_BYTES - 1
            ends = np.cumsum(sizes, dtype=np.int64)
            take = np.arange(ends[-1]) + np.repeat(offsets[r] + s - (ends - sizes), sizes)
            content = pa.Array.from_buffers(pa.large_binary(), len(r), [
                None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(data[take])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[a:a + 20_000]), batch.column("doc_id").take(pa.array(r)), batch.column("text_hash").take(pa.array(r)),
                 pa.array(s), content.cast(pa.binary())], ["anchor", "doc_id", "text_hash", "start", "content"])


def _suffixes(rows: list[np.ndarray], content: pa.Array):
    """Fingerprint, document, text and start of every suffix of the given stretches."""
    data, offsets = text_buffer_of_binary(content)
    counts = np.diff(offsets) - MATCH_BYTES + 1
    ends = np.cumsum(counts)
    row = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
    at = offsets[row] + step
    return Fingerprints(data)(at, at + MATCH_BYTES), rows[0][row], rows[1][row], rows[2][row] + step


def text_buffer_of_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _spans(doc, text, start) -> list[np.ndarray]:
    """Rows sorted by (doc, text, start) as spans of consecutive starts."""
    new = _changes(doc, text) | np.concatenate([[True], np.diff(start) > 1])[:len(start)]
    first = np.flatnonzero(new)
    last = np.append(first, len(start))[1:] - 1
    return [doc[first], text[first], start[first].astype(np.int32), (start[last] + 1).astype(np.int32)]


def _order_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches with their bytes, sorted by anchor: spans of repeated suffixes.
    Suffixes of an anchor beyond ``GROUP_BYTES`` come out with their fingerprint."""
    names = ["doc_id", "text_hash", "start", "stop", "suffix"]

    def spans(t: pa.Table) -> pa.RecordBatch:
        t = t.combine_chunks()
        found = _suffixes([t[c].to_numpy() for c in ("doc_id", "text_hash", "start")], t["content"].combine_chunks())
        order = np.lexsort(found[::-1])
        found = [x[order] for x in found]
        _, doc, text, start = (x[earlier_elsewhere(*found)] for x in found)
        order = np.lexsort((start, text, doc))
        columns = [pa.array(x) for x in _spans(doc[order], text[order], start[order])]
        return pa.RecordBatch.from_arrays([*columns, pa.nulls(len(columns[0]), pa.int64())], names)

    def loose(t: pa.Table) -> Iterator[pa.RecordBatch]:
        for piece in t.to_batches(max_chunksize=5_000):
            suffix, doc, text, start = _suffixes([piece.column(c).to_numpy() for c in ("doc_id", "text_hash", "start")], piece.column("content"))
            start = start.astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, text, start, start + np.int32(1), suffix.view(np.int64))], names)

    held, frequent = None, None  # whole groups so far; an anchor whose suffixes are sent on
    for batch in batches:
        if not batch.num_rows:
            continue
        new = pa.Table.from_batches([batch])
        if frequent is not None:
            same = int(np.searchsorted(new["anchor"].to_numpy(), frequent, "right"))
            yield from loose(new[:same])
            new = new[same:]
            if not len(new):
                continue
            frequent = None
        held = new if held is None else pa.concat_tables([held, new])
        if held["content"].nbytes < GROUP_BYTES:
            continue
        anchor = held["anchor"].to_numpy()
        last = int(np.searchsorted(anchor, anchor[-1]))
        if last:
            yield spans(held[:last])
        held = held[last:]
        if held["content"].nbytes >= GROUP_BYTES:
            frequent = anchor[-1]
            yield from loose(held)
            held = None
    if held is not None and len(held):
        yield spans(held)


def _repeated_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of rows sorted by (suffix, doc_id, text_hash, start) that are not first."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(c).to_numpy() for c in ("suffix", "doc_id", "text_hash", "start")]
        n = 0 if held is None else len(held[0])
        if n:
            rows = [np.concatenate([h, r]) for h, r in zip(held, rows)]
        again = earlier_elsewhere(*rows)
        again[:n] = False
        order = np.lexsort((rows[3][again], rows[2][again], rows[1][again]))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _spans(*(r[again][order] for r in rows[1:]))],
                                         ["doc_id", "text_hash", "start", "stop"])
        firsts = sorted({int(_first_of(_changes(rows[0]))[-1]), int(_first_of(_changes(*rows[:3]))[-1])})
        held = [r[firsts] for r in rows]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's remaining bytes and what was removed."""
    for batch in batches:
        kept, sizes, removed, spans = [], [], [], []
        for text, found in zip(batch.column("text"), batch.column("spans")):
            raw = (text.as_py() or "").encode()
            parts, at, count = [], 0, 0
            if found.is_valid:
                starts, stops = (found.values.field(k).to_numpy() for k in range(2))
                order = np.argsort(starts, kind="stable")
                starts, stops = starts[order], np.maximum.accumulate(stops[order] + MATCH_BYTES - 1)
                new = np.concatenate([[True], starts[1:] > stops[:-1]])
                first = np.flatnonzero(new)
                for s, e in zip(starts[first], stops[np.append(first[1:], len(starts)) - 1]):
                    parts.append(raw[at:s])
                    at, count = e, count + 1
            parts.append(raw[at:])
            kept.append(b"".join(parts))
            sizes.append(len(raw)), removed.append(len(raw) - len(kept[-1])), spans.append(count)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["row", "kept", "n_bytes", "n_removed", "n_spans"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _cut(batches):
        digests = [hashlib.sha256(k.as_py()).hexdigest() for k in batch.column("kept")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "n_bytes", "n_removed", "n_spans")), pa.array(digests, pa.string())],
                                         ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Ranges of suffixes (doc_id, text_hash, start, stop) that repeat an earlier one.

    The bytes to remove are those from ``start`` to ``stop + MATCH_BYTES - 1``.
    Ranges may overlap.  A null id counts as the smallest; rows that share an
    id are texts of their own that don't precede each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NULL_DOC))).alias("doc_id"),
                       F.xxhash64("text").alias("text_hash"), "text").where(F.octet_length("text") >= MATCH_BYTES)
    stretch = "anchor long, content long, doc_id long, text_hash long, start int, stop int"
    order = ["anchor", "content", "doc_id", "text_hash", "start"]
    compared = checkpointed(rows.mapInArrow(_all_stretches, stretch).repartition(n, "anchor").sortWithinPartitions(*order)
                            .mapInArrow(_compare_stretches, stretch + ", closer boolean"))
    release_shuffles(spark)
    copies = compared.where("not closer").select("doc_id", "text_hash", "start", "stop")
    wanted = compared.where("closer").groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("anchor", "start", "stop")).alias("wanted"))  # bounded by the text's length
    fetched = rows.join(wanted, ["doc_id", "text_hash"]).mapInArrow(
        _fetch, "anchor long, doc_id long, text_hash long, start int, content binary")
    ordered = checkpointed(fetched.repartition(n, "anchor").sortWithinPartitions("anchor").mapInArrow(
        _order_suffixes, _SPAN + ", suffix long"))
    del fetched
    release_shuffles(spark)
    frequent = ordered.where("suffix is not null").repartition(n, "suffix").sortWithinPartitions(
        "suffix", "doc_id", "text_hash", "start").mapInArrow(_repeated_suffixes, _SPAN)
    return copies.union(ordered.where("suffix is null").drop("suffix")).union(frequent)


def _with_spans(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, with its text and its list of spans."""
    spans = repeated_spans(docs).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*rest).alias("row"), "text", F.xxhash64("text").alias("text_hash"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NULL_DOC))).alias("doc_id"))
    return rows.join(spans, ["doc_id", "text_hash"], "left").select("row", "text", "spans")


def _row_type(docs: DataFrame) -> str:
    return ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with each passage that already occurs earlier cut out of ``text``.

    Null texts become empty; texts shorter than ``MATCH_BYTES`` bytes never
    change.  A cut inside a character leaves no broken bytes: what remains of
    the character goes too.  Other columns pass through.
    """
    schema = f"row struct<{_row_type(docs)}>, kept binary, n_bytes long, n_removed long, n_spans long"
    cut = _with_spans(docs).mapInArrow(_cut, schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [k.as_py().decode("utf-8", "ignore") for k in batch.column("kept")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return cut.select("row", "kept").mapInArrow(decode, f"row struct<{_row_type(docs)}>, text string").select(
        *(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def documents_repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from every document of ``root``, with a digest of the rest."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return _with_spans(docs).mapInArrow(
        _digest, f"row struct<{_row_type(docs)}>, n_bytes long, n_removed long, n_spans long, kept_sha256 string").select(
        F.col("row.doc_id").cast("long").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")
