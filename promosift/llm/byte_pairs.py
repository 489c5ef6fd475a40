"""Byte-level BPE encoding and decoding with public rank files.

A text is split into pieces by a fixed pattern and each piece is encoded by
itself, so every distinct piece needs encoding only once.  Encoding folds the
ranked merges over a piece's bytes with Spark's higher-order functions: the
neighbours whose joined bytes have the lowest rank merge first, until no
neighbours form a token.  Ranks are held in a map of one-row size.

The work runs in one pass without shuffling documents.  Blocks of documents
are split into pieces; the block's distinct pieces are encoded; and documents
are put together again.  Frequent pieces are encoded once, up front, and
shared; which pieces those are changes the speed and never a result.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promosift.llm.columns import bounded_batches, row_slices, text_buffer
from promosift.llm.repeated_spans import Fingerprints
from promosift.session import checkpointed, ship_package, table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 1 << 20
# Frequent pieces come from about this many bytes of text, and are at most this many.
SAMPLE_BYTES = 192 << 20
SHARED_PIECES = 1_000_000
MERGED_PIECES = 1 << 20  # pieces that a task holds while it counts
PACKS = 96  # rows that the frequent pieces are encoded in
# Folding copies the piece at each merge; longer ones go to the library instead.
LONGEST_FOLD = 400

_BUCKETS = 1 << 16
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_kinds: np.ndarray | None = None


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (base64 token and rank on each line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def _kind_of_characters() -> np.ndarray:
    global _kinds
    if _kinds is None:
        letter = {"L": _LETTER, "N": _NUMBER}
        _kinds = np.array([letter.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
        _kinds[_WHITE_SPACE] = _SPACE
    return _kinds


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every match of ``PATTERN`` in the documents' bytes, with a last
    entry for the end of the data, and each document's first piece.

    Follows the pattern's effect on runs of equal character kinds: a space
    before a run belongs to it; the last of several white-space characters
    before other text stands apart; an apostrophe that starts a piece takes
    one of the endings s, t, re, ve, m, ll, d with it.
    """
    place = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(chars)
    kind = _kind_of_characters()[chars]
    first = np.zeros(n + 4, bool)  # first character of a document
    first[np.searchsorted(place, offsets)] = True
    change = first[:n].copy()
    change[1:] |= kind[1:] != kind[:-1]
    space = kind == _SPACE
    before_text = np.zeros(n, bool)  # white space right before other text of its document
    before_text[:-1] = space[:-1] & ~space[1:] & ~first[1:n]
    after_blank = np.zeros(n, bool)
    after_blank[1:] = (chars[:-1] == 32) & ~first[1:n]
    start = np.append(np.where(space, change | before_text, change & ~after_blank), np.ones(1, bool))
    marks = np.flatnonzero((chars == 39) & start[:-1] & change)
    if len(marks):
        after = np.concatenate([chars, np.zeros(3, np.uint32)])
        one, two = after[marks + 1], after[marks + 2]
        inside, inside2 = ~first[marks + 1], ~first[marks + 1] & ~first[marks + 2]
        short = inside & np.isin(one, [ord(c) for c in "stmd"])
        long = inside2 & ((np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l"))))
        start[marks[short | long] + 1] = False
        start[marks[short] + 2] = True
        start[marks[long] + 3] = True
    starts = place[start]
    return starts, np.searchsorted(starts, offsets)


def rank_table(spark: SparkSession, ranks: dict[bytes, int]) -> DataFrame:
    """One row with ``ranks``: the rank of each token's hash, in buckets by its last bits."""
    buckets: list[dict[int, int]] = [{} for _ in range(_BUCKETS)]
    for token, rank in ranks.items():
        h = xxhash.xxh64_intdigest(token, 42)  # Spark's xxhash64
        buckets[h % _BUCKETS][h - (1 << 64) if h >> 63 else h] = rank
    return spark.createDataFrame([(buckets,)], "ranks array<map<bigint,int>>")


def _rank(start: str, stop: str) -> str:
    """SQL for the rank of the bytes of ``p`` from ``start`` to ``stop``; null if no token."""
    h = f"xxhash64(substring(p, {start} + 1, {stop} - {start}))"
    return f"element_at(ranks[CAST({h} & {_BUCKETS - 1} AS int)], {h})"


# cuts: where tokens start, and the piece's end.  pairs: rank of each two neighbours
# joined; a merge at the end leaves one null more there, which never merges.
_MERGE = f"""transform(array(CAST(array_position(t.pairs, array_min(t.pairs)) AS int)), i -> IF(i IS NULL, t, named_struct(
        'cuts', concat(slice(t.cuts, 1, i), slice(t.cuts, i + 2, 1000)),
        'pairs', CASE WHEN i = 1 THEN concat(array({_rank('0', 'get(t.cuts, 3)')}), slice(t.pairs, 3, 1000))
            ELSE concat(slice(t.pairs, 1, i - 2), array({_rank('t.cuts[i - 2]', 't.cuts[i + 1]')}, {_rank('t.cuts[i - 1]', 'get(t.cuts, i + 2)')}),
                slice(t.pairs, i + 2, 1000)) END)))[0]"""
_FOLD = f"""IF({_rank('0', 'octet_length(p)')} IS NOT NULL, array({_rank('0', 'octet_length(p)')}),
    aggregate(sequence(2, octet_length(p)),
        named_struct('cuts', sequence(0, octet_length(p)),
            'pairs', transform(sequence(0, octet_length(p) - 2), i -> {_rank('i', 'i + 2')})),
        (t, step) -> {_MERGE},
        t -> transform(slice(t.cuts, 1, size(t.cuts) - 1), (a, i) -> {_rank('a', 't.cuts[i + 1]')})))"""


def encode_pieces(rows: DataFrame, pieces: str, ranks: DataFrame) -> DataFrame:
    """``rows`` with the binary pieces of array column ``pieces`` as arrays of token ids."""
    columns = [F.expr(f"transform({pieces}, p -> {_FOLD})").alias(pieces) if c == pieces else F.col(c) for c in rows.columns]
    return rows.crossJoin(F.broadcast(ranks)).select(*columns)  # the rank table has one row


def _distinct_pieces(data: np.ndarray, offsets: np.ndarray):
    """Fingerprint, start and end of each distinct piece, each piece's place among
    them, how often each occurs, and each document's first piece."""
    starts, at = split_pieces(data, offsets)
    prints = Fingerprints(data)(starts[:-1], starts[1:])
    keys, first, place, counts = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
    return keys, starts[first], starts[first + 1], place, counts, at


def _binary(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    raw = data.tobytes()
    return pa.array([raw[a:b] for a, b in zip(start.tolist(), stop.tolist())], pa.binary())


def _merged_counts(counted: list[tuple[np.ndarray, pa.Array, np.ndarray]]) -> pa.RecordBatch:
    keys, counts = (np.concatenate([c[k] for c in counted]) for k in (0, 2))
    keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
    pieces = pa.concat_arrays([c[1] for c in counted]).take(pa.array(first))
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pieces, pa.array(np.bincount(place, counts).astype(np.int64))], ["key", "piece", "n"])


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pieces and their counts, merged over blocks before they are shuffled."""
    counted, held = [], 0
    for batch in batches:
        for a, b in row_slices(batch.column("text"), BLOCK_BYTES):
            data, offsets = text_buffer(batch.column("text")[a:b])
            if len(data):
                keys, start, stop, _, counts, _ = _distinct_pieces(data, offsets)
                use = stop - start <= LONGEST_FOLD
                counted.append((keys[use], _binary(data, start[use], stop[use]), counts[use]))
                held += len(counted[-1][0])
                if held > MERGED_PIECES:
                    yield _merged_counts(counted)
                    counted, held = [], 0
    if counted:
        yield _merged_counts(counted)


def _gather(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that start at ``begin`` and have ``size`` entries, end to end."""
    ends = np.cumsum(size)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - size), size)]


class SharedPieces:
    """Encoded frequent pieces: sorted fingerprints, and their ids end to end."""

    def __init__(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = _gather(ids.astype(np.int32), (np.cumsum(sizes) - sizes)[order], sizes[order])
        self.offsets = np.concatenate([[0], np.cumsum(sizes[order])])


def frequent_pieces(docs: DataFrame, ranks: DataFrame) -> SharedPieces:
    """The most frequent pieces of a sample of ``docs`` (about ``SAMPLE_BYTES``), encoded.

    Pieces that the sample holds only once are left to the blocks they occur in.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) <= (1 << 20) * min(1.0, SAMPLE_BYTES / max(total, 1))
    counted = docs.where(share).select("text").mapInArrow(_count_pieces, "key long, piece binary, n long")
    top = counted.groupBy("key").agg(F.first("piece").alias("piece"), F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "key").limit(SHARED_PIECES)
    # Many pieces a row: the join below copies the rank table into every row.
    packed = checkpointed(top.groupBy(F.pmod("key", F.lit(PACKS)).alias("pack")).agg(
        F.collect_list("key").alias("keys"), F.collect_list("piece").alias("ids")))
    found = encode_pieces(packed.select("keys", "ids").repartition(PACKS), "ids", ranks).toArrow()
    keys, ids = (found[c].combine_chunks().flatten() for c in ("keys", "ids"))
    return SharedPieces(keys.to_numpy().astype(np.int64).view(np.uint64), ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(np.int64))


def _blocks(shared):
    """Blocks of documents: each piece as a number, and the pieces that are not shared."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for a, b in row_slices(batch.column("text"), BLOCK_BYTES):
                data, offsets = text_buffer(batch.column("text")[a:b])
                codes, at, rare = np.zeros(0, np.uint32), np.zeros(b - a + 1, np.int64), pa.array([], pa.binary())
                if len(data):
                    keys, start, stop, place, _, at = _distinct_pieces(data, offsets)
                    code = np.searchsorted(table.keys, keys)
                    new = np.ones(len(keys), bool)
                    if len(table.keys):
                        new = table.keys[np.minimum(code, len(table.keys) - 1)] != keys
                    code[new] = len(table.keys) + np.arange(new.sum())
                    codes, rare = code.astype(np.uint32)[place], _binary(data, start[new], stop[new])
                short = pa.array([None if len(x) > LONGEST_FOLD else x for x in rare.to_pylist()], pa.binary())
                long = pa.array([x if len(x) > LONGEST_FOLD else None for x in rare.to_pylist()], pa.binary())
                one = lambda x: pa.ListArray.from_arrays([0, len(x)], x)
                yield pa.RecordBatch.from_arrays(
                    [one(batch.column("doc_id")[a:b]), pa.array([at.astype(np.int64).tobytes()]), pa.array([codes.tobytes()]), one(short), one(long)],
                    ["doc_id", "first", "codes", "ids", "long"])

    return blocks


def _documents(shared, ranks: dict[bytes, int]):
    """Documents put together from their pieces' ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, library = shared.value, None
        for batch in batches:
            for block in range(batch.num_rows):
                first, codes = (np.frombuffer(batch.column(c)[block].as_py(), t) for c, t in (("first", np.int64), ("codes", np.uint32)))
                own = batch.column("ids")[block].values
                sizes = own.value_lengths().fill_null(0).to_numpy().astype(np.int64)
                ids = np.concatenate([table.ids, own.flatten().to_numpy().astype(np.int32)])
                begin = np.concatenate([table.offsets[:-1], len(table.ids) + np.cumsum(sizes) - sizes])
                size = np.concatenate([np.diff(table.offsets), sizes])
                for k, piece in enumerate(batch.column("long")[block].as_py()):
                    if piece is not None:
                        if library is None:
                            import tiktoken

                            library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
                        found = np.array(library.encode_ordinary(piece.decode()), np.int32)
                        begin[len(table.keys) + k], size[len(table.keys) + k] = len(ids), len(found)
                        ids = np.concatenate([ids, found])
                encoded = []
                for a, b in zip(first[:-1], first[1:]):
                    encoded.append(_gather(ids, begin[codes[a:b]], size[codes[a:b]]).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[block].values, pa.array(encoded, pa.binary())], ["doc_id", "ids"])

    return documents


def _encoded_blocks(docs: DataFrame, ranks: dict[bytes, int]):
    """Blocks of documents with encoded pieces, and the step that puts the documents together."""
    spark = docs.sparkSession
    ship_package(spark)
    bounded_batches(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lookup = rank_table(spark, ranks)
    shared = spark.sparkContext.broadcast(frequent_pieces(rows, lookup))  # SHARED_PIECES at most
    blocks = rows.mapInArrow(_blocks(shared), "doc_id array<long>, first binary, codes binary, ids array<binary>, long array<binary>")
    return encode_pieces(blocks, "ids", lookup), _documents(shared, ranks)


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and ``ids`` of every row: the text's token ids as little-endian unsigned
    32-bit integers.  Null and empty texts have none.  Repeated rows give repeated
    results; columns besides doc_id and text are ignored."""
    blocks, documents = _encoded_blocks(docs, ranks)
    return blocks.mapInArrow(documents, "doc_id long, ids binary")


def _decoded(ranks: dict[bytes, int]):
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return decoded


_DECODED = "doc_id long, ids binary, decoded binary"


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of its token ids, one after the other."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoded(ranks), _DECODED)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of their decoding.

    Documents are decoded by the worker that put their ids together, so a task
    keeps one Python worker less.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    blocks, documents = _encoded_blocks(docs, ranks)
    decoded = _decoded(ranks)
    return blocks.mapInArrow(lambda batches: decoded(documents(batches)), _DECODED).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every document of ``root``, encoded and decoded."""
    return encode_documents(table(spark, root, "documents"))
