"""Token-id files: documents as flat unsigned integers with 64-bit offsets.

A training job reads token ids by memory-mapping flat files.  Each Spark
partition of the id-ordered documents becomes one *part* of three files:

* ``<part>.ids``      token ids, little-endian, 16 bits wide when the
  vocabulary fits and 32 bits otherwise, every document closed by an end id;
* ``<part>.offsets``  int64, one more than the documents: where each starts
  within the part;
* ``<part>.docs``     int64 document ids (the smallest int64 stands for null).

The manifest table has a row per part with its size and its *base*, the
number of ids in all parts before it: a prefix sum over parts, so no task
needs another's output while it writes.  File names carry the task attempt;
only parts that the manifest names count, which makes retries harmless.
"""

from __future__ import annotations

import functools
import itertools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promosift.llm.columns import row_slices
from promosift.session import checkpointed, ship_package, table, work_path
from promosift.sources.archive import filesystem

NULL_DOC = np.iinfo(np.int64).min
# Distinct words whose ids a worker remembers; as many more stay that were used shortly before.
REMEMBERED_WORDS = 500_000
PART_SCHEMA = "part int, name string, width int, docs long, ids long"
READ_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, each distinct word only once.

    The tokenizer drops white space and never matches across it, so a text's
    ids are the ids of its space-separated words in order.  Words are encoded
    by the library in batches and remembered as packed ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.marks = {m: np.array(self.tokenizer.encode(m, add_special_tokens=False).ids, f"<u{self.width}").tobytes() for m in ["", *",.!?"]}

    @staticmethod
    def _stem(word: str) -> tuple[str, str]:
        """The word in the form that is encoded, and a mark that follows it.  Letters
        and marks are encoded apart, unless lower case leaves a combining mark between
        them; ASCII letters are lower-cased here, as the tokenizer would."""
        stem, mark = (word[:-1], word[-1]) if word[-1] in ",.!?" and word[:-1].lower().isalpha() else (word, "")
        return (stem.lower() if stem.isascii() else stem), mark

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        words = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {"": b""}, self.known
        unseen = set().union(*words).difference(self.known)
        self.known.update((w, self.older[w]) for w in unseen & self.older.keys())
        new = {w: self._stem(w) for w in unseen.difference(self.known)}
        stems = list({stem for stem, _ in new.values()}.difference(self.known))
        for encoding, stem in zip(self.tokenizer.encode_batch_fast(stems, add_special_tokens=False), stems):
            self.known[stem] = np.array(encoding.ids, f"<u{self.width}").tobytes()
        for word, (stem, mark) in new.items():
            self.known[word] = self.known[stem] + self.marks[mark]
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@functools.lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a worker process, kept with the words it knows for later tasks."""
    return WordEncoder(path)


def _write_parts(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        task, encode = TaskContext.get(), word_encoder(tokenizer)
        end = np.array([end_id], f"<u{encode.width}").tobytes()
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}"
        fs, root = filesystem(folder)
        offsets, docs = [np.zeros(1, np.int64)], []
        with fs.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in itertools.chain([first], batches):
                texts, ids = batch.column("text"), batch.column("doc_id").fill_null(NULL_DOC)
                for a, b in row_slices(texts):
                    packed = [p + end for p in encode(texts[a:b].to_pylist())]
                    out.write(b"".join(packed))
                    sizes = np.fromiter(map(len, packed), np.int64, b - a) // encode.width
                    offsets.append(offsets[-1][-1] + np.cumsum(sizes))
                docs.append(ids.to_numpy())
        offsets, docs = np.concatenate(offsets), np.concatenate(docs)
        for kind, values in (("offsets", offsets), ("docs", docs)):
            with fs.open_output_stream(f"{root}/{name}.{kind}") as out:
                out.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([task.partitionId()], pa.int32()), "name": [name],
            "width": pa.array([encode.width], pa.int32()), "docs": [len(docs)], "ids": [int(offsets[-1])],
        })

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      parts: int | None = None) -> DataFrame:
    """Write ``doc_id`` and ``text`` of ``docs`` as token-id parts; returns the manifest.

    Documents are laid out in ascending ``doc_id`` order, nulls first; rows
    that share an id follow the order of their texts.  Null and empty texts
    hold the end id only.  An empty table writes nothing and gives an empty
    manifest.  The manifest has columns part, name, width, docs, ids, base.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fs, root = filesystem(folder)
    fs.create_dir(root, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    written = checkpointed(ordered.mapInArrow(_write_parts(folder, tokenizer, end_id), PART_SCHEMA))
    sizes = written.select("part", "ids").orderBy("part").collect()  # one row a partition
    base = list(itertools.accumulate((r.ids for r in sizes), initial=0))
    bases = spark.createDataFrame([(r.part, b) for r, b in zip(sizes, base)], "part int, base long")
    return written.join(F.broadcast(bases), "part")


def _mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file as an array: memory-mapped where the folder is mounted, else read whole."""
    fs, root = filesystem(folder)
    path = f"{root}/{name}"
    if fs.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if fs.type_name == "local":
        return np.memmap(path, dtype, "r")
    with fs.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)


def _read_parts(folder: str, rows: int = 20_000):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in itertools.chain.from_iterable(b.to_pylist() for b in batches):
            ids = _mapped(folder, f"{part['name']}.ids", f"<u{part['width']}")
            offsets = _mapped(folder, f"{part['name']}.offsets", "<i8")
            docs = _mapped(folder, f"{part['name']}.docs", "<i8")
            for a in range(0, len(docs), rows):
                at = offsets[a:a + rows + 1]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(docs[a:a + rows], pa.int64(), mask=np.asarray(docs[a:a + rows]) == NULL_DOC),
                    "start": pa.array(at[:-1] + part["base"], pa.int64()),
                    "n_tokens": pa.array(np.diff(at), pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[i:j].astype("<u4")) for i, j in zip(at[:-1], at[1:])], pa.int64()),
                })

    return read


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Documents as the files hold them: id, global start, number of ids (the end
    id included) and the CRC-32 of the ids as little-endian 32-bit integers."""
    parts = manifest.repartition(max(1, int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "part")
    return parts.mapInArrow(_read_parts(folder), READ_SCHEMA)


def documents_token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document of ``root`` written as token-id files and read back from them."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = work_path(spark, f"token-files-{uuid.uuid4().hex[:6]}")
    manifest = write_token_files(table(spark, root, "documents"), folder, tokenizer, end_id=1)
    return read_token_files(manifest, folder)
