"""Reading the post archive: daily tar files and the JSON lines inside them.

Layout: each daily archive ``<name>.tar`` unpacks to members
``YYYY/MM/DD/HH/MM.json.bz2`` holding one JSON post per line.  Unpacked
archives sit under a root folder as ``<root>/<archive>/<member>``.

* ``read_json_archive`` reads unpacked lines with a fixed nested schema (no
  inference pass), keeps lines that are not JSON in ``_corrupt_record`` and
  takes ``archive`` and ``member`` from each file's path.  ``months`` turns
  into path globs, so only the chosen months' folders are listed and read.
* ``scan_tar_archives`` expands tar files named in a manifest without
  unpacking them first: archives are indexed, then their members are spread
  over tasks, and each task decompresses its members in bounded chunks.
"""

from __future__ import annotations

import bz2
import posixpath
import tarfile
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promosift.schemas import POST_FIELDS, RAW_JSON_LINE, RAW_POST_COLUMNS
from promosift.session import checkpointed, ship_package

CORRUPT = "_corrupt_record"
# archive folder, then a member path YYYY/MM/DD/HH/<file>.
_PATH = r"([^/]+)/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+)$"


def _month_globs(root: str, months) -> list[str]:
    """Month folders ``<root>/<archive>/YYYY/MM`` to list; files below them are
    found by recursive listing, which is far cheaper than globbing every
    day and hour folder level."""
    if months is None:
        return [root]
    globs = []
    for m in months:
        year, month = (m if isinstance(m, tuple) else ("*", m))
        y = "*" if year == "*" else f"{int(year):04d}"
        globs.append(f"{root}/*/{y}/{int(month):02d}")
    return globs


def read_json_archive(spark: SparkSession, root: str, months=None) -> DataFrame:
    """Archived lines as raw post rows plus ``_corrupt_record``.

    ``months`` is None for every month, or a list of month numbers or
    ``(year, month)`` pairs naming archive folders.  A delete notice's
    ``delete.status.id`` becomes ``deleted_status_id``.
    """
    schema = T.StructType(list(RAW_JSON_LINE.fields) + [T.StructField(CORRUPT, T.StringType())])
    lines = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json*")
        .json(_month_globs(root, months))
    )
    path = F.col("_metadata.file_path")
    post_cols = [f.name for f in POST_FIELDS]
    return lines.select(
        F.regexp_extract(path, _PATH, 1).alias("archive"),
        F.regexp_extract(path, _PATH, 2).alias("member"),
        *[F.col(c) for c in post_cols if c != "timestamp_ms"],
        F.coalesce(F.col("timestamp_ms"), F.col("delete.timestamp_ms")).alias("timestamp_ms"),
        F.col("delete.status.id").alias("deleted_status_id"),
        F.col(CORRUPT),
    ).select(*RAW_POST_COLUMNS, CORRUPT)


def manifest_names(manifest: DataFrame, line: str = "line") -> DataFrame:
    """Archive names of a manifest: trimmed of spaces, tabs and line breaks,
    blank lines skipped, each name once."""
    names = manifest.select(F.regexp_replace(line, r"^[ \t\r\n]+|[ \t\r\n]+$", "").alias("archive"))
    return names.where(F.col("archive") != "").distinct()


TAR_LINE = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Lines handed to Spark per Arrow batch while a tar is streamed.
TAR_BATCH_LINES = 10_000


def filesystem(uri: str):
    """The pyarrow file system and path for a folder URI (local, HDFS, S3, ...)."""
    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


_CHUNK = 1 << 20


def _member_lines(fileobj, compressed: bool) -> Iterator[str]:
    """Lines of one member read in 1 MiB chunks; bz2 is decompressed
    incrementally (several concatenated streams allowed)."""
    dec = bz2.BZ2Decompressor() if compressed else None
    tail = b""
    while True:
        chunk = fileobj.read(_CHUNK)
        if not chunk:
            break
        if dec is not None:
            out = []
            while chunk:
                out.append(dec.decompress(chunk))
                if dec.eof:
                    chunk, dec = dec.unused_data, bz2.BZ2Decompressor()
                else:
                    chunk = b""
            chunk = b"".join(out)
        parts = (tail + chunk).split(b"\n")
        tail = parts.pop()
        for p in parts:
            yield p.decode("utf-8", errors="replace")
    if tail:
        yield tail.decode("utf-8", errors="replace")


TAR_MEMBER = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("size", T.LongType()),
])


# Bytes of members that one task expands; compressed posts grow about tenfold.
TASK_BYTES = 64 << 20


def _index(folder: str):
    """Per archive, the member names with the byte offset and size of their data;
    one row with a null member for an archive that is missing.

    A plain tar is walked header by header, seeking over member data, so the
    index costs one 512-byte read per member whatever the archive's size.
    """
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        fsys, base = filesystem(folder)
        for names in batches:
            for name in names["archive"]:
                path = posixpath.join(base, name)
                if fsys.get_file_info(path).type != pafs.FileType.File:
                    yield pd.DataFrame({"archive": [name], "member": [None], "offset": [0], "size": [0]})
                    continue
                rows = {"archive": [], "member": [], "offset": [], "size": []}
                with fsys.open_input_file(path) as f, tarfile.open(fileobj=f, mode="r:") as tar:
                    for info in tar:
                        if info.isfile():
                            rows["archive"].append(name)
                            rows["member"].append(info.name)
                            rows["offset"].append(info.offset_data)
                            rows["size"].append(info.size)
                yield pd.DataFrame(rows)

    return index


class _Slice:
    """A read-only window of ``size`` bytes starting at ``offset`` of a file."""

    def __init__(self, f, offset: int, size: int):
        f.seek(offset)
        self.f, self.left = f, size

    def read(self, n: int) -> bytes:
        if self.left <= 0:
            return b""
        data = self.f.read(min(n, self.left))
        self.left -= len(data)
        return data


def _read_members(folder: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fsys, base = filesystem(folder)
        for members in batches:
            buf = {"archive": [], "member": [], "line": []}
            for name, member, offset, size in members.itertuples(index=False):
                with fsys.open_input_file(posixpath.join(base, name)) as f:
                    for text in _member_lines(_Slice(f, offset, size), member.endswith(".bz2")):
                        buf["archive"].append(name)
                        buf["member"].append(member)
                        buf["line"].append(text)
                        if len(buf["line"]) >= TAR_BATCH_LINES:
                            yield pd.DataFrame(buf)
                            buf = {"archive": [], "member": [], "line": []}
            if buf["line"]:
                yield pd.DataFrame(buf)

    return read


def tar_members(manifest: DataFrame, folder: str, tasks: int | None = None) -> DataFrame:
    """archive, member, offset, size for every member of the archives a manifest names;
    an archive without a tar file has one row whose member is null."""
    spark = manifest.sparkSession
    ship_package(spark)
    n = tasks or spark.sparkContext.defaultParallelism
    return manifest_names(manifest).repartition(n).mapInPandas(_index(folder), TAR_MEMBER)


def _expanded(members: DataFrame, folder: str, tasks: int | None) -> DataFrame:
    size = members.agg(F.sum("size")).first()[0] or 0
    n = tasks or max(members.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    return members.where("member is not null").repartition(n).mapInPandas(_read_members(folder), TAR_LINE)


def scan_tar_archives(manifest: DataFrame, folder: str, tasks: int | None = None) -> DataFrame:
    """One row per JSON line of every archive the manifest names: archive, member, line.

    Two stages, so one very large archive never lands on a single task:
    the archives are indexed (member offsets and sizes), then the members
    are spread round-robin over ``tasks`` partitions (default: one for each
    ``TASK_BYTES``, and one a core at least) and each task seeks to its members
    and decompresses them in bounded chunks.  Archives named but absent give no
    rows; ``scan_tar_posts`` lists them.
    """
    return _expanded(checkpointed(tar_members(manifest, folder, tasks)), folder, tasks)


@dataclass
class TarScan:
    """``posts`` as raw post rows; ``rejected`` lines that are not JSON, with archive, member
    and line; and the ``missing`` archives that the manifest lists."""

    posts: DataFrame
    rejected: DataFrame
    missing: DataFrame


def scan_tar_posts(manifest: DataFrame, folder: str, tasks: int | None = None) -> TarScan:
    """Every line of the archives a manifest names, parsed with the fixed schema.

    The archives are indexed once, and expanded once as long as only the posts
    are used; ``rejected`` expands them again, as broken lines are rare and a
    copy of all posts is not.
    """
    members = checkpointed(tar_members(manifest, folder, tasks))
    parsed = parse_lines(_expanded(members, folder, tasks))
    return TarScan(parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT),
                   parsed.where(F.col(CORRUPT).isNotNull()).select("archive", "member", F.col(CORRUPT).alias("line")),
                   members.where("member is null").select("archive"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Tar lines parsed into raw post rows with the same schema as the JSON scan."""
    schema = T.StructType([*RAW_JSON_LINE.fields, T.StructField(CORRUPT, T.StringType())])
    parsed = lines.select("archive", "member", "line", F.from_json("line", schema, {"columnNameOfCorruptRecord": CORRUPT}).alias("p"))
    post_cols = [f.name for f in POST_FIELDS]
    return parsed.select(
        "archive", "member",
        *[F.col(f"p.{c}").alias(c) for c in post_cols if c != "timestamp_ms"],
        F.coalesce(F.col("p.timestamp_ms"), F.col("p.delete.timestamp_ms")).alias("timestamp_ms"),
        F.col("p.delete.status.id").alias("deleted_status_id"),
        F.when(F.col("p").isNull(), F.col("line")).otherwise(F.col(f"p.{CORRUPT}")).alias(CORRUPT),
    ).select(*RAW_POST_COLUMNS, CORRUPT)
