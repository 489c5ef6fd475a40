"""Session helpers: UTC time zone, a shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows, and of value bytes, a dimension table may have
# before it is broadcast.  Above either the join is left to a shuffle
# (sort-merge) join.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 128 << 20


def ensure_utc(spark: SparkSession) -> None:
    """All derived dates, hours and display strings are in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; it is never replaced.
    When it is unset and the session is local (tests, a laptop), a fresh
    temporary folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage"
        )
    local = tempfile.mkdtemp(prefix="promosift-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return sc.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The folder for tables that later runs go on with.

    ``shared_dir`` may be a part of ``spark.checkpoint.dir`` that Spark made for
    this application only; this is the folder named in the setting itself.
    """
    own = shared_dir(spark)
    return (spark.conf.get("spark.checkpoint.dir", None) or own).rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows``
    rows and at most ``max_bytes`` bytes of values.

    One pass over at most ``max_rows + 1`` rows counts them and sums the
    length of every value as text, so the check stays cheap even when the
    table turns out to be large; a large table is returned unhinted and the
    join falls back to a shuffle join.
    """
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(8) for c in df.columns),
               F.lit(0))
    n, total = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(size)).first()
    return F.broadcast(df) if n <= max_rows and (total or 0) <= max_bytes else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small dimension table to the driver, refusing unbounded input."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it cannot be inlined")
    return rows


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from folder ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``promosift`` importable in Python workers (once per application).

    Jobs with pandas UDFs run library code on executors; the package is
    zipped in memory, written to the shared folder and added with
    ``addPyFile``, so executors get the same code the driver runs.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = f"{work_path(spark, 'code')}.zip"
    from promosift.sources.archive import filesystem

    fsys, path = filesystem(target)
    fsys.create_dir(os.path.dirname(path), recursive=True)
    with fsys.open_output_stream(path) as out:
        out.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
