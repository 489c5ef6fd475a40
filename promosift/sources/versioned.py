"""Tables that last between runs and change in one step.

A ``VersionedTable`` is a folder of Parquet folders and of small commit files.
Commit ``n`` names the Parquet folders that make up version ``n``; the commit
with the largest number is the current version.  A run writes its rows to a new
folder first and commits last, by renaming one file.  So readers see the old
rows or the new ones, never a mix, and a run that dies leaves the table as it
was.  Two runs that write at once can't both commit the same number on storage
whose rename refuses to overwrite (HDFS); elsewhere let one run write at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "_commits"


class VersionedTable:
    """The table at ``path`` (any storage Spark can reach) with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _path(self, *names: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *names]))

    def _files(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> int:
        """Number of the current version; 0 for a table never written."""
        fs, folder = self._files(), self._path(_COMMITS)
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(n.removesuffix(".json")) for n in names if n[0].isdigit()), default=0)

    def commit_info(self, version: int | None = None) -> dict:
        """Folders, number of rows and digest of a version (default: the current one)."""
        version = self.version() if version is None else version
        if not version:
            return {"folders": [], "rows": 0, "digest": "0"}
        stream = self._files().open(self._path(_COMMITS, f"{version:020d}.json"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version (default: the current one)."""
        folders = self.commit_info(version)["folders"]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])

    def replace(self, rows: DataFrame) -> bool:
        """Make ``rows`` the whole table; False, and no new version, if it holds just these rows already.

        ``rows`` may be derived from the table itself.
        """
        return self._write(rows, append=False)

    def append(self, rows: DataFrame) -> bool:
        """Add ``rows`` without rewriting the others; False, and no new version, if there are none."""
        return self._write(rows, append=True)

    def update(self, change: Callable[[DataFrame], DataFrame]) -> bool:
        """Replace the rows by what ``change`` makes of them."""
        return self.replace(change(self.read()))

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """Parquet folders that none of the last versions needs, nor any later one.

        Nothing here deletes them: a slow reader may still be at work on one.
        """
        last = self.version()
        needed = {f for v in range(max(1, last - keep_versions + 1), last + 1) for f in self.commit_info(v)["folders"]}
        past = {f for v in range(1, last + 1) for f in self.commit_info(v)["folders"]}
        return sorted(past - needed)

    def _write(self, rows: DataFrame, append: bool) -> bool:
        version = self.version()
        now = self.commit_info(version)
        names = [f.name for f in self.schema.fields]
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        # Sums don't depend on the order of rows; a null differs from a missing value before it.
        each = F.xxhash64(*names, *[F.col(n).isNull() for n in names]).cast("decimal(28,0)")
        seen, folder = Observation(), f"rows-{uuid.uuid4().hex}"
        rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.sum(each).alias("digest")).write.parquet(f"{self.path}/{folder}")
        count, digest = seen.get.get("rows") or 0, int(seen.get.get("digest") or 0)
        if append:
            changed = count > 0
            new = {"folders": [*now["folders"], folder], "rows": now["rows"] + count, "digest": str(int(now["digest"]) + digest)}
        else:
            changed = not version or (count, str(digest)) != (now["rows"], now["digest"])
            new = {"folders": [folder], "rows": count, "digest": str(digest)}
        if changed:
            self._commit(version + 1, new)
        else:
            self._files().delete(self._path(folder), True)  # written above, and part of no version
        return changed

    def _commit(self, version: int, info: dict) -> None:
        fs = self._files()
        draft, final = self._path(_COMMITS, f"draft-{uuid.uuid4().hex}"), self._path(_COMMITS, f"{version:020d}.json")
        fs.mkdirs(self._path(_COMMITS))
        out = fs.create(draft, False)
        out.write(json.dumps(info).encode())
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            fs.delete(draft, False)
            raise RuntimeError(f"another run changed {self.path}; its rows stand, run again on them")
