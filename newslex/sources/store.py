"""Versioned Parquet tables that are replaced atomically.

A store is a folder holding numbered versions (``v=<n>.<run>/<table>/``) and one
commit marker per finished version (``_commits/<n>.<run>``). A writer fills a
folder of its own and creates its marker last, so a run stopped midway leaves
the previous version current, and a rerun writes a new one beside what was left.
The folder may live on any Hadoop file system (HDFS, object stores, local).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _commits(self) -> dict[int, str]:
        """Folder names of the committed versions, by number."""
        marker_dir = self._Path(f"{self.root}/_commits")
        if not self._fs.exists(marker_dir):
            return {}
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(marker_dir))
        return {int(name.split(".")[0]): name for name in names if name[0].isdigit()}

    def current(self) -> int | None:
        """Number of the newest committed version, or None for an empty store."""
        return max(self._commits(), default=None)

    def read(self, table: str, version: int | None = None) -> DataFrame | None:
        """A table of a committed version (the current one by default)."""
        done = self._commits()
        version = max(done, default=None) if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v={done[version]}/{table}")

    def commit(self, tables: dict[str, DataFrame]) -> int:
        """Write ``tables`` as the next version and mark it committed."""
        version = (self.current() or 0) + 1
        folder = f"{version}.{uuid.uuid4().hex}"
        for name, df in tables.items():
            df.write.parquet(f"{self.root}/v={folder}/{name}")
        self._fs.create(self._Path(f"{self.root}/_commits/{folder}"), False).close()
        return version
