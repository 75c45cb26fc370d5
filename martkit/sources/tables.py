"""Stored tables that are replaced by writing a new version beside the old one.

A table is a folder holding numbered version folders (``v=00000001``...). A write goes to the
next version and Spark's job commit adds ``_SUCCESS`` only when every task succeeded; readers
always take the highest committed version. A failed or interrupted write therefore leaves the
previous contents in place, and a table being read is never overwritten in place (Spark
refuses, or deletes the input, when a job overwrites the path it reads).

Appends add files to the current version, so rows already loaded are never rewritten.
Old versions are kept; they double as a history of every refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="
CODEC = "zstd"  # halves hexadecimal keys, which Spark's default codec leaves as they are


class TableStore:
    """Named tables under one root folder (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file-system helpers -------------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def _committed_versions(self, name: str) -> list[int]:
        fs, hpath = self._fs(self.path(name))
        if not fs.exists(hpath):
            return []
        versions = []
        for status in fs.listStatus(hpath):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith(_VERSION_PREFIX):
                if fs.exists(status.getPath().suffix("/_SUCCESS")):
                    versions.append(int(leaf[len(_VERSION_PREFIX):]))
        return sorted(versions)

    def _all_versions(self, name: str) -> list[int]:
        fs, hpath = self._fs(self.path(name))
        if not fs.exists(hpath):
            return []
        return sorted(int(s.getPath().getName()[len(_VERSION_PREFIX):])
                      for s in fs.listStatus(hpath)
                      if s.isDirectory() and s.getPath().getName().startswith(_VERSION_PREFIX))

    # -- public API ----------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version_path(self, name: str, version: int) -> str:
        return f"{self.path(name)}/{_VERSION_PREFIX}{version:08d}"

    def current_version(self, name: str) -> int | None:
        versions = self._committed_versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame | None:
        """The current contents, or None when the table was never written."""
        version = self.current_version(name)
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(name, version))

    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Replace the table: write a new version; it becomes current only after success."""
        existing = self._all_versions(name)
        version = (existing[-1] + 1) if existing else 1
        target = self.version_path(name, version)
        writer = df.write.mode("errorifexists").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    # -- tables in parts -------------------------------------------------------------------
    def write_parts(self, name: str, df: DataFrame, part: str, gather: bool = True) -> str:
        """Write a version that holds only some parts of a table, by the values of ``part``.

        Parts that are not in ``df`` stay as they are, in the files of the version that wrote
        them. All parts of a version become current together. ``gather`` shuffles the rows so that
        each part has few files; with few parts that is not worth the shuffle.
        """
        columns = f"{self.path(name)}/columns"
        if not self._exists(f"{columns}/_SUCCESS"):  # an empty file that keeps the columns
            df.drop(part).limit(0).write.mode("append").parquet(columns)
        # Rows of one part go to as many tasks as their size asks for.
        return self.overwrite(name, df.hint("rebalance", part) if gather else df, [part])

    def parts(self, name: str) -> list[tuple[int, str, str]]:
        """Version, value and folder of every part that was ever written, newest first."""
        found = []
        for version in reversed(self._committed_versions(name)):
            fs, hpath = self._fs(self.version_path(name, version))
            for status in fs.listStatus(hpath):
                column, _, value = status.getPath().getName().partition("=")
                if status.isDirectory() and value:
                    found.append((version, value, str(status.getPath())))
        return found

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        """The rows in folders that :meth:`parts` names; none give an empty table."""
        columns = f"{self.path(name)}/columns"
        schema = self.spark.read.parquet(columns).schema
        return self.spark.read.schema(schema).parquet(*(folders or [columns]))

    def read_parts(self, name: str, values: set[str] | None = None) -> DataFrame | None:
        """The newest files of every part, or of those in ``values``."""
        if not self.exists(name):
            return None
        newest: dict[str, str] = {}
        for _, value, folder in self.parts(name):
            if values is None or value in values:
                newest.setdefault(value, folder)
        return self.read_folders(name, list(newest.values()))

    def append(self, name: str, df: DataFrame) -> str:
        """Add rows to the current version (creating the table on first use)."""
        version = self.current_version(name)
        if version is None:
            return self.overwrite(name, df)
        target = self.version_path(name, version)
        df.write.mode("append").option("compression", CODEC).parquet(target)
        return target


def publish_view(df: DataFrame, name: str, global_view: bool = False) -> DataFrame:
    """Publish a query under ``name`` without storing rows: a temporary view for this
    session, or a global temporary view (``global_temp.<name>``) shared by the sessions of
    one application. Readers always see the current sources, as with a database view."""
    if global_view:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createOrReplaceTempView(name)
    return df
