"""Tables and views published in the session's catalog, so that later sessions find them by name.

Views hold SQL text and no rows. Tables are external: the catalog points to a version that a
:class:`~martkit.sources.tables.TableStore` wrote. Publishing a table again writes a new version
and moves the pointer, so readers see the old rows or the new ones, and no file is deleted. How
long names last depends on the catalog: Spark's built-in one ends with the application, a Hive
metastore keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.sources.tables import TableStore


class NameTakenError(RuntimeError):
    """Raised when a name belongs to something that was not published from here."""


class PublishedModels:
    """Publishes into schema ``schema``; tables are stored by ``store``."""

    def __init__(self, spark: SparkSession, store: TableStore, schema: str):
        self.spark, self.store, self.schema = spark, store, schema
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")

    def full_name(self, name: str) -> str:
        # With the catalog's name no temporary view can stand in for the published one.
        return f"spark_catalog.`{self.schema}`.`{name}`"

    def _kind(self, name: str) -> str | None:
        if not self.spark.catalog.tableExists(self.full_name(name)):
            return None
        return self.spark.catalog.getTable(self.full_name(name)).tableType

    def publish_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Store rows and publish them as a table that keeps them until it is published again."""
        if self._kind(name) not in (None, "EXTERNAL"):
            raise NameTakenError(f"{self.full_name(name)} is a view or a table of its own")
        return self._point_to(name, self.store.overwrite(name, rows))

    def _point_to(self, name: str, path: str) -> DataFrame:
        full = self.full_name(name)
        old = self.spark.table(full).schema if self._kind(name) else None
        stored = self.spark.read.parquet(path).schema
        if old == stored:
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        else:
            if old is not None:
                self.spark.sql(f"DROP TABLE {full}")  # an external table's files stay
            self.spark.catalog.createTable(full, path=path, source="parquet", schema=stored)
        self.spark.catalog.refreshTable(full)
        return self.spark.table(full)

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Publish SQL text as a view; it is run whenever the view is read."""
        if self._kind(name) not in (None, "VIEW"):
            raise NameTakenError(f"{self.full_name(name)} is a table")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name))

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a published table, by column name."""
        columns = self.read(name).columns
        rows.select(*columns).write.mode("append").insertInto(self.full_name(name))
