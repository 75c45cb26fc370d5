"""Session settings and the shared work folder used for stored tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "martkit", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    Timestamps in the sources have no zone, so the session zone only affects display; it is
    pinned to UTC so results never depend on the machine. AQE stays on so joins and
    aggregations re-plan at runtime (broadcast small sides, coalesce partitions, split skew).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a local-mode
    session without the setting gets a fresh private temporary folder, as tests need.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="martkit-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return _join(root, "martkit-work", f"{label}-{uuid.uuid4().hex[:12]}")


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


_MADE: list[str] = []


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint root and read it back.

    Cuts the lineage: later steps read the same rows even after executors are lost. The
    folder stays until ``release`` is called with the returned table, or ``release_all``.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    _MADE.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release(*tables: DataFrame) -> None:
    """Delete the folders behind tables that ``store`` returned in this process.

    Only for intermediate tables that no later action reads. Other files are left alone.
    """
    for table in tables:
        files = table.inputFiles()
        for path in [p for p in _MADE if any(p.split(":")[-1] in f for f in files)]:
            _delete(table.sparkSession, path)


def release_all(spark: SparkSession) -> None:
    """Delete every folder that ``store`` made in this process, once their results are used."""
    for path in list(_MADE):
        _delete(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _MADE.remove(path)
