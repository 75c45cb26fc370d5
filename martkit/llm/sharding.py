"""Contiguous shards of nearly equal bytes, cut from global prefix sums of sizes.

Rows are range-partitioned in the given order and stored with their partition. The totals of
the partitions give each one its offset, so a running sum within a partition is a global
prefix sum. Cuts at equal targets turn that sum into a shard number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import store


def shard_by_size(rows: DataFrame, size: Column, order_by: Sequence[str], shards: int,
                  partitions: int | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    A row goes to the shard in which the middle of its bytes lies, so shards differ from the
    mean by less than one row on either side. All columns are kept; pass keys and sizes alone
    when the texts need not move, and join the result. A column named ``shard`` or ``slot`` is
    replaced. Sizes that are null or negative count as 0. Repeated rows are placed one after
    the other. An empty table gives an empty result. If all sizes are 0, every row goes to
    shard 0.
    """
    rows = rows.drop("shard", "slot")
    names = rows.columns
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
                         F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("long").alias("size"),
                         F.monotonically_increasing_id().alias("tie"))
    order = [F.col(f"row.`{c}`").asc_nulls_first() for c in order_by] + [F.col("tie").asc()]
    ranged = (packed.repartitionByRange(partitions, *order) if partitions
              else packed.repartitionByRange(*order))
    placed = store(ranged.withColumn("part", F.spark_partition_id()), "shard-order")

    # One row for each partition: small at any data size, so one task may order them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
               .select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("byte_offset"),
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("row_offset"),
                       F.sum("bytes").over(Window.partitionBy()).alias("total")))
    within = Window.partitionBy("part").orderBy(*order)
    running = (placed.withColumn("upto", F.sum("size").over(
                   within.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("nth", F.row_number().over(within))
               .join(offsets, "part"))
    twice_middle = 2 * (F.col("byte_offset") + F.col("upto")) - F.col("size")
    shard = F.when(F.col("total") == 0, 0).otherwise(
        F.least(F.lit(shards - 1), F.floor(twice_middle * shards / (2 * F.col("total")))))
    cut = running.select("row", shard.cast("int").alias("shard"),
                         (F.col("row_offset") + F.col("nth") - 1).alias("position"))
    firsts = cut.groupBy("shard").agg(F.min("position").alias("first"))
    return (cut.join(firsts, "shard")
            .select(*[F.col(f"row.`{c}`").alias(c) for c in names], "shard",
                    (F.col("position") - F.col("first")).alias("slot")))


def write_shards(sharded: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write one folder for each shard, its rows in slot order within each file."""
    (sharded.repartition(F.col("shard"), F.col("slot") % files_per_shard)
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
