"""The row before each row of a group, also where one group holds most rows of the table.

``lag() over (partition by ...)`` sends a whole group to one task. Here the rows are sorted by
group and order over all tasks, so that a large group spans several slices. Each task hands values
from row to row; only the first row of a slice needs the last row of the slice before it, and
there is one such row for each slice.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.session import store

# Ship this module's function by value, so that executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GROUP, _ROW, _VALUE, _BEFORE, _SLICE = "_pr_group", "_pr_row", "_pr_value", "_pr_before", "_pr_slice"
_AT = "_pr_at"


def _hand_on(batches):
    """Give each row the value of the row before it, if both are in one group."""
    slice_id, seen = TaskContext.get().partitionId(), 0
    last_group, last_value = None, None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        groups, values = batch.column(_GROUP), batch.column(_VALUE)
        if last_group is None:
            last_group, last_value = pa.nulls(1, groups.type), pa.nulls(1, values.type)
        same = pc.equal(groups, pa.concat_arrays([last_group, groups.slice(0, n - 1)]))
        moved = pa.concat_arrays([last_value, values.slice(0, n - 1)])
        # Taking row null gives null, for structs too.
        source = pc.if_else(pc.fill_null(same, False), pa.array(np.arange(n)), pa.scalar(None, pa.int64()))
        last_group, last_value = groups.slice(n - 1), values.slice(n - 1)
        yield (batch.append_column(_BEFORE, moved.take(source))
               .append_column(_SLICE, pa.array(np.full(n, slice_id, np.int32)))
               .append_column(_AT, pa.array(np.arange(seen, seen + n))))
        seen += n


def with_previous(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str],
                  previous: dict[str, str]) -> DataFrame:
    """Add columns of the row before, given as {new name: column}; null for a group's first row.

    ``order`` needs a direction for each key, and unique keys at its end for a result that does
    not depend on chance. Null group keys form groups. The rows are stored once, sorted; keep
    ``df`` narrow.
    """
    value = F.struct(*[F.col(column).alias(name) for name, column in previous.items()])
    keyed = df.select("*", F.to_json(F.struct(*partition_by), {"ignoreNullFields": "false"})
                      .alias(_GROUP), F.monotonically_increasing_id().alias(_ROW), value.alias(_VALUE))
    keys = [F.col(_GROUP).asc(), *order, F.col(_ROW).asc()]
    schema = T.StructType([*keyed.schema.fields,
                           T.StructField(_BEFORE, keyed.schema[_VALUE].dataType),
                           T.StructField(_SLICE, T.IntegerType()), T.StructField(_AT, T.LongType())])
    handed = store(keyed.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .mapInArrow(_hand_on, schema), "previous")
    # The windows see one row for each slice, and so does the broadcast.
    ends = handed.groupBy(_SLICE).agg(F.max_by(F.struct(_GROUP, _VALUE), _AT).alias("end"))
    before = ends.select(F.col(_SLICE).alias("slice"),
                         F.lag("end").over(Window.orderBy(_SLICE)).alias("end"))
    is_first = (F.col(_SLICE) == F.col("slice")) & (F.col(_AT) == 0) & (
        F.col(_GROUP) == F.col(f"end.{_GROUP}"))
    found = F.coalesce(F.col(_BEFORE), F.col(f"end.{_VALUE}"))
    return (handed.join(F.broadcast(before), is_first, "left")
            .select(*df.columns, *[found[name].alias(name) for name in previous]))
