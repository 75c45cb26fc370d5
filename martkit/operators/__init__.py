"""Reusable DataFrame operators.

* :mod:`~martkit.operators.nested`: lateral flattening of arrays and JSON lists, pairings.
* :mod:`~martkit.operators.numbering`: skew-safe ``number_rows`` and ``global_row_id``.
* :mod:`~martkit.operators.relational`: calendar flags and orphan detection.
* :mod:`~martkit.operators.incremental`: schema-drift checks, cursor appends, keyed upserts.
* :mod:`~martkit.operators.history`: type-2 snapshots and point-in-time reads.
* :mod:`~martkit.operators.compare`: what changed between two builds of a table.
* :mod:`~martkit.operators.quality`: data-quality checks, row rules and fused check suites.
"""
from martkit.operators.nested import flatten, flatten_product, flatten_variant
from martkit.operators.relational import flag_calendar, orphans

__all__ = [
    "flag_calendar", "flatten", "flatten_product", "flatten_variant",
     "orphans",
    
]
