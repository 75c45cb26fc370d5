"""martkit: analysis-ready tables from raw rental and marketplace-offer sources, on Spark.

The library is organised by what a data team touches:

* ``martkit.sources``   reading raw tables and calendars, and writing stored tables safely;
* ``martkit.functions`` column expressions (cleansing, hashing, JSON field access);
* ``martkit.operators`` reusable DataFrame operators (flattening, skew-safe numbering,
  incremental appends, keyed upserts, type-2 history, data-quality checks);
* ``martkit.plans``     the rental and offer models built from those operators;
* ``martkit.jobs``      runnable jobs over a folder of source tables;
* ``martkit.streaming`` continuous versions of the review and offer loads.

Everything is expressed with built-in Spark expressions so Catalyst plans the work; the
only Python inside tasks is the vectorised per-partition step of skew-safe numbering.
"""

__version__ = "0.1.0"
