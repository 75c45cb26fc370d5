"""Sources (raw tables, calendars) and sinks (versioned stored tables, views)."""

from martkit.sources.catalog import load_calendar, read_source, read_table, table_path
from martkit.sources.tables import TableStore, publish_view

__all__ = ["TableStore", "load_calendar", "publish_view", "read_source", "read_table",
           "table_path"]
