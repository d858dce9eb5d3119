"""Typed readers for the input tables, CSV export ingest and the ledger store."""

from wardscope.sources.tables import (
    CALLS_SCHEMA,
    COMPLAINTS_SCHEMA,
    COMPLAINT_TEXT_SCHEMA,
    DECISIONS_SCHEMA,
    LEDGER_SCHEMA,
    UPDATES_SCHEMA,
    read_table,
)

__all__ = [
    "CALLS_SCHEMA",
    "COMPLAINTS_SCHEMA",
    "COMPLAINT_TEXT_SCHEMA",
    "DECISIONS_SCHEMA",
    "LEDGER_SCHEMA",
    "UPDATES_SCHEMA",
    "read_table",
]
