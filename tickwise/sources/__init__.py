"""Table readers and the polled quote source."""

from tickwise.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
