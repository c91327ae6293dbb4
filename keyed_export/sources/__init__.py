"""Where the catalog rows come from: catalog tables, files or a database."""

from keyed_export.sources.database import read_database_table
from keyed_export.sources.tables import scan_named_table, table_location

__all__ = ["read_database_table", "scan_named_table", "table_location"]
