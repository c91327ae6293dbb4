"""Reading the catalog table from a Spark catalog or from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_named_table(
    spark: SparkSession,
    table: str,
    root: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a whole table whose name is supplied at run time.

    With no ``root`` the name is resolved in the session catalog
    (``spark.read.table``), so a metastore table, a temporary view or a
    qualified ``catalog.db.table`` all work.  With a ``root`` the table is
    the data at ``<root>/<table>.<file_format>``, a file or a folder.

    Every row and column is returned as stored; nothing is filtered.
    Catalyst prunes the columns a later step does not use and pushes its
    filters into the scan.
    """
    name = table.strip()
    if not name:
        raise ValueError("table name is empty")
    if root is None:
        return spark.read.table(name)
    return spark.read.format(file_format).load(table_location(root, name, file_format))


def table_location(root: str, table: str, file_format: str = "parquet") -> str:
    """Path of a table stored as ``<root>/<table>.<file_format>``."""
    return f"{root.rstrip('/')}/{table}.{file_format}"
