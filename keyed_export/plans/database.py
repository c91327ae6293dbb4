"""The dated export with the catalog read from a relational database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from keyed_export.plans.export import catalog_export
from keyed_export.sources.database import read_database_table


def export_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    dest: str,
    run_date: str | None = None,
    *,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC in parallel ranges and export it like :func:`catalog_export`.

    Only the three export columns are fetched.  Every row is read once, also
    rows outside the bounds, which only set the stride.  Each range reads in
    its own transaction, so point ``table`` at a snapshot or quiet replica
    when the export must see one consistent state.  Returns the manifest.
    """
    catalog = read_database_table(
        spark,
        url,
        table,
        partition_column=partition_column,
        lower_bound=lower_bound,
        upper_bound=upper_bound,
        num_partitions=num_partitions,
        properties=properties,
    )
    return catalog_export(catalog, dest, run_date)
