"""Reading the catalog table from a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from keyed_export.operators.validation import EXPORT_COLUMNS


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    columns: Sequence[str] = EXPORT_COLUMNS,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read every row of a database table in parallel ranges of one column.

    Spark opens one connection per partition and sends a query with a
    ``WHERE`` range on ``partition_column``.  The bounds only decide the
    stride: the first and last ranges are open-ended, so rows outside
    ``[lower_bound, upper_bound)`` and rows with a null partition value are
    still read exactly once.

    Only ``columns`` are fetched: the ``select`` is pruned into the query
    sent to the database.  Each partition reads in its own transaction, so
    callers that need one consistent state should point ``table`` at a
    snapshot or a quiet replica.
    """
    if num_partitions < 2:
        raise ValueError("a parallel read needs at least two partitions")
    if lower_bound >= upper_bound:
        raise ValueError("lower_bound must be below upper_bound")
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*columns)
