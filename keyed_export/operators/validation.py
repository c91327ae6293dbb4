"""Projecting and checking the three columns the export reads.

The export needs division (``LocNbr``), department (``DeptNbr``) and product
code (``SkuUpcNbr``) as non-null 64-bit integers.  Type problems are found
from the schema before any job runs; nulls are found while the data flows,
by a guard that fails the running job and names the column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The export's columns, in the order the line renders them.
EXPORT_COLUMNS: tuple[str, str, str] = ("LocNbr", "DeptNbr", "SkuUpcNbr")

#: Integer types that widen to 64 bits without changing any value.
ACCEPTED_TYPES: tuple[type[T.DataType], ...] = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class ColumnTypeError(TypeError):
    """A required column is missing or has a type the export does not accept."""


def null_error_message(column: str) -> str:
    """Error text raised when a required column holds a null."""
    return f"column {column} holds a null; the export needs a value in every row"


def is_accepted_type(data_type: T.DataType) -> bool:
    """True for tinyint, smallint, int and bigint, which widen exactly."""
    return isinstance(data_type, ACCEPTED_TYPES)


def project_columns(df: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Keep only ``columns``, in that order.

    No row is filtered.  The projection reaches the scan, so a file or
    database source reads these columns and no others.
    """
    return df.select(*columns)


def check_column_types(df: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> None:
    """Raise :class:`ColumnTypeError` naming the first bad column.

    Only integer types are accepted: a cast would turn ``1.9`` into ``1`` or
    ``'0012'`` into ``12`` without complaint.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name in columns:
        if name not in fields:
            raise ColumnTypeError(f"column {name} is missing")
        if not is_accepted_type(fields[name]):
            raise ColumnTypeError(
                f"column {name} has type {fields[name].simpleString()}; "
                "only tinyint, smallint, int and bigint are accepted"
            )


def null_guard(columns: Sequence[str]) -> Column:
    """A condition that is true when all ``columns`` are present and fails the job naming the first null."""
    guard = F.lit(True)
    for column in reversed(list(columns)):
        guard = F.when(F.col(column).isNull(), F.raise_error(F.lit(null_error_message(column))).cast("boolean")).otherwise(
            guard
        )
    return guard


def require_long_columns(df: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Check ``columns`` and widen them to bigint; other columns pass through.

    Types are checked now.  Nulls fail the job that consumes the result, with
    an error naming the column, whether or not a later step uses the row.
    The guard is a filter, so it runs even when a later step reads none of
    the columns (a count, for one) and Catalyst prunes them from the output.
    """
    check_column_types(df, columns)
    guarded = set(columns)
    checked = df.filter(null_guard(columns))
    return checked.select(*[F.col(c).cast("bigint").alias(c) if c in guarded else F.col(c) for c in df.columns])


def export_rows(df: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """The export's input: ``columns`` projected, type-checked and null-guarded."""
    return require_long_columns(project_columns(df, columns), columns)


def preflight_report(df: DataFrame, table_name: str, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Report, per required column, its type, whether it is accepted and its nulls.

    One row per column of ``columns``: ``table_name``, ``column_name``,
    ``data_type`` (Spark SQL type name), ``accepted``, ``null_count`` and
    ``ok``.  A missing column has a null type and count and is not ok.  All
    null counts come from one aggregation pass over the table.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in columns if c in fields]
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in present]
        or [F.lit(None).cast("bigint").alias("_none")]
    )
    entries = []
    for c in columns:
        data_type = fields.get(c)
        entries.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(data_type.simpleString() if data_type is not None else None).cast("string").alias("data_type"),
                F.lit(data_type is not None and is_accepted_type(data_type)).alias("accepted"),
                (F.col(c) if c in fields else F.lit(None)).cast("bigint").alias("null_count"),
            )
        )
    report = counts.select(F.inline(F.array(*entries)))
    return report.withColumn("ok", F.col("accepted") & F.coalesce(F.col("null_count") == 0, F.lit(False)))
