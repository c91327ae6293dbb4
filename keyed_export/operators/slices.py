"""Exact positions in a sorted table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyed_export.operators.grouping import GROUP
from keyed_export.session import RunFolder


def with_running_total(df: DataFrame, order: Sequence[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows that come before in ``order``.

    The rows are range-partitioned in that order and written with the number
    of their range.  Each range is then summed on its own and starts where
    the earlier ones end; only the ranges' totals, one row each, meet in one
    task.  ``order`` must tell all rows apart.
    """
    spark = df.sparkSession
    run = RunFolder(spark, "running-total")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(run.path("rows"))
    rows = spark.read.parquet(run.path("rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_range").agg(F.sum(amount).alias("_total"))
    starts = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    return summed.join(starts, "_range").select(*df.columns, (F.col("_start") + F.col("_within")).alias(name))


def group_slices(rows: DataFrame, slices: int) -> DataFrame:
    """Per group: ``n_values`` (rows) and ``n_slices``, the equal slices of the sorted table that it spans.

    All n ``rows`` sorted by division, department and code and numbered from
    0 would put row i into slice ``floor(i * slices / n)``.  A group's rows
    are neighbours in that order, so its first and last number follow from
    the groups' row counts, and only those counts are ordered.
    """
    if slices < 1:
        raise ValueError("slices must be at least 1")
    counts = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_values"))
    placed = with_running_total(counts, GROUP, "n_values", "_first")
    total = placed.agg(F.sum("n_values")).scalar()

    def slice_of(row: F.Column) -> F.Column:
        # In decimals, so that the product cannot overflow.
        return F.call_function("div", row * F.lit(slices).cast("decimal(10,0)"), total)

    spanned = slice_of(F.col("_first") + F.col("n_values") - 1) - slice_of(F.col("_first")) + 1
    # With fewer rows than slices, every row has a slice of its own.
    return placed.select(*GROUP, "n_values", F.least("n_values", spanned).cast("bigint").alias("n_slices"))
