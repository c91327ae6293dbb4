"""Keying catalog rows and gathering each group's product codes.

A group is one (division, department) pair.  Its export line lists every
product code of the group, repeats kept, in ascending numeric order.

All aggregations here first count each distinct (division, department,
code) triple.  That count is a hash aggregate with a map-side partial step,
so repeated rows, however many, collapse before the shuffle and a hot group
is spread over the shuffle by its codes rather than sent to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyed_export.functions.columns import composite_key, format_value

DIVISION, DEPARTMENT, VALUE = "LocNbr", "DeptNbr", "SkuUpcNbr"
GROUP = (DIVISION, DEPARTMENT)


def to_key_value(rows: DataFrame) -> DataFrame:
    """One ``(group_key, value)`` text pair per row, repeats kept.

    ``rows`` must already be validated (see ``require_long_columns``).
    """
    return rows.select(composite_key(DIVISION, DEPARTMENT).alias("group_key"), format_value(VALUE).alias("value"))


def value_counts(rows: DataFrame) -> DataFrame:
    """Count the rows of each (division, department, code) triple.

    Gives ``LocNbr, DeptNbr, SkuUpcNbr, copies``; every triple of ``rows``
    appears once with ``copies >= 1``.
    """
    return rows.groupBy(DIVISION, DEPARTMENT, VALUE).agg(F.count(F.lit(1)).alias("copies"))


def text_length(value) -> F.Column:
    """UTF-8 byte length of an integer's plain decimal text."""
    return F.length(format_value(value)).cast("bigint")


def group_stats(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: row count, distinct codes and export file size, from triple counts.

    ``counts`` is the output of :func:`value_counts`.  ``by`` names further
    columns that tell groups apart, such as a run date.  ``n_bytes`` is the
    byte length of the file ``'<div>,<dept>,<v1>,...,<vn>\\n'``: both key
    numbers, then one comma and the code's digits per row, then the newline.
    """
    per_value = F.col("copies") * (text_length(VALUE) + F.lit(1))
    return counts.groupBy(*by, *GROUP).agg(
        F.sum("copies").alias("n_values"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(per_value).alias("_value_bytes"),
    ).select(
        *by,
        *GROUP,
        "n_values",
        "n_distinct",
        (text_length(DIVISION) + F.lit(1) + text_length(DEPARTMENT) + F.col("_value_bytes") + F.lit(1)).alias(
            "n_bytes"
        ),
    )


def group_collect(rows: DataFrame) -> DataFrame:
    """Gather each group's codes: ``LocNbr, DeptNbr, n_values, upcs``.

    ``upcs`` holds one entry per row, repeats kept, in ascending numeric
    order; ``n_values`` is its length.  The result row holds a whole group,
    so this is a report of moderate groups; the file export never builds
    such an array and streams each group in ordered slices instead.
    """
    counts = value_counts(rows)
    runs = counts.groupBy(*GROUP).agg(
        F.sort_array(F.collect_list(F.struct(VALUE, "copies"))).alias("_runs"),
        F.sum("copies").alias("n_values"),
    )
    expanded = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r[VALUE], r["copies"].cast("int"))))
    return runs.select(*GROUP, F.col("n_values").cast("bigint").alias("n_values"), expanded.alias("upcs"))
