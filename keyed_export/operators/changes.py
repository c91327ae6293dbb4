"""Applying the catalog's change feed: inserts and deletes of catalog rows.

A change names one (division, department, code) triple.  It is usable when
the three numbers are present and its operation, trimmed and upper-cased,
is ``I`` (insert) or ``D`` (delete).  Per triple the latest usable change,
by commit time and then by the larger change id, decides: ``I`` leaves
exactly one row of the triple, ``D`` none.  Triples without usable changes
keep their rows, repeats included.  Delivery order and lateness do not
matter, and a change delivered twice counts once: both copies carry the
same ``(commit_ts, change_id, op)``, so taking the latest collapses them.

Both inputs are first aggregated to one row per triple (snapshot row
counts, latest change), combined map-side before their shuffle, so a hot
group or a heavily repeated row costs one partial row per task.  The two
then meet in a one-to-one join on the triple.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyed_export.operators.grouping import DEPARTMENT, DIVISION, GROUP, VALUE, value_counts
from keyed_export.operators.validation import EXPORT_COLUMNS

TRIPLE = EXPORT_COLUMNS

#: Most copies of one triple produced by a single generated row.
DEFAULT_MAX_REPEATS = 4096


def normalized_op(op: Column) -> Column:
    """The operation trimmed of white space and upper-cased."""
    return F.upper(F.regexp_replace(op, r"^\s+|\s+$", ""))


def unusable_reason(changes: DataFrame) -> Column:
    """Why a change cannot be applied, or null when it can.

    ``'null key'`` when a number is missing (checked first), ``'bad op'``
    when the operation is missing or not ``I``/``D``.
    """
    null_key = F.col(DIVISION).isNull() | F.col(DEPARTMENT).isNull() | F.col(VALUE).isNull()
    op = normalized_op(F.col("op"))
    return F.when(null_key, F.lit("null key")).when(op.isNull() | ~op.isin("I", "D"), F.lit("bad op"))


def quarantine(changes: DataFrame) -> DataFrame:
    """Unusable changes, one row per change id: ``change_id, op, reason``.

    ``op`` is kept exactly as delivered.  Repeated deliveries are exact
    copies and appear once.
    """
    flagged = changes.select("change_id", "op", unusable_reason(changes).alias("reason"))
    return (
        flagged.filter(F.col("reason").isNotNull())
        .groupBy("change_id")
        .agg(F.any_value("op").alias("op"), F.any_value("reason").alias("reason"))
    )


def usable_changes(changes: DataFrame, *others: str) -> DataFrame:
    """Usable changes: the triple, ``commit_ts``, ``change_id``, normalized ``op`` and the ``others`` named."""
    return changes.filter(unusable_reason(changes).isNull()).select(
        *TRIPLE, "commit_ts", "change_id", normalized_op(F.col("op")).alias("op"), *others
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """The deciding change per triple: ``LocNbr, DeptNbr, SkuUpcNbr, op``.

    The maximum of ``(commit_ts, change_id, op)`` per triple, so repeated
    deliveries collapse and ties on commit time go to the larger id.
    """
    return (
        usable_changes(changes)
        .groupBy(*TRIPLE)
        .agg(F.max(F.struct("commit_ts", "change_id", "op")).alias("_last"))
        .select(*TRIPLE, F.col("_last.op").alias("op"))
    )


def triple_delta(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Row counts per triple before and after the feed: ``..., n_before, n_after``.

    ``snapshot`` has the three integer columns.  Every triple of the
    snapshot or of a usable change appears once; snapshot triples with a
    null keep their count, since no usable change can name them.  The
    snapshot's counts and the latest change are each one row per triple and
    both come out of their aggregations hash-partitioned by triple, so the
    full outer join between them needs no further shuffle and cannot skew.
    """
    before = value_counts(snapshot.select(*TRIPLE)).withColumnRenamed("copies", "n_before")
    merged = before.join(latest_changes(changes), list(TRIPLE), "full_outer")
    n_before = F.coalesce(F.col("n_before"), F.lit(0))
    n_after = F.when(F.col("op").isNull(), n_before).when(F.col("op") == "I", F.lit(1)).otherwise(F.lit(0))
    return merged.select(*TRIPLE, n_before.cast("bigint").alias("n_before"), n_after.cast("bigint").alias("n_after"))


def expand_rows(counted: DataFrame, count: str, max_repeats: int = DEFAULT_MAX_REPEATS) -> DataFrame:
    """One row per unit of ``count``: the triple repeated that many times.

    Every count is cut into pieces of at most ``max_repeats``, which are dealt
    over the tasks before they expand, so one heavily repeated triple is
    generated by many tasks and no array exceeds ``max_repeats``.
    """
    n = F.col(count)
    last = F.floor((n - 1) / max_repeats).cast("bigint")
    pieces = counted.filter(n > 0).select(*TRIPLE, n.alias("_n"), F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("_p"))
    size = F.least(F.lit(max_repeats).cast("bigint"), F.col("_n") - F.col("_p") * max_repeats)
    dealt = pieces.select(*TRIPLE, size.alias("_k"), "_p").repartition(*TRIPLE, "_p")
    return dealt.select(*TRIPLE, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_k"))).alias("_i")).drop("_i")


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog rows after the feed: ``LocNbr, DeptNbr, SkuUpcNbr``, repeats kept."""
    return expand_rows(triple_delta(snapshot, changes), "n_after")


def code_delta(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Triples whose row count changes: ``..., n_before, n_after, change``.

    ``change`` is ``'added'`` from zero, ``'removed'`` to zero, else ``'count'``.
    """
    delta = triple_delta(snapshot, changes).filter(F.col("n_before") != F.col("n_after"))
    change = (
        F.when(F.col("n_before") == 0, F.lit("added"))
        .when(F.col("n_after") == 0, F.lit("removed"))
        .otherwise(F.lit("count"))
    )
    return delta.withColumn("change", change)


def changed_groups(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Groups whose export line changes: ``LocNbr, DeptNbr, n_before, n_after, status``.

    A line changes exactly when some triple's count changes.  ``status`` is
    ``'new'`` (no rows before), ``'emptied'`` (none after) or ``'changed'``.
    """
    per_group = (
        triple_delta(snapshot, changes)
        .groupBy(*GROUP)
        .agg(
            F.sum("n_before").alias("n_before"),
            F.sum("n_after").alias("n_after"),
            F.max((F.col("n_before") != F.col("n_after")).cast("int")).alias("_changed"),
        )
        .filter(F.col("_changed") == 1)
    )
    status = (
        F.when(F.col("n_before") == 0, F.lit("new"))
        .when(F.col("n_after") == 0, F.lit("emptied"))
        .otherwise(F.lit("changed"))
    )
    return per_group.select(
        *GROUP, F.col("n_before").cast("bigint"), F.col("n_after").cast("bigint"), status.alias("status")
    )
