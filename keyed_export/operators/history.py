"""The catalog over time: periods of validity and states at given instants.

The snapshot is the catalog before any change; the change feed is replayed
by commit time, ties going to the larger change id (see
:mod:`keyed_export.operators.changes`), so delivery order, lateness and
repeated deliveries do not matter.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyed_export.operators.changes import TRIPLE, usable_changes
from keyed_export.operators.grouping import value_counts


def validity_periods(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Unbroken periods in which a triple is in the catalog: the triple, ``valid_from, valid_to``.

    ``valid_from`` is null for a period that the snapshot began and
    ``valid_to`` for one that nothing ended.  Repeated snapshot rows count
    once, and triples with a null, which no usable change can name, have one
    open period.  Of several changes to a triple at one instant the largest
    change id counts; a change to the state that a triple already has
    neither begins nor ends a period.

    The feed is first reduced to one row per triple and instant, map-side.
    The snapshot joins in as one more row per triple at the beginning of
    time, so a single shuffle by triple serves both windows, and a group of
    any size is spread over it by its codes.
    """
    decided = (
        usable_changes(changes)
        .groupBy(*TRIPLE, "commit_ts")
        .agg(F.max(F.struct("change_id", "op")).alias("_last"))
        .select(*TRIPLE, "commit_ts", (F.col("_last.op") == "I").alias("_present"))
    )
    start = snapshot.select(*TRIPLE).distinct().select(
        *TRIPLE, F.lit(None).cast("timestamp").alias("commit_ts"), F.lit(True).alias("_present")
    )
    order = Window.partitionBy(*TRIPLE).orderBy(F.col("commit_ts").asc_nulls_first())
    before = F.coalesce(F.lag("_present").over(order), F.lit(False))
    turns = start.unionByName(decided).withColumn("_before", before).filter(F.col("_present") != F.col("_before"))
    # Beginnings and ends now alternate.
    periods = turns.withColumn("_end", F.lead("commit_ts").over(order)).filter("_present")
    return periods.select(*TRIPLE, F.col("commit_ts").alias("valid_from"), F.col("_end").alias("valid_to"))


def copies_after(copies: Column, op: Column) -> Column:
    """Rows of a triple after its deciding ``op``: one, none, or its ``copies`` without a change."""
    return F.when(op.isNull(), F.coalesce(copies, F.lit(0))).when(op == "I", F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def counts_at(snapshot: DataFrame, changes: DataFrame, instants: Mapping[str, datetime]) -> DataFrame:
    """Rows per triple just before each instant: ``run_date`` (the instant's name), the triple, ``copies``.

    Snapshot and feed are read and shuffled once, however many instants
    there are: one aggregate finds each triple's deciding change for all of
    them.  Triples without rows at an instant are left out.
    """
    change = F.struct("commit_ts", "change_id", "op")
    deciding = usable_changes(changes).groupBy(*TRIPLE).agg(
        *(
            F.max(F.when(F.col("commit_ts") < F.lit(instant), change)).alias(f"_at{k}")
            for k, instant in enumerate(instants.values())
        )
    )
    merged = value_counts(snapshot.select(*TRIPLE)).join(deciding, list(TRIPLE), "full_outer")
    states = F.array(
        *(
            F.struct(F.lit(name).alias("run_date"), copies_after(F.col("copies"), F.col(f"_at{k}.op")).alias("copies"))
            for k, name in enumerate(instants)
        )
    )
    return merged.select(*TRIPLE, F.inline(states)).filter("copies > 0").select("run_date", *TRIPLE, "copies")
