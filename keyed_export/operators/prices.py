"""Department-wide price changes, expanded to product codes.

A price change sets the price of a whole group (division and department)
from an instant on: ``LocNbr, DeptNbr, effective_ts, price_change_id,
price_cents``.  Of several at one instant the largest id decides, and
repeated deliveries of one change count once.

One group can hold a large share of all codes and of all price changes, so
no step here gathers a group's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyed_export.operators.grouping import GROUP, VALUE
from keyed_export.session import RunFolder

#: Tasks that the rows of one group are dealt over in a join with per-group rows.
GROUP_PARTS = 32

#: Length of the time windows in which prices are matched on their own.
MATCH_SECONDS = 600


def join_per_group(rows: DataFrame, per_group: DataFrame, parts: int = GROUP_PARTS) -> DataFrame:
    """Inner join of code rows with the few rows each group has on the other side.

    A group's codes are dealt over ``parts`` join keys by their value and the
    other side is repeated for each, so a hot group is spread over tasks.
    Where the other side is small, adaptive execution broadcasts it instead.
    """
    part = F.pmod(F.xxhash64(VALUE), F.lit(parts)).cast("int")
    repeated = per_group.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("_part", part).join(repeated, [*GROUP, "_part"]).drop("_part")


def _price() -> Column:
    return F.struct("effective_ts", "price_change_id", "price_cents")


def price_codes(codes: DataFrame, price_changes: DataFrame) -> DataFrame:
    """The latest price of every code: the triple, ``price_cents, price_change_id, effective_ts``.

    ``codes`` has one or more rows per triple.  Codes of groups without a
    price change, and price changes of groups without codes, are left out.
    """
    latest = price_changes.groupBy(*GROUP).agg(F.max(_price()).alias("_price"))
    # Repeats go before the prices come in: numbers alone are told apart by hash, without sorting a task's rows.
    priced = join_per_group(codes.select(*GROUP, VALUE).distinct(), latest)
    return priced.select(*GROUP, VALUE, "_price.price_cents", "_price.price_change_id", "_price.effective_ts")


def price_joined_codes(periods: DataFrame, price_changes: DataFrame, match_seconds: int = MATCH_SECONDS) -> DataFrame:
    """The price in force when a code joined its group.

    ``periods`` is :func:`~keyed_export.operators.history.validity_periods`;
    every period with a beginning gives one row: the triple, ``joined_at``,
    ``price_cents, price_change_id`` of the group's latest price change at or
    before it, null when there is none.

    Joinings and price changes are matched within windows of
    ``match_seconds``; each window takes up the last price of the earlier
    ones, which is one row per group and window.
    """
    joined = periods.filter(F.col("valid_from").isNotNull()).select(
        *GROUP, VALUE, F.col("valid_from").alias("_at"), F.lit(None).cast(price_type(price_changes)).alias("_price")
    )
    priced = price_changes.select(*GROUP, F.lit(None).cast("bigint").alias(VALUE), F.col("effective_ts").alias("_at"), _price().alias("_price"))
    window = F.floor(F.unix_micros("_at") / (match_seconds * 1_000_000))
    run = RunFolder(periods.sparkSession, "price-matches")
    # Written once, because the windows' last prices and the matches both read it.
    joined.unionByName(priced).withColumn("_window", window).write.parquet(run.path("events"))
    events = periods.sparkSession.read.parquet(run.path("events"))
    earlier = Window.partitionBy(*GROUP).orderBy("_window").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy(*GROUP, "_window")
        .agg(F.max("_price").alias("_last"))
        .select(*GROUP, "_window", F.max("_last").over(earlier).alias("_carried"))
    )
    # A range frame also takes in price changes of the same instant.
    so_far = Window.partitionBy(*GROUP, "_window").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = events.withColumn("_own", F.max("_price").over(so_far)).filter(F.col(VALUE).isNotNull())
    price = F.coalesce("_own", "_carried")
    return matched.join(carried, [*GROUP, "_window"]).select(
        *GROUP, VALUE, F.col("_at").alias("joined_at"), price["price_cents"].alias("price_cents"),
        price["price_change_id"].alias("price_change_id"),
    )


def price_type(price_changes: DataFrame) -> str:
    """The type of a price change as one struct."""
    return price_changes.select(_price().alias("p")).schema["p"].dataType.simpleString()
