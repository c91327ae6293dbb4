"""One notice per export group and burst of changes, from the change feed as a stream.

Changes to a group that follow one another within a short gap form a burst,
after which the group's file needs rewriting once.  The stream itself only
counts: per code and time slot as long as the gap.  Two changes in one slot
are always in one burst, so bursts are put together from slots afterwards,
and a busy group is spread over tasks by its codes all along.

Spark's state store holds the slots and change ids that may still get rows.
Both are forgotten once the feed has moved on by ``delay``; finished slots
go to a Parquet folder through Spark's exactly-once file sink, so a restart
neither loses nor repeats a change.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyed_export.files import join, qualify
from keyed_export.operators.changes import unusable_reason
from keyed_export.operators.grouping import GROUP, VALUE

#: A change this long after the one before it begins a new burst.
GAP = timedelta(minutes=10)

#: How far a change may be delivered behind the latest one; the feed comes in whole hours.
DELAY = timedelta(hours=1)

#: Columns of a counted slot: what it is counted by, then the counts, in the order in which the state store holds them.
_SLOT = {**dict.fromkeys((*GROUP, VALUE), "long"), "slot": "timestamp", "n_changes": "long", "first": "timestamp", "last": "timestamp"}


def _text(length: timedelta) -> str:
    return f"{length // timedelta(microseconds=1)} microseconds"


def join_bursts(slots: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """Bursts from counted slots: ``LocNbr, DeptNbr, burst_start, burst_end, n_changes, n_codes``.

    ``slots`` has, per group, code and ``slot``, ``n_changes`` and the
    instants of the ``first`` and ``last``.  Only one row per group and slot
    is put in order; codes are counted per burst, not gathered.
    """
    per_slot = slots.groupBy(*GROUP, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy(*GROUP).orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    begins = F.coalesce(pause >= gap // timedelta(microseconds=1), F.lit(True))
    numbered = per_slot.withColumn("_begins", begins.cast("int")).withColumn("_burst", F.sum("_begins").over(order))
    codes = (
        slots.join(numbered.select(*GROUP, "slot", "_burst"), [*GROUP, "slot"])
        .groupBy(*GROUP, "_burst", VALUE)
        .agg(F.sum("n_changes").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return (
        codes.groupBy(*GROUP, "_burst")
        .agg(
            F.min("first").alias("burst_start"),
            F.max("last").alias("burst_end"),
            F.sum("n").alias("n_changes"),
            F.count(F.lit(1)).alias("n_codes"),
        )
        .drop("_burst")
    )


class RefreshNotices:
    """The state folder of one notice stream: finished slots and the streaming checkpoint."""

    def __init__(self, spark: SparkSession, state: str, gap: timedelta = GAP, delay: timedelta = DELAY) -> None:
        self.spark = spark
        self.finished = join(qualify(spark, state), "slots")
        self.checkpoint = join(qualify(spark, state), "checkpoint")
        self.gap, self.delay = gap, delay

    def start(self, changes: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Count the streaming DataFrame ``changes``; by default what is available, then stop.

        Unusable changes are left out and repeated deliveries of a change id
        count once.
        """
        usable = changes.filter(unusable_reason(changes).isNull()).select(*GROUP, VALUE, "change_id", "ingest_ts")
        once = usable.withWatermark("ingest_ts", _text(self.delay)).dropDuplicatesWithinWatermark(["change_id"])
        slots = once.groupBy(*GROUP, VALUE, F.window("ingest_ts", _text(self.gap)).alias("slot")).agg(
            F.count(F.lit(1)).alias("n_changes"), F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last")
        )
        return (
            slots.withColumn("slot", F.col("slot.start"))
            .writeStream.format("parquet")
            .option("path", self.finished)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def _open_slots(self) -> DataFrame:
        """Slots that the stopped stream still holds in its state store."""
        operators = self.spark.read.format("state-metadata").load(self.checkpoint)
        counting = operators.filter("operatorName = 'stateStoreSave'").first()["operatorId"]
        state = self.spark.read.format("statestore").option("operatorId", counting).load(self.checkpoint)

        def field(struct: str, index: int) -> Column:
            return F.col(f"{struct}.`{state.schema[struct].dataType.names[index]}`")

        columns = [field("key", k) for k in range(3)] + [field("key", 3)["start"]] + [field("value", k) for k in range(3)]
        return state.select(*(column.alias(name) for column, name in zip(columns, _SLOT, strict=True)))

    def notices(self) -> DataFrame:
        """All bursts so far, the last ones included (:func:`join_bursts`).

        Call it while the stream is stopped.  A burst that ended more than
        ``gap`` before the latest delivered hour is final.
        """
        schema = ", ".join(f"{name} {kind}" for name, kind in _SLOT.items())
        finished = self.spark.read.schema(schema).parquet(self.finished)
        return join_bursts(finished.unionByName(self._open_slots()), self.gap)
