"""Keeping the dated export current while catalog changes arrive as a stream.

The change feed is read with Structured Streaming.  Two queries run on it:

* **Decisions.**  Usable changes are aggregated per (division, department,
  code) triple into the latest change, by commit time and then change id,
  in ``update`` mode.  Spark's state store keeps the latest change of every
  triple seen so far, so late, out-of-order and repeated deliveries give the
  same decision whatever order they arrive in, and the checkpoint lets a
  restarted stream resume without losing or repeating a change.
* **Quarantine.**  Unusable changes are appended, with their reason, to a
  Parquet folder by Spark's exactly-once file sink.

For every micro-batch of decisions, :class:`CatalogStream` merges the
touched triples into the catalog's per-triple counts, which live in the
state folder divided into hash buckets of the group, and re-exports only the
touched groups.  Nothing is overwritten: the merged buckets go to new
folders, and a small commit file that names every bucket's current folder
puts them in force at once.  A batch repeated after a stop starts from the
commit before it, so it ends with the same counts and files.
The snapshot itself is exported once, before the counts exist.

Groups emptied by deletes have no line to write; their file from an earlier
batch is left in place, as a rerun leaves files of vanished groups.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyed_export.files import join, move_into_place, qualify, remove_tree, resolve
from keyed_export.functions.dates import resolve_run_date
from keyed_export.operators.changes import TRIPLE, unusable_reason, usable_changes
from keyed_export.operators.destination import export_files, list_destination
from keyed_export.operators.grouping import GROUP, value_counts
from keyed_export.operators.validation import export_rows
from keyed_export.plans.export import export_stored_counts
from keyed_export.session import RunFolder

#: Triples per state bucket that the number of buckets aims at, and the least number.
BUCKET_ROWS = 1_000_000
MIN_BUCKETS = 64


def group_bucket(buckets: int) -> F.Column:
    """The state bucket of a row's group: a hash of division and department."""
    return F.pmod(F.xxhash64(*GROUP), F.lit(buckets)).cast("int")


class CatalogStream:
    """The state folder of one streaming export: catalog counts, quarantine and checkpoints.

    ``state`` must be a folder every executor can reach.  It holds
    ``catalog`` (per-triple counts, one folder per version and ``bucket``, a
    hash of the group), ``commits`` (which folder each bucket is in, after
    the snapshot and after every batch), ``quarantine`` and the two streaming
    checkpoints.  ``buckets`` defaults to a number that follows the size of
    the snapshot; it is fixed when the snapshot is exported.
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshot: DataFrame,
        dest: str,
        run_date: str | None,
        state: str,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.snapshot = snapshot
        self.dest = qualify(spark, dest)
        self.run_date = resolve_run_date(run_date)
        self.state = qualify(spark, state)
        self.buckets = buckets
        self._made: set[str] = set()

    def _commits(self) -> list[int]:
        """Numbers of the commits so far: 0 for the snapshot, then one more than the batch id."""
        fs, root = resolve(join(self.state, "commits"))
        files = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
        return sorted(int(f.base_name[:-5]) for f in files if f.base_name[:-5].isdigit())

    def _committed(self, number: int) -> dict:
        fs, path = resolve(join(self.state, f"commits/{number:012d}.json"))
        with fs.open_input_stream(path) as stream:
            return json.loads(stream.read())

    def _commit(self, number: int, buckets: int, folders: dict[str, str]) -> None:
        """Put the named folders in force; the file appears whole or not at all."""
        target = join(self.state, f"commits/{number:012d}.json")
        draft = join(self.state, f"drafts/{uuid.uuid4().hex}")
        fs, path = resolve(draft)
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with fs.open_output_stream(path) as stream:
            stream.write(json.dumps({"buckets": buckets, "folders": folders}).encode())
        move_into_place(draft, target)

    def _write_version(self, counts: DataFrame, number: int) -> dict[str, str]:
        """Write counts with a ``bucket`` column to a new folder; return each bucket's folder."""
        version = f"catalog/{number:012d}-{uuid.uuid4().hex}"
        counts.write.partitionBy("bucket").parquet(join(self.state, version))
        fs, root = resolve(join(self.state, version))
        names = [f.base_name for f in fs.get_file_info(pafs.FileSelector(root)) if f.base_name.startswith("bucket=")]
        folders = {name.partition("=")[2]: f"{version}/{name}" for name in names}
        self._made.update(folders.values())
        return folders

    def _read(self, folders: Iterable[str]) -> DataFrame:
        """Counts in the given bucket folders alone."""
        schema = "LocNbr long, DeptNbr long, SkuUpcNbr long, copies long"
        paths = [join(self.state, folder) for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def ensure_snapshot(self) -> None:
        """Export the snapshot and record its counts, unless already done.

        The export runs first and the counts are committed after it, so a
        stop in between repeats the (idempotent) export on restart.
        """
        if self._commits():
            return
        run = RunFolder(self.spark, "stream-snapshot")
        try:
            # Counted once, for both the files and the state.
            value_counts(export_rows(self.snapshot)).write.parquet(run.path("counts"))
            counts = self.spark.read.parquet(run.path("counts"))
            export_stored_counts(counts, self.dest, self.run_date)
            buckets = self.buckets or max(MIN_BUCKETS, -(-counts.count() // BUCKET_ROWS))
            self._commit(0, buckets, self._write_version(counts.withColumn("bucket", group_bucket(buckets)), 0))
        finally:
            run.remove()

    def apply_batch(self, decisions: DataFrame, batch_id: int) -> None:
        """Merge one batch of latest decisions and re-export the groups it touched.

        Only the buckets holding touched groups are read and rewritten; their
        numbers are collected, at most one per bucket.
        """
        before = self._committed(max(n for n in self._commits() if n <= batch_id))
        decisions = decisions.select(*TRIPLE, F.col("latest.op").alias("op")).withColumn(
            "bucket", group_bucket(before["buckets"])
        )
        decisions, run = decisions.persist(), RunFolder(self.spark, "stream-batch")
        try:
            touched = {str(row[0]) for row in decisions.select("bucket").distinct().collect()}
            if not touched:
                return
            folders = before["folders"]
            base = self._read(folders[b] for b in sorted(touched) if b in folders)
            merged = base.join(decisions.drop("bucket"), list(TRIPLE), "full_outer")
            copies = (
                F.when(F.col("op").isNull(), F.col("copies")).when(F.col("op") == "I", F.lit(1)).otherwise(F.lit(0))
            )
            counts = merged.select(*TRIPLE, copies.cast("bigint").alias("copies")).filter(F.col("copies") > 0)
            written = self._write_version(counts.withColumn("bucket", group_bucket(before["buckets"])), batch_id + 1)
            kept = {bucket: folder for bucket, folder in folders.items() if bucket not in touched}
            self._commit(batch_id + 1, before["buckets"], kept | written)
            # Stored, as the export reads its input several times.
            decisions.select(*GROUP).distinct().write.parquet(run.path("groups"))
            groups = self.spark.read.parquet(run.path("groups"))
            touched_counts = self._read(written.values()).join(groups, list(GROUP), "left_semi")
            export_stored_counts(touched_counts, self.dest, self.run_date)
        finally:
            decisions.unpersist()
            run.remove()
        # A repeat of this batch reads the folders of the commit before it; older ones are done with.
        for folder in self._made - set((kept | written).values()) - set(folders.values()):
            remove_tree(join(self.state, folder))
            self._made.discard(folder)

    def current_catalog(self) -> DataFrame:
        """The current per-triple counts: ``LocNbr, DeptNbr, SkuUpcNbr, copies``."""
        commits = self._commits()
        if not commits:
            raise RuntimeError("the stream has not exported its snapshot yet")
        return self._read(self._committed(commits[-1])["folders"].values())

    def emptied_groups(self) -> DataFrame:
        """Files the stream left for groups that no longer have rows: ``LocNbr, DeptNbr, path``.

        A group emptied by deletes has no line to write, so its file from the
        snapshot or an earlier batch stays in the dated folder.  The folder is
        listed and each export file whose group has no rows in the current
        counts is reported; ``path`` is relative to the destination root.
        """
        listing = list_destination(self.spark, self.dest)
        files = export_files(listing).filter(F.col("folder") == F.lit(self.run_date))
        current = self.current_catalog().select(*GROUP).distinct()
        return files.join(current, list(GROUP), "left_anti").select(*GROUP, "path")

    def start(self, changes: DataFrame, trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
        """Export the snapshot if needed and start the decision and quarantine queries.

        ``changes`` is a streaming DataFrame of the change feed.  ``trigger``
        is passed to ``DataStreamWriter.trigger`` (default: process what is
        available, then stop).
        """
        self.ensure_snapshot()
        trigger = trigger or {"availableNow": True}
        latest = (
            usable_changes(changes)
            .groupBy(*TRIPLE)
            .agg(F.max(F.struct("commit_ts", "change_id", "op")).alias("latest"))
        )
        decisions = (
            latest.writeStream.outputMode("update")
            .foreachBatch(self.apply_batch)
            .option("checkpointLocation", join(self.state, "checkpoints/decisions"))
            .trigger(**trigger)
            .start()
        )
        rejected = changes.select("change_id", "op", unusable_reason(changes).alias("reason")).filter(
            F.col("reason").isNotNull()
        )
        quarantine = (
            rejected.writeStream.format("parquet")
            .option("path", join(self.state, "quarantine"))
            .option("checkpointLocation", join(self.state, "checkpoints/quarantine"))
            .trigger(**trigger)
            .start()
        )
        return decisions, quarantine

    def quarantined(self) -> DataFrame:
        """Unusable changes seen so far, one row per change id."""
        rows = self.spark.read.parquet(join(self.state, "quarantine"))
        return rows.groupBy("change_id").agg(F.any_value("op").alias("op"), F.any_value("reason").alias("reason"))
