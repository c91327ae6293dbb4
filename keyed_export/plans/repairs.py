"""Rewriting exported files that miss changes delivered late.

A file written at an instant T should show every change committed by then,
but the export knew only those delivered by then.  The late ones are found
with a join in two times (commit and delivery) against the destination's
listing, and the files that they make wrong are written anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyed_export.files import join, qualify, resolve
from keyed_export.functions.columns import composite_key, output_path
from keyed_export.operators.changes import TRIPLE, usable_changes
from keyed_export.operators.destination import export_files
from keyed_export.operators.grouping import GROUP, value_counts
from keyed_export.operators.history import copies_after
from keyed_export.operators.prices import join_per_group
from keyed_export.operators.validation import export_rows
from keyed_export.plans.export import export_dated_counts
from keyed_export.session import RunFolder

#: Tasks per core that read rewritten files back.
READS_PER_CORE = 4


def outdated_files(counts: DataFrame, changes: DataFrame, listing: DataFrame) -> DataFrame:
    """Export files whose rows, as known when they were written, were not the true ones.

    ``counts`` has the snapshot's rows per triple, ``listing`` the paths and
    ``modified_ts`` of the destination.  Gives ``path, run_date, LocNbr,
    DeptNbr, written_at, n_missing`` (true rows not known) and ``n_surplus``
    (known rows not true).

    Only triples with a change committed by a file's time and delivered after
    it can differ; their states are replayed and no others.
    """
    named = export_files(listing).filter(F.col("path") == output_path(F.col("folder"), composite_key()))
    file = F.struct(F.col("folder").alias("run_date"), F.col("modified_ts").alias("written_at"))
    # One row per group, however many days are listed, because the join repeats this side.
    files = named.groupBy(*GROUP).agg(F.collect_list(file).alias("_files"))
    feed = usable_changes(changes, "ingest_ts")
    committed = F.col("commit_ts") <= F.col("written_at")
    missed = F.filter("_files", lambda f: (F.col("commit_ts") <= f["written_at"]) & (F.col("ingest_ts") > f["written_at"]))
    late = join_per_group(feed.filter("ingest_ts > commit_ts"), files).select(*TRIPLE, F.inline(missed))
    suspects = late.select("run_date", "written_at", *TRIPLE).distinct()
    change = F.struct("commit_ts", "change_id", "op")
    states = (
        suspects.join(feed, list(TRIPLE))
        .filter(committed)
        .groupBy("run_date", "written_at", *TRIPLE)
        .agg(F.max(change).alias("_true"), F.max(F.when(F.col("ingest_ts") <= F.col("written_at"), change)).alias("_known"))
        .join(counts, list(TRIPLE), "left")
    )
    gained = copies_after(F.col("copies"), F.col("_true.op")) - copies_after(F.col("copies"), F.col("_known.op"))
    return (
        states.withColumn("_gained", gained)
        .filter("_gained != 0")
        .groupBy("run_date", "written_at", *GROUP)
        .agg(
            F.sum(F.greatest("_gained", F.lit(0))).alias("n_missing"),
            F.sum(F.greatest(-F.col("_gained"), F.lit(0))).alias("n_surplus"),
        )
        .select(output_path(F.col("run_date"), composite_key()).alias("path"), "*")
    )


def with_contents(files: DataFrame, root: str) -> DataFrame:
    """``files`` with the whole ``content`` of the file that ``path`` names under ``root``, null where ``n_bytes`` is.

    The rows are dealt over the tasks before the files are read, one at a
    time, and no step follows in which contents would be moved.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (path, size) in enumerate(zip(batch["path"].to_pylist(), batch["n_bytes"].to_pylist())):
                content = None
                if size is not None:
                    fs, source = resolve(join(root, path))
                    with fs.open_input_stream(source) as stream:
                        content = stream.read().decode("utf-8")
                yield batch.slice(i, 1).append_column("content", pa.array([content], pa.string()))

    tasks = READS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    schema = T.StructType([*files.schema.fields, T.StructField("content", T.StringType())])
    return files.repartition(tasks, "path").mapInArrow(read, schema)


def repair_late_changes(spark: SparkSession, snapshot: DataFrame, changes: DataFrame, listing: DataFrame, dest: str) -> DataFrame:
    """Rewrite the outdated files of ``dest`` with their true rows.

    ``snapshot`` is the catalog before any change.  Returns ``path,
    n_missing, n_surplus, content`` of every outdated file; the content is
    null where no rows are left, and such a file stays as it is.  A null in
    the snapshot's three columns fails the job, naming the column, before any
    file changes.
    """
    dest, run = qualify(spark, dest), RunFolder(spark, "repairs")
    value_counts(export_rows(snapshot)).write.parquet(run.path("counts"))
    counts = spark.read.parquet(run.path("counts"))
    outdated_files(counts, changes, listing).write.parquet(run.path("outdated"))
    outdated = spark.read.parquet(run.path("outdated"))

    targets = outdated.select("run_date", "written_at", *GROUP)
    change = F.struct("commit_ts", "change_id", "op")
    committed = join_per_group(usable_changes(changes), targets).filter(F.col("commit_ts") <= F.col("written_at"))
    before = join_per_group(counts, targets).select("run_date", *TRIPLE, "copies", F.lit(None).cast(_CHANGE).alias("_change"))
    after = committed.select("run_date", *TRIPLE, F.lit(None).cast("bigint").alias("copies"), change.alias("_change"))
    rows = before.unionByName(after).groupBy("run_date", *TRIPLE).agg(F.max("copies").alias("copies"), F.max("_change").alias("_change"))
    true_rows = rows.select("run_date", *TRIPLE, copies_after(F.col("copies"), F.col("_change.op")).alias("copies"))
    written = export_dated_counts(true_rows, dest)
    files = outdated.select("path", "n_missing", "n_surplus").join(written.select("path", "n_bytes"), "path", "left")
    return with_contents(files, dest).drop("n_bytes")


_CHANGE = "struct<commit_ts:timestamp,change_id:bigint,op:string>"
