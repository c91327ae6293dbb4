"""The dated catalog export: one file per (division, department).

For run date ``D`` every group ``(a, b)`` of the catalog becomes the file
``<dest>/D/a_b.csv`` holding the single line ``a,b,v1,...,vn`` and a
newline, ``v`` being the group's product codes in ascending numeric order
with repeated rows kept.

Plan, for a catalog of any size and skew:

* The three columns are projected (the scan reads nothing else), checked for
  type at once and guarded against nulls while they flow.
* Each distinct (division, department, code) triple is counted: a hash
  aggregate whose map-side step collapses repeated rows before the shuffle.
  The counts are written to the run folder, which cuts the lineage, and
  read back by the later jobs; the first job to read every row is this one,
  so a null fails the run here, before anything is published.
* One header fragment per group and one fragment per triple (a triple with
  very many copies is cut into pieces of at most ``max_repeats`` copies) go
  to :func:`~keyed_export.sinks.keyed_files.write_file_per_key`, which
  range-splits hot groups across tasks and assembles each file in order.
* Per-group numbers (values, distinct codes, file size) come from the counts,
  once; they give the headers and the manifest.  They are joined with what was published and written to the run folder as
  the manifest; the write fails unless every group got a file of exactly
  the predicted size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyed_export.functions.columns import FIELD_SEPARATOR, composite_key, file_name, format_value, output_path
from keyed_export.functions.dates import resolve_run_date
from keyed_export.operators.changes import TRIPLE, triple_delta
from keyed_export.operators.grouping import DEPARTMENT, DIVISION, GROUP, VALUE, group_stats, value_counts
from keyed_export.operators.validation import export_rows
from keyed_export.session import RunFolder
from keyed_export.files import join, qualify
from keyed_export.sinks.keyed_files import write_file_per_key

#: Most copies of one code rendered by a single fragment row.  Range
#: partitioning balances rows, not bytes, so a slice of pieces holds up to
#: this many times the values of an ordinary slice; a small value keeps a
#: heavily repeated code spread over many slices.
DEFAULT_MAX_REPEATS = 8


def export_fragments(
    counts: DataFrame, groups: DataFrame, max_repeats: int = DEFAULT_MAX_REPEATS, by: Sequence[str] = ()
) -> DataFrame:
    """Fragments of every export file, with a total order.

    Columns ``LocNbr, DeptNbr, kind, SkuUpcNbr, piece, repeats``, after the
    columns ``by`` that tell files of one group apart.  Each group
    has one header fragment (``kind`` 0) and then, in code order, one
    fragment per triple (``kind`` 1) rendering ``repeats`` copies of the
    code; a triple with more than ``max_repeats`` copies is cut into pieces.
    """
    copies = F.col("copies")
    pieces = F.when(copies > max_repeats, F.sequence(F.lit(0), F.floor((copies - 1) / max_repeats).cast("bigint")))
    values = counts.select(
        *by,
        DIVISION,
        DEPARTMENT,
        F.lit(1).alias("kind"),
        VALUE,
        F.explode(F.coalesce(pieces, F.array(F.lit(0).cast("bigint")))).alias("piece"),
        copies,
    ).select(
        *by,
        DIVISION,
        DEPARTMENT,
        "kind",
        VALUE,
        "piece",
        F.least(F.lit(max_repeats).cast("bigint"), copies - F.col("piece") * max_repeats).alias("repeats"),
    )
    headers = groups.select(
        *by,
        DIVISION,
        DEPARTMENT,
        F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias(VALUE),
        F.lit(0).cast("bigint").alias("piece"),
        F.lit(0).cast("bigint").alias("repeats"),
    )
    return headers.unionByName(values)


def fragment_text() -> F.Column:
    """Text of a fragment: ``'a,b'`` for a header, the repeated code otherwise."""
    code = format_value(VALUE)
    repeated = F.when(F.col("repeats") == 1, code).otherwise(
        F.array_join(F.array_repeat(code, F.col("repeats").cast("int")), FIELD_SEPARATOR)
    )
    header = F.concat(format_value(DIVISION), F.lit(FIELD_SEPARATOR), format_value(DEPARTMENT))
    return F.when(F.col("kind") == 0, header).otherwise(repeated)


def catalog_export(
    catalog: DataFrame,
    dest: str,
    run_date: str | None = None,
    *,
    work_root: str | None = None,
    max_repeats: int = DEFAULT_MAX_REPEATS,
) -> DataFrame:
    """Export a dated snapshot of ``catalog`` under ``dest`` and return the manifest.

    ``catalog`` needs integer columns ``LocNbr``, ``DeptNbr`` and
    ``SkuUpcNbr``; other columns are never read.  ``run_date`` is
    ``'yyyyMMdd'``; by default today's New York date, resolved once.

    Writes ``<dest>/<run_date>/<LocNbr>_<DeptNbr>.csv`` per group, replacing
    same-name files and touching nothing else.  A non-integer column raises
    :class:`~keyed_export.operators.validation.ColumnTypeError` before any job
    runs; a null fails the first job, naming the column; in both cases
    nothing is published.

    The manifest has one row per written file: ``group_key, LocNbr, DeptNbr,
    path`` (relative to ``dest``), ``n_values`` (rows), ``n_distinct``
    (distinct codes) and ``n_bytes`` (file size).  It is stored in the shared
    work folder, so reading it never repeats the export.
    """
    rows = export_rows(catalog)
    return export_counts(value_counts(rows), dest, run_date, work_root=work_root, max_repeats=max_repeats)


def export_counts(
    counts: DataFrame,
    dest: str,
    run_date: str | None = None,
    *,
    work_root: str | None = None,
    max_repeats: int = DEFAULT_MAX_REPEATS,
) -> DataFrame:
    """Export from per-triple counts ``LocNbr, DeptNbr, SkuUpcNbr, copies``.

    The same files and manifest as :func:`catalog_export` for a catalog
    holding ``copies`` rows of each triple; triples with no copies are
    skipped.  Used when the counts are already at hand, as when a stream of
    changes re-exports the groups it touched.
    """
    run = RunFolder(counts.sparkSession, "export-counts", work_root)
    try:
        counts.filter(F.col("copies") > 0).write.mode("errorifexists").parquet(run.path("counts"))
        stored = counts.sparkSession.read.parquet(run.path("counts"))
        return export_stored_counts(stored, dest, run_date, work_root=work_root, max_repeats=max_repeats)
    finally:
        run.remove()


def export_stored_counts(
    counts: DataFrame,
    dest: str,
    run_date: str | None = None,
    *,
    work_root: str | None = None,
    max_repeats: int = DEFAULT_MAX_REPEATS,
) -> DataFrame:
    """:func:`export_counts` for counts that are cheap to read again, such as stored ones.

    They are read three times instead of being copied first.  Every triple
    must have at least one copy.
    """
    spark = counts.sparkSession
    date, dest = resolve_run_date(run_date), qualify(spark, dest)
    run = RunFolder(spark, "export", work_root)
    try:
        group_stats(counts).write.mode("errorifexists").parquet(run.path("groups"))
        groups = spark.read.parquet(run.path("groups"))
        published = write_group_files(counts, join(dest, date), run, max_repeats, groups)
        manifest_path = run.path("manifest")
        checked_manifest(groups, published, date).write.mode("errorifexists").parquet(manifest_path)
    except Exception:
        run.remove()
        raise
    run.remove("groups")
    return spark.read.parquet(manifest_path)


def write_group_files(
    counts: DataFrame,
    folder: str,
    run: RunFolder,
    max_repeats: int = DEFAULT_MAX_REPEATS,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Write ``<folder>/<LocNbr>_<DeptNbr>.csv`` for every group of the triple counts.

    Each file is the group's export line and a newline.  No line is built in
    memory: fragments go through the range-split file-per-key sink.
    ``groups`` (one row per group with ``LocNbr, DeptNbr``) may be passed
    when already at hand.  Returns the sink's ``file_name, n_bytes,
    n_slices`` rows.
    """
    groups = groups if groups is not None else counts.select(*GROUP).distinct()
    return write_file_per_key(
        export_fragments(counts, groups, max_repeats),
        folder,
        run,
        name=file_name(composite_key(DIVISION, DEPARTMENT)),
        order=[DIVISION, DEPARTMENT, "kind", VALUE, "piece"],
        text=fragment_text(),
        first=F.col("kind") == 0,
    )


def checked_manifest(stats: DataFrame, published: DataFrame, run_date: str | Column) -> DataFrame:
    """The manifest rows, failing the job unless every group got a file of its planned size.

    ``stats`` is :func:`~keyed_export.operators.grouping.group_stats` of the
    exported counts and ``published`` the sink's result, whose names are
    relative to the dated folder or, with a column as ``run_date``, to the
    folder above.
    """
    key = composite_key(DIVISION, DEPARTMENT)
    planned = stats.select(
        key.alias("group_key"),
        *GROUP,
        output_path(run_date, key).alias("path"),
        "n_values",
        "n_distinct",
        F.col("n_bytes").alias("_planned"),
        (file_name(key) if isinstance(run_date, str) else output_path(run_date, key)).alias("file_name"),
    )
    joined = planned.join(published.select("file_name", F.col("n_bytes").alias("_published")), "file_name", "full_outer")
    mismatch = F.concat(
        F.lit("file "),
        F.col("file_name"),
        F.lit(": planned "),
        F.coalesce(F.col("_planned").cast("string"), F.lit("none")),
        F.lit(" bytes, published "),
        F.coalesce(F.col("_published").cast("string"), F.lit("none")),
    )
    n_bytes = F.when(F.col("_planned").eqNullSafe(F.col("_published")), F.col("_planned")).otherwise(
        F.raise_error(mismatch).cast("bigint")
    )
    return joined.select("group_key", *GROUP, "path", "n_values", "n_distinct", n_bytes.alias("n_bytes"))


def export_dated_counts(
    counts: DataFrame,
    dest: str,
    *,
    work_root: str | None = None,
    max_repeats: int = DEFAULT_MAX_REPEATS,
) -> DataFrame:
    """Export several dated folders at once from ``run_date, LocNbr, DeptNbr, SkuUpcNbr, copies``.

    Each run date's rows become files as in :func:`export_counts`; all files
    go through one range-split write, however many dates there are.  Returns
    the manifest of all of them.
    """
    spark = counts.sparkSession
    run, by = RunFolder(spark, "dated-export", work_root), ["run_date"]
    try:
        counts.filter(F.col("copies") > 0).write.parquet(run.path("counts"))
        counts = spark.read.parquet(run.path("counts"))
        group_stats(counts, by).write.parquet(run.path("groups"))
        groups = spark.read.parquet(run.path("groups"))
        published = write_file_per_key(
            export_fragments(counts, groups, max_repeats, by),
            qualify(spark, dest),
            run,
            name=output_path(F.col("run_date"), composite_key(DIVISION, DEPARTMENT)),
            order=[*by, DIVISION, DEPARTMENT, "kind", VALUE, "piece"],
            text=fragment_text(),
            first=F.col("kind") == 0,
        )
        checked_manifest(groups, published, F.col("run_date")).write.parquet(run.path("manifest"))
    except Exception:
        run.remove()
        raise
    run.remove("counts")
    run.remove("groups")
    return spark.read.parquet(run.path("manifest"))


def export_changed_groups(
    snapshot: DataFrame,
    changes: DataFrame,
    dest: str,
    run_date: str | None = None,
    *,
    work_root: str | None = None,
    max_repeats: int = DEFAULT_MAX_REPEATS,
) -> DataFrame:
    """Rewrite only the files of groups whose line changes when ``changes`` is applied.

    ``snapshot`` is the catalog the dated folder was exported from and
    ``changes`` the change feed (see :mod:`keyed_export.operators.changes`).
    Groups whose line is unchanged keep their files untouched; groups
    emptied by deletes have no line and keep their old file.  Returns the
    manifest of the rewritten files.
    """
    delta = triple_delta(export_rows(snapshot), changes)
    changed = (
        delta.groupBy(*GROUP)
        .agg(F.max((F.col("n_before") != F.col("n_after")).cast("int")).alias("_changed"))
        .filter(F.col("_changed") == 1)
        .select(*GROUP)
    )
    counts = delta.join(changed, list(GROUP), "left_semi").select(*TRIPLE, F.col("n_after").alias("copies"))
    return export_counts(counts, dest, run_date, work_root=work_root, max_repeats=max_repeats)
