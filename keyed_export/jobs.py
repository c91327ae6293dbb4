"""Ready-made jobs over a folder of catalog tables.

Each job takes a Spark session and the folder holding the tables as
``<folder>/<table>.parquet`` (``prod_sku``, ``prod_sku_changes``,
``launch_requests``, ``dest_listing``) and returns a DataFrame.  Jobs that
write files do so in a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``) and return what they read back.

The tables describe the daily run of 2 January 2025 (New York), so dated
jobs use :data:`SNAPSHOT_RUN_DATE`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_export.files import join
from keyed_export.functions.columns import (
    composite_key,
    format_value,
    join_values,
    output_path,
    render_line,
    run_date_prefix,
    split_key,
)
from keyed_export.functions.dates import run_start
from keyed_export.operators import changes, destination, grouping, history, launches, overlap, profiling, slices, validation
from keyed_export.plans.export import catalog_export, export_changed_groups, export_dated_counts, write_group_files
from keyed_export.session import RunFolder, ship_package
from keyed_export.sources.tables import scan_named_table

#: Run date of the daily export that the table folder describes.
SNAPSHOT_RUN_DATE = "20250102"

#: Run dates that the change feed covers, for exporting missed days.
MISSED_RUN_DATES = ("20250101", "20250102")

#: Workers that a large export runs on, for reports that size its slices.
LARGEST_RUN = 100

CATALOG = "prod_sku"
CHANGES = "prod_sku_changes"
LAUNCHES = "launch_requests"
LISTING = "dest_listing"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return scan_named_table(spark, name, tables)


def _catalog_rows(spark: SparkSession, tables: str) -> DataFrame:
    return validation.export_rows(_table(spark, tables, CATALOG))


def _groups(spark: SparkSession, tables: str) -> DataFrame:
    keys = (grouping.DIVISION, grouping.DEPARTMENT)
    return validation.export_rows(_table(spark, tables, CATALOG), keys).distinct()


def read_back_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of ``folder`` as ``file_name, content`` (whole content, newline kept)."""
    return spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")
    )


# --- Scans and column steps -------------------------------------------------


def scan_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Every row and column of the catalog table, as stored."""
    return _table(spark, tables, CATALOG)


def catalog_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The three export columns of every catalog row, reading nothing else."""
    return validation.project_columns(_table(spark, tables, CATALOG))


def checked_catalog_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The three export columns widened to bigint, failing on a null or bad type."""
    return _catalog_rows(spark, tables)


def catalog_key_values(spark: SparkSession, tables: str) -> DataFrame:
    """One ``(group_key, value)`` text pair per catalog row."""
    return grouping.to_key_value(_catalog_rows(spark, tables))


def catalog_group_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Each group's codes in ascending order, repeats kept, with their count."""
    return grouping.group_collect(_catalog_rows(spark, tables))


def catalog_group_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Each group's key text ``'<LocNbr>_<DeptNbr>'``."""
    return _groups(spark, tables).select(
        grouping.DIVISION, grouping.DEPARTMENT, composite_key().alias("group_key")
    )


def catalog_code_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Each catalog row's code and its plain decimal text."""
    codes = validation.export_rows(_table(spark, tables, CATALOG), (grouping.VALUE,))
    return codes.select(grouping.VALUE, format_value(grouping.VALUE).alias("value"))


def catalog_joined_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Each group's codes as one text with a comma before each."""
    groups = grouping.group_collect(_catalog_rows(spark, tables))
    return groups.select(composite_key().alias("group_key"), join_values("upcs").alias("joined"))


def catalog_key_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Each group key split back into division and department texts."""
    keys = catalog_group_keys(spark, tables).select("group_key")
    division, department = split_key("group_key")
    return keys.select("group_key", division.alias("division"), department.alias("department"))


def catalog_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each group's export line, ``group_key, line``."""
    groups = grouping.group_collect(_catalog_rows(spark, tables))
    return groups.select(composite_key().alias("group_key"), render_line().alias("line"))


def launch_run_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Each launch request's New York run date."""
    return _table(spark, tables, LAUNCHES).select("launch_id", run_date_prefix("requested_at").alias("run_date"))


def catalog_output_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Each group's output path under the snapshot's run date."""
    keys = catalog_group_keys(spark, tables).select("group_key")
    return keys.select("group_key", output_path(SNAPSHOT_RUN_DATE).alias("path"))


# --- Sinks and the export ---------------------------------------------------


def catalog_lines_as_text(spark: SparkSession, tables: str) -> DataFrame:
    """Write every group line as plain text to a new folder and read the lines back.

    The lines are written from per-code fragments, one file per group, so
    no line is built in memory while writing; the text files have no header,
    quoting or compression, and each line ends with a newline.
    """
    ship_package(spark)
    run = RunFolder(spark, "lines")
    folder = run.path("out")
    write_group_files(grouping.value_counts(_catalog_rows(spark, tables)), folder, run)
    return spark.read.text(folder).select(F.col("value").alias("line"))


def catalog_lines_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Write each group's line to its own ``<group_key>.csv`` and read the files back.

    The files are written from per-code fragments, so no group's line is
    built in memory, however large the group.
    """
    ship_package(spark)
    run = RunFolder(spark, "files")
    folder = run.path("out")
    write_group_files(grouping.value_counts(_catalog_rows(spark, tables)), folder, run)
    files = read_back_files(spark, folder)
    return files.select("file_name", F.regexp_replace("content", "\n$", "").alias("line"))


def export_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Export the catalog to an empty destination and return ``path, content`` per file."""
    ship_package(spark)
    dest = RunFolder(spark, "destination").path("root")
    catalog_export(_table(spark, tables, CATALOG), dest, SNAPSHOT_RUN_DATE)
    files = read_back_files(spark, join(dest, SNAPSHOT_RUN_DATE))
    return files.select(F.concat(F.lit(SNAPSHOT_RUN_DATE + "/"), "file_name").alias("path"), "content")


def export_snapshot_then_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Export the snapshot, then rewrite only the files the change feed changes.

    Returns ``path, content`` of every non-empty group's file afterwards,
    which equals the export of the changed catalog.
    """
    ship_package(spark)
    dest = RunFolder(spark, "incremental").path("root")
    snapshot, feed = _table(spark, tables, CATALOG), _table(spark, tables, CHANGES)
    catalog_export(snapshot, dest, SNAPSHOT_RUN_DATE)
    export_changed_groups(snapshot, feed, dest, SNAPSHOT_RUN_DATE)
    after = changes.triple_delta(_catalog_rows(spark, tables), feed).filter(F.col("n_after") > 0)
    present = after.select(grouping.DIVISION, grouping.DEPARTMENT).distinct()
    files = read_back_files(spark, join(dest, SNAPSHOT_RUN_DATE)).withColumns(
        {
            grouping.DIVISION: F.regexp_extract("file_name", r"^(-?[0-9]+)_", 1).cast("bigint"),
            grouping.DEPARTMENT: F.regexp_extract("file_name", r"_(-?[0-9]+)\.csv$", 1).cast("bigint"),
        }
    )
    kept = files.join(present, [grouping.DIVISION, grouping.DEPARTMENT], "left_semi")
    return kept.select(F.concat(F.lit(SNAPSHOT_RUN_DATE + "/"), "file_name").alias("path"), "content")


def export_snapshot_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Export the catalog and return the run's manifest."""
    ship_package(spark)
    dest = RunFolder(spark, "destination").path("root")
    return catalog_export(_table(spark, tables, CATALOG), dest, SNAPSHOT_RUN_DATE)


def export_missed_days(spark: SparkSession, tables: str) -> DataFrame:
    """Export one dated folder per missed day, each with the catalog as it stood when the day began.

    The catalog table is the state before any change.  Returns ``path,
    content`` per file; a null in the catalog publishes nothing for any day.
    """
    ship_package(spark)
    dest = RunFolder(spark, "missed-days").path("root")
    starts = {date: run_start(date) for date in MISSED_RUN_DATES}
    export_dated_counts(history.counts_at(_catalog_rows(spark, tables), _table(spark, tables, CHANGES), starts), dest)
    folders = [read_back_files(spark, join(dest, date)).select(F.concat(F.lit(date + "/"), "file_name").alias("path"), "content") for date in starts]
    return reduce(DataFrame.unionByName, folders)


# --- Reports ------------------------------------------------------------------


def export_plan(spark: SparkSession, tables: str) -> DataFrame:
    """The files the snapshot's export would write, with their sizes, without writing them.

    The same rows as the export's manifest, computed from the triple counts
    alone: a dry run for sizing a run and its largest task.
    """
    stats = grouping.group_stats(grouping.value_counts(_catalog_rows(spark, tables)))
    key = composite_key()
    return stats.select(
        key.alias("group_key"),
        grouping.DIVISION,
        grouping.DEPARTMENT,
        output_path(SNAPSHOT_RUN_DATE, key).alias("path"),
        "n_values",
        "n_distinct",
        "n_bytes",
    )


def daily_export_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Today's planned files against the latest earlier dated folder of the destination."""
    planned = grouping.group_stats(grouping.value_counts(_catalog_rows(spark, tables)))
    return destination.day_over_day(_table(spark, tables, LISTING), planned, SNAPSHOT_RUN_DATE)


def catalog_preflight(spark: SparkSession, tables: str) -> DataFrame:
    """Type, acceptance and null count of each export column in both source tables."""
    reports = [validation.preflight_report(_table(spark, tables, name), name) for name in (CATALOG, CHANGES)]
    return reports[0].unionByName(reports[1])


def catalog_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog triples held by more than one row."""
    return profiling.duplicate_rows(_table(spark, tables, CATALOG))


def codes_in_several_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Codes listed in more than one group, with those groups."""
    return profiling.codes_in_several_groups(_table(spark, tables, CATALOG))


def largest_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty largest groups by row count, with their file sizes."""
    return profiling.largest_groups(_catalog_rows(spark, tables), 20)


def distinct_codes_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct codes per group."""
    return profiling.approx_distinct_codes(_table(spark, tables, CATALOG))


def group_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Quantiles of the group sizes."""
    return profiling.group_size_quantiles(_table(spark, tables, CATALOG))


def stale_export_files(spark: SparkSession, tables: str) -> DataFrame:
    """Files of the run-date folder whose group left the catalog."""
    groups = profiling.complete_rows(_table(spark, tables, CATALOG), (grouping.DIVISION, grouping.DEPARTMENT))
    return destination.stale_files(_table(spark, tables, LISTING), groups, SNAPSHOT_RUN_DATE)


def destination_folders(spark: SparkSession, tables: str) -> DataFrame:
    """Per dated folder of the destination: files, other entries and bytes."""
    return destination.destination_summary(_table(spark, tables, LISTING))


def missing_daily_files(spark: SparkSession, tables: str) -> DataFrame:
    """Current groups whose file is missing from an earlier dated folder."""
    return destination.missing_files(_table(spark, tables, LISTING), _groups(spark, tables), SNAPSHOT_RUN_DATE)


def launch_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Each launch request validated and resolved to table, folder and run date."""
    return launches.launch_plan(_table(spark, tables, LAUNCHES))


def launch_table_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """The spellings of the source table in launch requests, with their normalized name."""
    return launches.table_spellings(_table(spark, tables, LAUNCHES))


def same_day_relaunches(spark: SparkSession, tables: str) -> DataFrame:
    """Run dates with more than one launch request."""
    return launches.same_day_relaunches(_table(spark, tables, LAUNCHES))


def group_slices(spark: SparkSession, tables: str) -> DataFrame:
    """Per group, how many of the equal slices of the sorted catalog its file spans."""
    return slices.group_slices(_catalog_rows(spark, tables), LARGEST_RUN)


def overlapping_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of groups that carry the same codes, with the share they have in common."""
    return overlap.overlapping_groups(_table(spark, tables, CATALOG))


# --- Change feed --------------------------------------------------------------


def change_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Change-feed rows that cannot be applied, with the reason."""
    return changes.quarantine(_table(spark, tables, CHANGES))


def apply_catalog_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the feed into the catalog, write the new catalog version and read it back.

    Unusable changes are written beside it as ``quarantine``.  Catalog rows
    with a missing number are kept as they are: no usable change can name
    them.
    """
    run = RunFolder(spark, "catalog-version")
    feed = _table(spark, tables, CHANGES)
    catalog = validation.project_columns(_table(spark, tables, CATALOG))
    validation.check_column_types(catalog)
    changes.quarantine(feed).write.parquet(run.path("quarantine"))
    changes.apply_changes(catalog, feed).write.parquet(run.path("catalog"))
    return spark.read.parquet(run.path("catalog"))


def changed_export_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups whose export file changes when the feed is applied."""
    return changes.changed_groups(_catalog_rows(spark, tables), _table(spark, tables, CHANGES))


def group_code_delta(spark: SparkSession, tables: str) -> DataFrame:
    """Triples whose row count the feed changes."""
    return changes.code_delta(_catalog_rows(spark, tables), _table(spark, tables, CHANGES))


def catalog_history(spark: SparkSession, tables: str) -> DataFrame:
    """Periods in which each triple was in the catalog, from the snapshot and its change feed."""
    return history.validity_periods(_table(spark, tables, CATALOG), _table(spark, tables, CHANGES))
