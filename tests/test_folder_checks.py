"""Checking exported folders and repairing files that miss late changes, on made-up catalogs and feeds."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from keyed_export.plans.export import catalog_export
from keyed_export.plans.repairs import repair_late_changes
from keyed_export.plans.verification import verify_dated_folder

TRIPLE = "LocNbr long, DeptNbr long, SkuUpcNbr long"
NOON = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)


def test_each_fault_is_counted_and_no_file_changes(spark, scratch):
    rows = [(1, d, v) for d in range(1, 8) for v in (3, 5, 5, 20)] + [(1, 9, 4)]
    catalog = spark.createDataFrame(rows, TRIPLE)
    catalog_export(catalog, scratch, "20250102")
    folder = Path(scratch, "20250102")
    assert verify_dated_folder(spark, catalog, scratch, "20250102").count() == 0
    (folder / "1_1.csv").unlink()
    (folder / "1_2.csv").write_text("1,2,3,5,20\n")  # a repeat lost
    (folder / "1_3.csv").write_text("1,3,20,5,3,5\n")  # another order
    (folder / "1_4.csv").write_text("1,4,3,5,5,5,21\n")  # a code changed and one repeated
    (folder / "1_9.csv").write_text("1,9\n")
    (folder / "8_8.csv").write_text("8,8,1\n")
    (folder / "01_5.csv").write_text("1,5,3\n")  # not a name that the export gives
    before = {path.name: path.read_bytes() for path in folder.iterdir()}
    got = verify_dated_folder(spark, catalog, scratch, "20250102").collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == {
        (1, 1): ("missing file", 4, 0),
        (1, 2): ("wrong codes", 1, 0),
        (1, 4): ("wrong codes", 1, 2),
        (1, 9): ("wrong codes", 1, 0),
        (8, 8): ("surplus file", 0, 1),
    }
    assert {path.name: path.read_bytes() for path in folder.iterdir()} == before


def test_a_missing_folder_misses_every_file(spark, scratch):
    catalog = spark.createDataFrame([(1, 1, 5), (1, 1, 5)], TRIPLE)
    assert [tuple(r) for r in verify_dated_folder(spark, catalog, scratch, "20250102").collect()] == [(1, 1, "missing file", 2, 0)]


def late_feed(spark):
    rows = [
        (1, "I", 1, 1, 9, NOON - timedelta(hours=2), NOON + timedelta(hours=1)),  # late: missing from the file
        (1, "I", 1, 1, 9, NOON - timedelta(hours=2), NOON + timedelta(hours=1)),
        (2, "D", 1, 2, 5, NOON - timedelta(hours=1), NOON + timedelta(minutes=1)),  # late: empties the group
        (3, "I", 1, 3, 5, NOON - timedelta(hours=1), NOON),  # known in time
        (4, "D", 1, 3, 5, NOON - timedelta(hours=2), NOON + timedelta(hours=9)),  # late, but overruled by change 3
        (5, "D", 1, 4, 5, NOON + timedelta(seconds=1), NOON + timedelta(hours=9)),  # committed after the file
    ]
    return spark.createDataFrame(rows, f"change_id long, op string, {TRIPLE}, commit_ts timestamp, ingest_ts timestamp")


def destination(spark, root):
    """A listing of made-up files, all written at noon."""
    paths = [f"20250101/1_{d}.csv" for d in (1, 2, 3, 4)] + ["20250101/01_1.csv", "20250101/_SUCCESS", "old/1_1.csv"]
    for path in paths:
        Path(root, path).parent.mkdir(exist_ok=True)
        Path(root, path).write_text("as it was")
    return spark.createDataFrame([(path, 9, NOON) for path in paths], "path string, size_bytes long, modified_ts timestamp")


def test_only_outdated_files_are_rewritten(spark, scratch):
    listing = destination(spark, scratch)
    catalog = spark.createDataFrame([(1, d, 5) for d in (1, 1, 2, 3, 4)], TRIPLE)
    got = repair_late_changes(spark, catalog, late_feed(spark), listing, scratch).collect()
    assert {tuple(r) for r in got} == {("20250101/1_1.csv", 1, 0, "1,1,5,5,9\n"), ("20250101/1_2.csv", 0, 1, None)}
    for row in listing.collect():
        expected = "1,1,5,5,9\n" if row["path"] == "20250101/1_1.csv" else "as it was"
        assert Path(scratch, row["path"]).read_text() == expected
    assert sum(len(files) for _, _, files in os.walk(scratch)) == listing.count()


def test_contents_of_repaired_files_do_not_pass_through_a_join(spark, scratch):
    listing = destination(spark, scratch)
    catalog = spark.createDataFrame([(1, d, 5) for d in (1, 1, 2, 3, 4)], TRIPLE)
    repaired = repair_late_changes(spark, catalog, late_feed(spark), listing, scratch)
    plan = repaired._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Join" not in plan[: plan.index("MapIn")]


def test_a_null_in_the_catalog_changes_nothing(spark, scratch):
    listing = destination(spark, scratch)
    catalog = spark.createDataFrame([(1, 1, 5), (1, None, 5)], TRIPLE)
    with pytest.raises(Exception, match="column DeptNbr holds a null"):
        repair_late_changes(spark, catalog, late_feed(spark), listing, scratch)
    assert Path(scratch, "20250101/1_1.csv").read_text() == "as it was"
