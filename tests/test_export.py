"""The export's files, byte for byte, and its rules for odd input."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException

from keyed_export.operators.validation import ColumnTypeError
from keyed_export.plans.export import catalog_export

SCHEMA = "LocNbr long, DeptNbr long, SkuUpcNbr long"
FIXTURE = [(12, 101, 987654001), (12, 101, 987654002), (12, 102, 987654003), (13, 201, 987654004)]


def tree(root: str) -> dict[str, bytes]:
    found = {}
    for folder, _, files in os.walk(root):
        for name in files:
            path = os.path.join(folder, name)
            with open(path, "rb") as f:
                found[os.path.relpath(path, root)] = f.read()
    return found


def export(spark, rows, dest, schema=SCHEMA, run_date="20240115", **options):
    return catalog_export(spark.createDataFrame(rows, schema), dest, run_date, **options)


def test_four_rows_give_three_exact_files(spark, scratch):
    manifest = export(spark, FIXTURE, scratch)
    assert tree(scratch) == {
        "20240115/12_101.csv": b"12,101,987654001,987654002\n",
        "20240115/12_102.csv": b"12,102,987654003\n",
        "20240115/13_201.csv": b"13,201,987654004\n",
    }
    rows = {r["group_key"]: r for r in manifest.collect()}
    assert rows["12_101"]["path"] == "20240115/12_101.csv"
    assert (rows["12_101"]["n_values"], rows["12_101"]["n_distinct"], rows["12_101"]["n_bytes"]) == (2, 2, 27)


def test_repeated_rows_repeat_codes(spark, scratch):
    export(spark, [(1, 1, 7), (1, 1, 7)], scratch)
    assert tree(scratch) == {"20240115/1_1.csv": b"1,1,7,7\n"}


def test_codes_sort_numerically(spark, scratch):
    export(spark, [(1, 1, 100), (1, 1, 9), (1, 1, 10)], scratch)
    assert tree(scratch) == {"20240115/1_1.csv": b"1,1,9,10,100\n"}


@pytest.mark.parametrize("column", ["LocNbr", "DeptNbr", "SkuUpcNbr"])
def test_a_null_fails_naming_the_column_and_publishes_nothing(spark, scratch, column):
    rows = [dict(zip(["LocNbr", "DeptNbr", "SkuUpcNbr"], r)) for r in FIXTURE]
    rows[2][column] = None
    with pytest.raises(PySparkException, match=column):
        export(spark, [tuple(r.values()) for r in rows], scratch)
    assert tree(scratch) == {}


def test_int_codes_are_widened(spark, scratch):
    export(spark, [(1, 1, 5)], scratch, schema="LocNbr long, DeptNbr long, SkuUpcNbr int")
    assert tree(scratch) == {"20240115/1_1.csv": b"1,1,5\n"}


@pytest.mark.parametrize("schema,value", [("double", 5.0), ("string", "5")])
def test_other_types_are_rejected_before_any_job(spark, scratch, schema, value):
    with pytest.raises(ColumnTypeError, match="SkuUpcNbr"):
        export(spark, [(1, 1, value)], scratch, schema=f"LocNbr long, DeptNbr long, SkuUpcNbr {schema}")
    assert tree(scratch) == {}


def test_minus_signs_are_kept(spark, scratch):
    export(spark, [(-1, -2, -3), (-1, -2, 0)], scratch)
    assert tree(scratch) == {"20240115/-1_-2.csv": b"-1,-2,-3,0\n"}


def test_full_64_bit_range(spark, scratch):
    export(spark, [(1, 1, 9223372036854775807), (1, 1, -9223372036854775808)], scratch)
    assert tree(scratch) == {"20240115/1_1.csv": b"1,1,-9223372036854775808,9223372036854775807\n"}


def test_similar_keys_stay_apart(spark, scratch):
    export(spark, [(1, 11, 5), (11, 1, 5)], scratch)
    assert tree(scratch) == {"20240115/1_11.csv": b"1,11,5\n", "20240115/11_1.csv": b"11,1,5\n"}


def test_rerun_replaces_same_names_and_keeps_the_rest(spark, scratch):
    export(spark, FIXTURE, scratch)
    export(spark, [(12, 101, 5)], scratch)
    assert tree(scratch) == {
        "20240115/12_101.csv": b"12,101,5\n",
        "20240115/12_102.csv": b"12,102,987654003\n",
        "20240115/13_201.csv": b"13,201,987654004\n",
    }


def test_other_dates_are_untouched(spark, scratch):
    export(spark, FIXTURE, scratch, run_date="20240114")
    export(spark, FIXTURE[:1], scratch, run_date="20240115")
    assert set(tree(scratch)) == {
        "20240114/12_101.csv",
        "20240114/12_102.csv",
        "20240114/13_201.csv",
        "20240115/12_101.csv",
    }


def test_empty_input_writes_nothing(spark, scratch):
    manifest = export(spark, [], scratch)
    assert manifest.count() == 0
    assert tree(scratch) == {}


def test_bytes_do_not_depend_on_partitioning(spark, scratch):
    rows = [(g % 3, g % 5, v) for g in range(40) for v in (g * 7919 % 1000, g, 3)]
    first, second = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    export(spark, rows, first)
    catalog_export(spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(13), second, "20240115")
    assert tree(first) == tree(second)


def test_hot_group_is_split_across_slices_and_reassembled(spark, scratch):
    hot = [(12, 262, v) for v in range(3000)] + [(12, 262, 7)] * 50
    cold = [(1, d, d * 11) for d in range(30)]
    df = spark.createDataFrame(hot + cold, SCHEMA)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        manifest = catalog_export(df, scratch, "20240115", max_repeats=16)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    codes = sorted(list(range(3000)) + [7] * 50)
    expected = ("12,262," + ",".join(map(str, codes)) + "\n").encode()
    files = tree(scratch)
    assert files["20240115/12_262.csv"] == expected
    assert len(files) == 31
    assert all(files[f"20240115/1_{d}.csv"] == f"1,{d},{d * 11}\n".encode() for d in range(30))
    assert {r["group_key"]: r["n_values"] for r in manifest.collect()}["12_262"] == 3050


def test_rerun_after_a_stop_mid_publish_restores_every_file(spark, scratch):
    export(spark, FIXTURE, scratch)
    folder = os.path.join(scratch, "20240115")
    # A made-up half-finished state: one file from an older run, one missing, one stray file.
    with open(os.path.join(folder, "12_101.csv"), "wb") as f:
        f.write(b"12,101,1\n")
    os.remove(os.path.join(folder, "13_201.csv"))
    with open(os.path.join(folder, "notes.txt"), "wb") as f:
        f.write(b"kept\n")
    export(spark, FIXTURE, scratch)
    assert tree(scratch) == {
        "20240115/12_101.csv": b"12,101,987654001,987654002\n",
        "20240115/12_102.csv": b"12,102,987654003\n",
        "20240115/13_201.csv": b"13,201,987654004\n",
        "20240115/notes.txt": b"kept\n",
    }


def test_incremental_export_rewrites_only_changed_groups(spark, scratch):
    from datetime import datetime, timezone

    from keyed_export.plans.export import export_changed_groups

    export(spark, FIXTURE, scratch)
    folder = os.path.join(scratch, "20240115")
    # Marks an unchanged group's file, made up for the test, to prove it is not rewritten.
    with open(os.path.join(folder, "13_201.csv"), "wb") as f:
        f.write(b"untouched\n")
    t0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
    feed = spark.createDataFrame(
        [(1, "D", 12, 101, 987654001, t0), (2, "I", 12, 102, 5, t0), (3, "D", 12, 102, 5, t0.replace(year=2024))],
        "change_id long, op string, LocNbr long, DeptNbr long, SkuUpcNbr long, commit_ts timestamp",
    )
    snapshot = spark.createDataFrame(FIXTURE, SCHEMA)
    manifest = export_changed_groups(snapshot, feed, scratch, "20240115")
    assert sorted(r["group_key"] for r in manifest.collect()) == ["12_101", "12_102"]
    assert tree(scratch) == {
        "20240115/12_101.csv": b"12,101,987654002\n",
        "20240115/12_102.csv": b"12,102,5,987654003\n",
        "20240115/13_201.csv": b"untouched\n",
    }
