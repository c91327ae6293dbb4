"""Reading an exported folder back into rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from keyed_export.plans.export import catalog_export
from keyed_export.plans.readback import parse_export_folder


def write(folder, name, content):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(content)


def test_round_trip_keeps_the_row_multiset(spark, scratch, sf001):
    catalog = spark.read.parquet(sf001 + "/prod_sku.parquet").select("LocNbr", "DeptNbr", "SkuUpcNbr")
    catalog_export(catalog, scratch, "20250102")
    parsed = parse_export_folder(spark, os.path.join(scratch, "20250102"))
    got = Counter(tuple(r)[1:] for r in parsed.collect())
    assert got == Counter(tuple(r) for r in catalog.collect())


def test_other_names_are_ignored_and_repeats_kept(spark, scratch):
    # Made-up files for the test: a valid export file, a copy and an unrelated file.
    write(scratch, "1_2.csv", b"1,2,5,5,-7\n")
    write(scratch, "1_2 (1).csv", b"1,2,99\n")
    write(scratch, "notes.txt", b"x\n")
    got = sorted(tuple(r) for r in parse_export_folder(spark, scratch).collect())
    assert got == [("1_2.csv", 1, 2, -7), ("1_2.csv", 1, 2, 5), ("1_2.csv", 1, 2, 5)]


def test_header_that_differs_from_the_name_fails(spark, scratch):
    # Deliberately corrupted file, made up for the test.
    write(scratch, "1_2.csv", b"1,3,5\n")
    with pytest.raises(PySparkException, match="1_2.csv"):
        parse_export_folder(spark, scratch).collect()


def test_a_field_that_is_not_an_integer_fails(spark, scratch):
    # Deliberately corrupted file, made up for the test.
    write(scratch, "4_4.csv", b"4,4,5,x1\n")
    with pytest.raises(PySparkException, match="4_4.csv"):
        parse_export_folder(spark, scratch).collect()


@pytest.mark.parametrize("content", [b"4,4,5,x1\n", b"4,4,5\r\n"])
def test_the_field_check_runs_whatever_is_selected(spark, scratch, content):
    # Deliberately corrupted file, made up for the test.
    write(scratch, "4_4.csv", content)
    parsed = parse_export_folder(spark, scratch)
    with pytest.raises(PySparkException, match="4_4.csv"):
        parsed.count()
    with pytest.raises(PySparkException, match="4_4.csv"):
        parsed.select("LocNbr").collect()


def test_a_path_without_a_scheme_is_on_the_default_file_system(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    usual = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.exports.link./exports", f"file://{scratch}")
    conf.set("fs.defaultFS", "viewfs://exports/")
    try:
        catalog = spark.createDataFrame([(1, 2, 5), (1, 2, 6)], "LocNbr long, DeptNbr long, SkuUpcNbr long")
        catalog_export(catalog, "/exports/out", "20250102")
        assert [tuple(r) for r in spark.read.text("/exports/out/20250102").collect()] == [("1,2,5,6",)]
    finally:
        conf.set("fs.defaultFS", usual)


@pytest.mark.parametrize("content", [b"1\n", b"1", b"1,", b"1,\n"])
def test_a_file_without_a_whole_header_fails(spark, scratch, content):
    # Deliberately corrupted file, made up for the test.
    write(scratch, "1_2.csv", content)
    with pytest.raises(PySparkException, match="1_2.csv"):
        parse_export_folder(spark, scratch).count()


def test_values_are_parsed_where_they_are_read(spark, scratch):
    values = list(range(50_000))
    write(scratch, "1_2.csv", ("1,2," + ",".join(map(str, values)) + "\n").encode())
    write(scratch, "3_4.csv", b"3,4,5\n")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        parsed = parse_export_folder(spark, scratch)
        assert "Exchange" not in parsed._jdf.queryExecution().executedPlan().toString()
        assert parsed.rdd.getNumPartitions() > 5
        assert sorted(r["SkuUpcNbr"] for r in parsed.collect()) == sorted([*values, 5])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
