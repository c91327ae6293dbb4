"""Column functions: keys, values, lines, run dates and paths."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from keyed_export.functions import (
    composite_key,
    format_value,
    join_values,
    output_path,
    render_line,
    resolve_run_date,
    run_date_prefix,
    split_key,
)

INSTANTS = [
    ("2024-01-15 04:59:59", "20240114"),
    ("2024-01-15 05:00:00", "20240115"),
    ("2024-07-15 03:59:59", "20240714"),
    ("2024-07-15 04:00:00", "20240715"),
    ("2024-03-01 04:59:59", "20240229"),
    ("2025-01-01 04:59:59", "20241231"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_run_date_is_the_new_york_day_in_every_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(s,) for s, _ in INSTANTS], "s string").select(
            F.to_timestamp(F.concat("s", F.lit("Z")), "yyyy-MM-dd HH:mm:ssX").alias("ts")
        )
        got = [r[0] for r in df.select(run_date_prefix("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [d for _, d in INSTANTS]


def test_resolve_run_date_uses_new_york_and_checks_given_dates():
    assert resolve_run_date(now=datetime(2024, 1, 15, 4, 59, 59, tzinfo=timezone.utc)) == "20240114"
    assert resolve_run_date("20240229") == "20240229"
    with pytest.raises(ValueError):
        resolve_run_date("2024-02-29")
    with pytest.raises(ValueError):
        resolve_run_date("20230229")


def test_keys_values_and_lines(spark):
    df = spark.createDataFrame([(1, 11, [9, 10, 100]), (-1, -2, [-3, 0])], "a long, b long, v array<long>")
    rows = df.select(
        composite_key("a", "b").alias("key"),
        join_values("v").alias("joined"),
        render_line("a", "b", "v").alias("line"),
        output_path("20250102", composite_key("a", "b")).alias("path"),
        format_value(F.col("v")[0]).alias("first"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("1_11", ",9,10,100", "1,11,9,10,100", "20250102/1_11.csv", "9"),
        ("-1_-2", ",-3,0", "-1,-2,-3,0", "20250102/-1_-2.csv", "-3"),
    ]


def test_split_key_takes_text_around_the_first_underscore(spark):
    df = spark.createDataFrame([("1_11",), ("-1_-2",), ("11_1",)], "k string")
    division, department = split_key("k")
    got = [tuple(r) for r in df.select(division, department).collect()]
    assert got == [("1", "11"), ("-1", "-2"), ("11", "1")]


def test_four_rows_give_four_key_value_pairs(spark):
    from keyed_export.operators.grouping import to_key_value
    from keyed_export.operators.validation import export_rows

    rows = [(12, 101, 987654001), (12, 101, 987654002), (12, 102, 987654003), (13, 201, 987654004)]
    df = export_rows(spark.createDataFrame(rows, "LocNbr long, DeptNbr long, SkuUpcNbr long"))
    got = sorted(tuple(r) for r in to_key_value(df).collect())
    assert got == [("12_101", "987654001"), ("12_101", "987654002"), ("12_102", "987654003"), ("13_201", "987654004")]
