"""Properties of the export over generated catalogs, and safe repetition of publishing."""

from __future__ import annotations

import os
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyed_export.operators.validation import preflight_report
from keyed_export.plans.export import catalog_export
from keyed_export.session import RunFolder
from keyed_export.sinks.keyed_files import publish_staged, stage_fragments

SCHEMA = "LocNbr long, DeptNbr long, SkuUpcNbr long"
keys = st.integers(min_value=-3, max_value=12)
codes = st.integers(min_value=-(2**63), max_value=2**63 - 1) | st.integers(min_value=-20, max_value=120)
catalogs = st.lists(st.tuples(keys, keys, codes), min_size=0, max_size=60)


def rendered(rows):
    groups = defaultdict(list)
    for a, b, v in rows:
        groups[(a, b)].append(v)
    return {f"{a}_{b}.csv": (",".join(map(str, [a, b, *sorted(vs)])) + "\n").encode() for (a, b), vs in groups.items()}


def folder_files(folder):
    if not os.path.isdir(folder):
        return {}
    return {n: open(os.path.join(folder, n), "rb").read() for n in os.listdir(folder)}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=catalogs, partitions=st.integers(min_value=1, max_value=7))
def test_export_equals_brute_force_rendering(spark, rows, partitions):
    dest = RunFolder(spark, "property").path("root")
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    manifest = catalog_export(df, dest, "20240115", max_repeats=3)
    expected = rendered(rows)
    assert folder_files(os.path.join(dest.removeprefix("file:"), "20240115")) == expected
    sizes = {r["path"].split("/")[1]: r["n_bytes"] for r in manifest.collect()}
    assert sizes == {name: len(content) for name, content in expected.items()}


def test_publishing_twice_gives_the_same_files(spark, scratch):
    run = RunFolder(spark, "retry")
    rows = [(f"k{i % 5}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "name string, n long")
    staging = run.path("staging")
    stage_fragments(
        df,
        staging,
        name=F.col("name"),
        order=["name", "n"],
        text=F.col("n").cast("string"),
        first=F.col("n") < 5,
        sep=",",
    )
    first = os.path.join(scratch, "once")
    publish_staged(spark, staging, first, RunFolder(spark, "retry-a"), sep=",", end="\n").collect()
    again = folder_files(first)
    publish_staged(spark, staging, first, RunFolder(spark, "retry-b"), sep=",", end="\n").collect()
    assert folder_files(first) == again
    assert sorted(again) == [f"k{i}" for i in range(5)]
    assert again["k0"] == (",".join(str(i) for i in range(0, 300, 5)) + "\n").encode()


def test_preflight_reports_types_and_nulls(spark):
    df = spark.createDataFrame([(1, 2.5, None), (None, 1.0, "x")], "LocNbr int, DeptNbr double, SkuUpcNbr string")
    got = {r["column_name"]: tuple(r)[2:] for r in preflight_report(df.drop("SkuUpcNbr"), "t").collect()}
    assert got == {
        "LocNbr": ("int", True, 1, False),
        "DeptNbr": ("double", False, 0, False),
        "SkuUpcNbr": (None, False, None, False),
    }


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=catalogs)
def test_export_then_parse_keeps_the_row_multiset(spark, rows):
    from collections import Counter

    from keyed_export.plans.readback import parse_export_folder

    dest = RunFolder(spark, "property").path("root")
    catalog_export(spark.createDataFrame(rows, SCHEMA), dest, "20240115", max_repeats=2)
    folder = os.path.join(dest.removeprefix("file:"), "20240115")
    parsed = parse_export_folder(spark, folder).collect() if rows else []
    assert Counter(tuple(r)[1:] for r in parsed) == Counter(rows)
