"""The file-per-key sink and the plain text sink."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from keyed_export.session import RunFolder
from keyed_export.sinks import write_file_per_key, write_lines_per_key, write_text_lines


def read_folder(folder):
    return {n: open(os.path.join(folder, n), "rb").read() for n in sorted(os.listdir(folder))}


def test_a_hot_key_spans_several_slices(spark, scratch):
    rows = [("hot", i) for i in range(5000)] + [(f"k{i:02d}", i) for i in range(20)]
    df = spark.createDataFrame(rows, "name string, n long")
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        published = write_file_per_key(
            df,
            scratch,
            RunFolder(spark, "sink-test"),
            name=F.col("name"),
            order=["name", "n"],
            text=F.col("n").cast("string"),
            first=(F.col("name") != "hot") | (F.col("n") == 0),
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    slices = {r["file_name"]: r["n_slices"] for r in published.collect()}
    assert slices["hot"] > 1
    files = read_folder(scratch)
    assert files["hot"] == (",".join(str(i) for i in range(5000)) + "\n").encode()
    assert files["k07"] == b"7\n"
    assert len(files) == 21


def test_lines_per_key_leave_only_the_named_files(spark, scratch):
    df = spark.createDataFrame([("a.csv", "1,2,3"), ("b.csv", "4")], "name string, line string")
    write_lines_per_key(df, scratch, RunFolder(spark, "sink-test"), name=F.col("name"), line=F.col("line"))
    assert read_folder(scratch) == {"a.csv": b"1,2,3\n", "b.csv": b"4\n"}


def test_text_lines_are_plain(spark, scratch):
    folder = os.path.join(scratch, "out")
    write_text_lines(spark.createDataFrame([("1,2",), ("3",)], "line string"), folder)
    data = b"".join(v for k, v in read_folder(folder).items() if k.startswith("part-"))
    assert sorted(data.splitlines()) == [b"1,2", b"3"]
    assert data.endswith(b"\n")


def test_slices_keep_their_order_when_adaptive_execution_coalesces(spark, scratch):
    codes = [(i * 2654435761) % 2147483647 for i in range(20000)]
    rows = [("hot", c) for c in codes] + [(f"k{i:02d}", i) for i in range(40)]
    df = spark.createDataFrame(rows, "name string, n long").repartition(8)
    settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "64",
    }
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        published = write_file_per_key(
            df,
            scratch,
            RunFolder(spark, "sink-test"),
            name=F.col("name"),
            order=["name", "n"],
            text=F.col("n").cast("string"),
            first=(F.col("name") != "hot") | (F.col("n") == min(codes)),
        )
        slices = {r["file_name"]: r["n_slices"] for r in published.collect()}
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert slices["hot"] > 1
    files = read_folder(scratch)
    assert files["hot"] == (",".join(str(c) for c in sorted(codes)) + "\n").encode()
    assert all(files[f"k{i:02d}"] == f"{i}\n".encode() for i in range(40))


def test_ranges_cover_every_slice_in_proportion():
    from keyed_export.sinks.keyed_files import plan_ranges

    plan = plan_ranges([1000, 10, 0, 3000], 8)
    by_slice = {}
    for index, low, high in plan:
        by_slice.setdefault(index, []).append((low, high))
    assert sorted(by_slice) == [0, 1, 2, 3]
    for index, size in enumerate([1000, 10, 0, 3000]):
        spans = by_slice[index]
        assert spans[0][0] == 0 and spans[-1][1] == size
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert len(by_slice[3]) > len(by_slice[0]) >= len(by_slice[1]) == 1


def test_local_destinations_are_not_object_stores():
    from keyed_export.files import is_object_store

    assert not is_object_store("/tmp/some/folder")
    assert not is_object_store("file:/tmp/some/folder")


def test_a_heavily_repeated_code_spreads_over_slices(spark, scratch):
    from keyed_export.plans.export import write_group_files
    from keyed_export.operators.grouping import value_counts

    rows = [(5, 5, 77)] * 30000 + [(g, 1, v) for g in range(40) for v in range(50)]
    counts = value_counts(spark.createDataFrame(rows, "LocNbr long, DeptNbr long, SkuUpcNbr long"))
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        published = write_group_files(counts, scratch, RunFolder(spark, "sink-test"))
        slices = {r["file_name"]: r["n_slices"] for r in published.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    assert slices["5_5.csv"] > 1
    assert read_folder(scratch)["5_5.csv"] == ("5,5," + ",".join(["77"] * 30000) + "\n").encode()
