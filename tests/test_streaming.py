"""The streaming export ends with the files of the batch export of the changed catalog."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest

from keyed_export.operators.changes import apply_changes
from keyed_export.plans.export import catalog_export
from keyed_export.streaming import CatalogStream

SCHEMA = "change_id long, op string, LocNbr long, DeptNbr long, SkuUpcNbr long, commit_ts timestamp, ingest_ts timestamp"
T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
# A made-up catalog and change feed for the test; LATE holds a repeated, a late and a malformed change.
SNAPSHOT = [(1, 1, 5), (1, 1, 5), (1, 1, 6), (2, 2, 7), (3, 3, 8)]
EARLY = [
    (1, "I", 1, 1, 9, T0, T0),
    (2, " d", 1, 1, 5, T0 + timedelta(hours=2), T0 + timedelta(hours=2)),
    (3, "D", 3, 3, 8, T0, T0),
]
LATE = [
    (2, " d", 1, 1, 5, T0 + timedelta(hours=2), T0 + timedelta(hours=9)),
    (4, "I", 1, 1, 5, T0 + timedelta(hours=1), T0 + timedelta(hours=30)),
    (5, "i", 4, 4, 1, T0, T0 + timedelta(hours=3)),
    (6, "U", 2, 2, 7, T0, T0 + timedelta(hours=3)),
]


def files(root):
    return {n: open(os.path.join(root, n), "rb").read() for n in sorted(os.listdir(root))}


def test_restarted_stream_matches_batch_export(spark, scratch):
    landing, dest, state = (os.path.join(scratch, n) for n in ("landing", "dest", "state"))
    snapshot = spark.createDataFrame(SNAPSHOT, "LocNbr long, DeptNbr long, SkuUpcNbr long")
    stream = CatalogStream(spark, snapshot, dest, "20250102", state)
    for rows in (EARLY, LATE):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        changes = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        for query in stream.start(changes):
            query.awaitTermination()
    expected_root = os.path.join(scratch, "batch")
    catalog_export(apply_changes(snapshot, spark.createDataFrame(EARLY + LATE, SCHEMA)), expected_root, "20250102")
    expected = files(os.path.join(expected_root, "20250102"))
    got = files(os.path.join(dest, "20250102"))
    assert expected == {"1_1.csv": b"1,1,6,9\n", "2_2.csv": b"2,2,7\n", "4_4.csv": b"4,4,1\n"}
    assert {k: v for k, v in got.items() if k != "3_3.csv"} == expected
    assert sorted(tuple(r) for r in stream.quarantined().collect()) == [(6, "U", "bad op")]


def test_the_snapshot_is_read_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "LocNbr long, DeptNbr long, SkuUpcNbr long"
    snapshot = spark.createDataFrame(SNAPSHOT, schema).mapInArrow(counted, schema)
    stream = CatalogStream(spark, snapshot, os.path.join(scratch, "dest"), "20250102", os.path.join(scratch, "state"))
    stream.ensure_snapshot()
    assert stream.current_catalog().count() == len(set(SNAPSHOT))
    assert read.value == len(SNAPSHOT)


def test_a_bucket_emptied_by_deletes_is_replaced(spark, scratch):
    landing, dest, state = (os.path.join(scratch, n) for n in ("landing", "dest", "state"))
    snapshot = spark.createDataFrame([(7, 7, 1), (7, 7, 2)], "LocNbr long, DeptNbr long, SkuUpcNbr long")
    stream = CatalogStream(spark, snapshot, dest, "20250102", state, buckets=1)
    deletes = [(1, "D", 7, 7, 1, T0, T0), (2, "D", 7, 7, 2, T0, T0)]
    spark.createDataFrame(deletes, SCHEMA).write.parquet(landing)
    for query in stream.start(spark.readStream.schema(SCHEMA).parquet(landing)):
        query.awaitTermination()
    assert stream.current_catalog().count() == 0
    assert files(os.path.join(dest, "20250102")) == {"7_7.csv": b"7,7,1,2\n"}
    assert [tuple(r) for r in stream.emptied_groups().collect()] == [(7, 7, "20250102/7_7.csv")]


def test_a_batch_repeated_after_a_stop_gives_the_same_catalog(spark, scratch):
    # Made-up catalog and decisions for the test.
    rows = [(g, 1, code) for g in range(20) for code in range(5)]
    snapshot = spark.createDataFrame(rows, "LocNbr long, DeptNbr long, SkuUpcNbr long")
    dest, state = os.path.join(scratch, "dest"), os.path.join(scratch, "state")
    CatalogStream(spark, snapshot, dest, "20250102", state, buckets=8).ensure_snapshot()
    batch = spark.createDataFrame(
        [(3, 1, 99, ("I",)), (4, 1, 0, ("D",))], "LocNbr long, DeptNbr long, SkuUpcNbr long, latest struct<op: string>"
    )
    expected = sorted(set(rows) - {(4, 1, 0)} | {(3, 1, 99)})
    for stop_before_commit in (True, False, False):
        stream = CatalogStream(spark, snapshot, dest, "20250102", state)
        if stop_before_commit:

            def stop(*_):
                raise InterruptedError

            stream._commit = stop
            with pytest.raises(InterruptedError):
                stream.apply_batch(batch, 0)
            assert stream.current_catalog().count() == len(rows)
        else:
            stream.apply_batch(batch, 0)
            assert sorted(tuple(r)[:3] for r in stream.current_catalog().collect()) == expected
    exported = files(os.path.join(dest, "20250102"))
    assert exported["3_1.csv"] == b"3,1,0,1,2,3,4,99\n" and exported["4_1.csv"] == b"4,1,1,2,3,4\n"


def test_a_batch_reads_and_rewrites_only_touched_buckets(spark, scratch):
    snapshot = spark.createDataFrame([(g, 1, 5) for g in range(40)], "LocNbr long, DeptNbr long, SkuUpcNbr long")
    stream = CatalogStream(spark, snapshot, os.path.join(scratch, "d"), "20250102", os.path.join(scratch, "s"), buckets=8)
    stream.ensure_snapshot()
    before = stream._committed(0)["folders"]
    one = spark.createDataFrame([(3, 1, 6, ("I",))], "LocNbr long, DeptNbr long, SkuUpcNbr long, latest struct<op: string>")
    stream.apply_batch(one, 0)
    after = stream._committed(1)["folders"]
    assert len(before) > 1 and sum(before[b] != after[b] for b in before) == 1
