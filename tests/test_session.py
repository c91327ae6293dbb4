"""The shared work folder, run folders and shipping the package to workers."""

from __future__ import annotations

import os

from keyed_export.session import RunFolder, ship_package, shared_work_root


def test_work_root_is_the_sessions_checkpoint_folder(spark):
    assert shared_work_root(spark) == spark.sparkContext.getCheckpointDir()


def test_run_folders_are_unique_and_remove_only_themselves(spark):
    first, second = RunFolder(spark, "case"), RunFolder(spark, "case")
    assert first.uri != second.uri
    spark.range(3).write.parquet(first.path("a"))
    spark.range(3).write.parquet(second.path("a"))
    first.remove()
    assert not os.path.exists(first.uri.removeprefix("file:"))
    assert spark.read.parquet(second.path("a")).count() == 3


def test_shipping_runs_once_per_application(spark):
    files_before = set(spark.sparkContext.listFiles)
    ship_package(spark)
    assert set(spark.sparkContext.listFiles) == files_before
