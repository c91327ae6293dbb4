"""The spark-submit entry runs the export from files."""

from __future__ import annotations

import os

import pytest

from keyed_export import cli


def test_cli_exports_files_and_writes_the_manifest(spark, scratch, capsys):
    source = os.path.join(scratch, "catalog")
    rows = [(12, 101, 987654001), (12, 101, 987654002), (13, 201, 987654004)]
    spark.createDataFrame(rows, "LocNbr long, DeptNbr long, SkuUpcNbr long").write.parquet(source)
    dest, manifest = os.path.join(scratch, "dest"), os.path.join(scratch, "manifest")
    cli.main(["--files", source, "--dest", dest, "--run-date", "20240115", "--manifest", manifest])
    assert "published 2 files" in capsys.readouterr().out
    assert sorted(os.listdir(os.path.join(dest, "20240115"))) == ["12_101.csv", "13_201.csv"]
    assert spark.read.parquet(manifest).count() == 2


def test_cli_needs_a_source_and_a_destination():
    with pytest.raises(SystemExit):
        cli.parse_args(["--dest", "/x"])
    with pytest.raises(SystemExit):
        cli.parse_args(["--table", "prod_sku"])


def test_cli_database_export_needs_a_partition_column_and_bounds(spark, scratch):
    with pytest.raises(SystemExit, match="--partition-column"):
        cli.main(["--jdbc-url", "jdbc:none", "--table", "prod_sku", "--dest", scratch])
