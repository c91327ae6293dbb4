"""Reading the catalog by name, from files, or (argument checks only) from a database."""

from __future__ import annotations

import pytest

from keyed_export.sources import read_database_table, scan_named_table


def test_named_table_from_the_catalog_and_from_files(spark, sf001):
    spark.read.parquet(sf001 + "/prod_sku.parquet").createOrReplaceTempView("prod_sku_view")
    by_name = scan_named_table(spark, " prod_sku_view ")
    by_files = scan_named_table(spark, "prod_sku", sf001)
    assert by_name.columns == by_files.columns and len(by_files.columns) == 10
    assert by_name.count() == by_files.count()


def test_empty_table_name_is_refused(spark):
    with pytest.raises(ValueError):
        scan_named_table(spark, "  ")


@pytest.mark.parametrize("bounds,parts", [((0, 10), 1), ((10, 10), 4)])
def test_database_reads_need_parallel_ranges(spark, bounds, parts):
    with pytest.raises(ValueError):
        read_database_table(
            spark, "jdbc:none", "t", partition_column="id", lower_bound=bounds[0], upper_bound=bounds[1], num_partitions=parts
        )
