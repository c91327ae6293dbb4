"""Reports on small made-up tables whose expected rows are written out."""

from __future__ import annotations

import os

import pytest

from keyed_export.operators import grouping, launches

CATALOG = [(10, 1, 7), (9, 1, 100), (9, 1, 9), (9, 1, 10), (9, 1, 9), (100, 1, 3), (2, 2, 1), (2, 2, 1), (2, 2, -4)]


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(CATALOG, "LocNbr long, DeptNbr long, SkuUpcNbr long")


def test_codes_are_gathered_in_numeric_order_with_repeats(catalog):
    got = sorted(tuple(r) for r in grouping.group_collect(catalog).collect())
    assert got == [(2, 2, 3, [-4, 1, 1]), (9, 1, 4, [9, 9, 10, 100]), (10, 1, 1, [7]), (100, 1, 1, [3])]


def test_table_spellings_share_a_normalized_name(spark):
    # Made-up launch requests for the test.
    names = ["ProdSku", "PROD_SKU ", "ProdSku", None, " ", "other"]
    requests = spark.createDataFrame([(n,) for n in names], "table_name string")
    got = {tuple(r) for r in launches.table_spellings(requests).collect()}
    assert got == {("ProdSku", "prodsku", 2), ("PROD_SKU ", "prodsku", 1), (None, None, 1), (" ", None, 1), ("other", "other", 1)}
