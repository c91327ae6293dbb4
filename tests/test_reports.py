"""Profiling, listing and launch reports against brute-force answers."""

from __future__ import annotations
from datetime import datetime, timezone

import duckdb

from keyed_export.operators import launches

ODD = [(1, 1, 5), (1, 1, 5), (1, 1, 9), (None, 1, 5), (2, 3, 5), (2, 3, None), (1, 11, 5), (11, 1, 6)]
SCHEMA = "LocNbr long, DeptNbr long, SkuUpcNbr long"


def test_launch_plan_and_relaunches(spark):
    # Made-up launch requests; the bucket paths are invented for the test.
    requests = spark.createDataFrame(
        [
            (1, datetime(2024, 3, 10, 4, 59, tzinfo=timezone.utc), " ProdSku ", "gs://x/out/"),
            (2, datetime(2024, 3, 10, 5, 1, tzinfo=timezone.utc), "PRODSKU", None),
            (3, datetime(2024, 3, 10, 5, 1, tzinfo=timezone.utc), "  ", "gs://x/out"),
            (4, datetime(2024, 3, 11, 3, 0, tzinfo=timezone.utc), "PROD_SKU", "gs://x/out//"),
            (5, datetime(2024, 7, 1, 12, 0, tzinfo=timezone.utc), "\tprodsku\n", "\t"),
        ],
        "launch_id long, requested_at timestamp, table_name string, dest_path string",
    )
    plan = {r["launch_id"]: tuple(r)[1:] for r in launches.launch_plan(requests).collect()}
    assert plan[1] == ("20240309", True, None, "ProdSku", "gs://x/out/20240309/")
    assert plan[2] == ("20240310", False, "missing destination", "PRODSKU", None)
    assert plan[3] == ("20240310", False, "missing table", None, "gs://x/out/20240310/")
    assert plan[4] == ("20240310", True, None, "PROD_SKU", "gs://x/out/20240310/")
    assert plan[5] == ("20240701", False, "missing destination", "prodsku", None)
    again = {r["run_date"]: tuple(r)[1:] for r in launches.same_day_relaunches(requests).collect()}
    assert again == {"20240310": (3, 2, 4)}

