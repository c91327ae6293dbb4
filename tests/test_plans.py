"""Plan shape: pruned scans, map-side combining, no Python in the hot path."""

from __future__ import annotations

import re

from keyed_export.operators import changes, grouping, validation


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_export_rows_read_only_three_columns(spark, sf001, capsys):
    rows = validation.export_rows(spark.read.parquet(sf001 + "/prod_sku.parquet"))
    text = plan(grouping.value_counts(rows), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas == ["struct<LocNbr:bigint,DeptNbr:bigint,SkuUpcNbr:bigint>"]
    assert "partial_count" in text


def test_group_lines_stay_in_the_jvm(spark, sf001, capsys):
    rows = validation.export_rows(spark.read.parquet(sf001 + "/prod_sku.parquet"))
    text = plan(grouping.group_collect(rows), capsys)
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "WholeStageCodegen" in text or "HashAggregate" in text


def test_change_merge_joins_without_another_shuffle(spark, sf001, capsys):
    snapshot = validation.export_rows(spark.read.parquet(sf001 + "/prod_sku.parquet"))
    feed = spark.read.parquet(sf001 + "/prod_sku_changes.parquet")
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(changes.triple_delta(snapshot, feed), capsys)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    exchanges = re.findall(r"^\(\d+\) Exchange", text, flags=re.M)
    assert len(exchanges) == 2
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
