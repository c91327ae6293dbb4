"""Operators on tables whose other columns are called like their own, with nulls and repeated rows."""

from __future__ import annotations

from keyed_export.llm import line_dedup, line_quality, sharding, url_filter


def named(spark, rows, columns, extra):
    """Rows with a column of the value "own" for every extra name."""
    return spark.createDataFrame([(*r, *["own"] * len(extra)) for r in rows], [*columns, *extra]).repartition(3)


def test_numbered_rows_keep_null_groups(spark):
    rows = [(k, None if k % 3 == 0 else k % 2) for k in range(50)]
    frame = named(spark, rows, ["key", "group"], ["slot", "_row", "_split", "_start", "_at", "start", "of"])
    got = sharding.number_rows(frame, "group")
    assert got.columns == ["key", "group", "_row", "_split", "_start", "_at", "start", "of", "slot"]
    slots = {}
    for row in got.collect():
        assert row["of"] == "own"
        slots.setdefault(row["group"], []).append(row["slot"])
    assert {g: sorted(s) for g, s in slots.items()} == {g: list(range(sum(x == g for _, x in rows))) for g in (None, 0, 1)}


def test_urls(spark):
    extra = ["host", "suffix", "suffix_share", "features", "probability", "prediction", "label", "verdict", "url_chars"]
    rows = [(1, "https://a.org/x"), (2, None), (2, None), (3, "https://casino.net/?a=1")]
    got = url_filter.judge_urls(named(spark, rows, ["page_id", "url"], extra))
    assert len(set(got.columns)) == len(got.columns)
    assert sorted((r["page_id"], r["host"], r["label"]) for r in got.collect()) == [(1, "a.org", "own"), (2, "", "own"), (2, "", "own"), (3, "casino.net", "own")]


def test_quality_and_lines(spark):
    rows = [(1, "one line of text\nx"), (2, "One line of text"), (None, None)]
    judged = line_quality.with_quality(named(spark, rows, ["doc_id", "text"], ["n_words", "kept", "words"]))
    assert sorted((str(r["doc_id"]), r["n_words"], r["words"]) for r in judged.collect()) == [("1", 5, "own"), ("2", 4, "own"), ("None", 0, "own")]
    cleaned = line_dedup.drop_repeated_lines(named(spark, rows, ["doc_id", "text"], ["_doc", "_body", "_keep", "n_lines", "line"]))
    assert sorted((str(r["doc_id"]), r["n_dropped"], r["_doc"]) for r in cleaned.collect()) == [("1", 0, "own"), ("2", 1, "own"), ("None", 0, "own")]
