"""The cleaning pipeline on small made-up tables."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from keyed_export.llm import byte_bpe
from keyed_export.session import RunFolder
from tests.llm.test_text_operators import prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, documents, labels, benchmark):
    """A folder with the three tables that the pipeline reads."""
    run = RunFolder(spark, "test")
    rows = [(doc_id, text, "en", "s", None if text is None else len(text)) for doc_id, text in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(run.path("documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(run.path("labels.parquet"))
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(run.path("benchmark.parquet"))
    return run.uri


def test_each_stage_takes_out_what_it_is_for(spark):
    shared, passage = "a line that two of the documents share", " ".join(prose(20, 12))
    one, two, three = (" ".join(prose(k, 60)) for k in (21, 22, 23))
    near = three.replace(three.split()[30], "changed")
    documents = [
        (1, f"{one}\n{shared}"), (12, near), (3, f"{two}\n{shared}"), (4, f"Well. {passage} end"), (5, "You idiot, I will kill you."),
        (6, None), (7, ""), (8, shared), (9, three), (9, three), (None, "river stone"),
    ]
    folder = tables(spark, documents, [], [(1, passage), (2, None)])
    tokens = corpus_pipeline.run(spark, folder).collect()
    # 12 is a near copy, 4 holds a test passage, 5 is toxic, 8 has only a line of another document, and 9 stands there once.
    assert Counter(r["doc_id"] for r in tokens) == Counter([1, 3, 6, 7, 9, None])
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(byte_bpe.default_rank_file()))
    texts = {r["doc_id"]: coder.decode(r["token_ids"]).decode() for r in tokens}
    assert texts == {1: f"{one}\n{shared}", 3: two, 6: "", 7: "", 9: three, None: "river stone"}
    assert all(r["n_tokens"] == len(r["token_ids"]) for r in tokens)


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, tables(spark, [], [], [])).count() == 0
