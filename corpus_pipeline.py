"""Cleaning pipeline from raw documents to token ids.

Each stage takes the documents that the one before it kept, as a table of its
own, and all but the last return the columns of ``documents``:

1. toxicity: toxic documents go.
2. line dedup: a line that several documents share stays in one of them.
3. near duplicates: one document of each group stays, that with the smallest id.
4. decontamination: documents that hold a benchmark passage go.
5. tokens: every text becomes token ids.

Run it with ``run(spark, tables)``, where ``tables`` is the folder that holds
``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_export.llm.byte_bpe import default_rank_file, encode_texts
from keyed_export.llm.decontamination import with_contamination
from keyed_export.llm.jaccard_join import jaccard_components
from keyed_export.llm.line_dedup import drop_repeated_lines
from keyed_export.llm.toxicity import THRESHOLD, fitted_lexicon, with_toxicity
from keyed_export.session import RunFolder

#: Near duplicates share this percentage of their runs of so many words.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def remove_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents below the toxicity threshold; term weights come from ``labels``."""
    terms = fitted_lexicon(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return with_toxicity(docs, terms, name="_toxicity").where(F.col("_toxicity.score") < THRESHOLD).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document, with shared lines left in the first one only and ``n_chars`` counted anew.

    A document all of whose lines stand elsewhere is left with an empty text
    and goes.
    """
    cleaned = drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    n_chars = F.when(F.col("n_dropped") == 0, F.col("n_chars")).otherwise(F.length("text")).cast("long")
    return cleaned.withColumn("n_chars", n_chars).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates, and every document that is in none.

    Rows that repeat both id and text are one document; rows that share only
    an id are several.
    """
    keyed = docs.withColumns({"_row": F.xxhash64("doc_id", "text"), "_other": F.xxhash64("text", "doc_id")})
    groups = jaccard_components(keyed, "_row", size=NEAR_WORDS, percent=NEAR_PERCENT).select("_row", "component_id")
    ids = keyed.select("_row", "doc_id").distinct()
    # Rows without an id come last.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.join(ids, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    kept = keyed.join(first.select("first._row"), "_row", "left_semi")
    return kept.dropDuplicates(["_row", "_other"]).select(docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without any benchmark passage."""
    checked = with_contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return checked.where("n_hit = 0").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every remaining document."""
    encoded = encode_texts(docs, default_rank_file())
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder and read again."""
    folder = RunFolder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables).write.parquet(folder.path(f"stage-{number}"))
        docs = spark.read.parquet(folder.path(f"stage-{number}"))
    return docs
