"""Removal of lines that several documents share, keeping each in one document.

Line hashes are range-partitioned and sorted by hash, document and position,
so tasks stream over runs of equal lines, and a line that fills many
partitions is spread over them.  What leaves the stream is one compressed
bitmap of kept lines per changed document, not text.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_export.llm.shingles import batch_slices, lines_of
from keyed_export.llm.workers import prepare_workers
from keyed_export.session import RunFolder

#: Shorter lines are never dropped.
MIN_CHARS = 10
_LINES = "line long, chars int, doc long, body long, position int"
_NO_ID = (1 << 63) - 1


def _shared_lines(batches):
    """Stream sorted lines; return those after the first document's, and each partition's edge runs.

    A run at a partition's start may have begun earlier, so all its rows are
    returned with ``edge`` set and settled by the smallest document at any
    partition's edge.
    """
    line = chars = owner = None
    head = True
    for batch in batches:
        names = ("line", "chars", "doc")
        keys, sizes, docs = (batch.column(n).to_numpy(zero_copy_only=False) for n in names)
        if not len(keys):
            continue
        new = np.r_[(keys[0], sizes[0]) != (line, chars), (np.diff(keys) != 0) | (np.diff(sizes) != 0)]
        runs = np.cumsum(new)
        owners = np.r_[0 if owner is None else owner, docs[new]][runs]
        edge = (runs == (1 if line is None else 0)) if head else np.zeros(len(keys), bool)
        head = head and bool(edge[-1])
        line, chars, owner = keys[-1], sizes[-1], owners[-1]
        keep = (docs != owners) | edge
        rows = batch.filter(pa.array(keep))
        yield rows.append_column("owner", pa.array(owners[keep])).append_column("edge", pa.array(edge[keep]))
    if line is not None:  # the last run may go on in the next partition
        values = {"line": line, "chars": chars, "doc": owner, "body": 0, "position": -1, "owner": owner, "edge": True}
        types = {"chars": pa.int32(), "position": pa.int32(), "edge": pa.bool_()}
        yield pa.RecordBatch.from_pydict({k: pa.array([v], types.get(k, pa.int64())) for k, v in values.items()})


def keep_bitmaps(df: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Compressed bitmap of kept lines for every document that loses one.

    Two lines are the same when they are equal without white space at their
    ends and with A-Z lower-cased.  A line of ``min_chars`` code points or
    more that stands in several documents stays only in the one with the
    smallest id, there as often as it occurs.  Rows are told apart by id and
    text (``doc``, ``body``); a null id counts as the largest.  Lines past a
    bitmap's end are kept.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    run = RunFolder(spark, "lines")

    def hash_lines(batches):
        for batch in (part for whole in batches for part in batch_slices(whole, "text")):
            lines = lines_of(batch.column("text"))
            long = np.flatnonzero(lines.lengths >= min_chars)
            owners = pa.array(lines.texts[long])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(lines.hashes[long].view(np.int64)),
                    pa.array(lines.lengths[long].astype(np.int32)),
                    batch.column("doc").take(owners),
                    batch.column("body").take(owners),
                    pa.array(lines.clauses[long].astype(np.int32)),
                ],
                ["line", "chars", "doc", "body", "position"],
            )

    source = df.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("doc"), F.xxhash64(text).alias("body"), F.col(text).alias("text")
    )
    # Written once, so that sampling for the ranges does not hash every text again.
    source.mapInArrow(hash_lines, _LINES).write.parquet(run.path("lines"))
    lines = spark.read.parquet(run.path("lines"))
    order = ["line", "chars", "doc", "position"]
    ranged = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.mapInArrow(_shared_lines, f"{_LINES}, owner long, edge boolean").write.parquet(run.path("shared"))
    shared = spark.read.parquet(run.path("shared"))
    # Two runs per partition at most lie at its edges, so this table is small however many lines there are.
    edges = shared.where("edge").groupBy("line", "chars").agg(F.min("owner").alias("_first"))
    dropped = (
        shared.where("position >= 0")
        .join(F.broadcast(edges), ["line", "chars"], "left")
        .where(F.col("doc") > F.coalesce(F.least("_first", "owner"), "owner"))
    )

    @F.arrow_udf("binary")
    def bitmap(positions: pa.Array) -> pa.Array:
        maps = []
        for places in positions:
            kept = np.ones((max(places.as_py()) // 8 + 1) * 8, dtype=bool)  # whole bytes
            kept[places.as_py()] = False
            maps.append(zlib.compress(np.packbits(kept).tobytes()))
        return pa.array(maps, pa.binary())

    return dropped.groupBy("doc", "body").agg(F.collect_set("position").alias("places")).select(
        "doc", "body", bitmap("places").alias("keep")
    )


def drop_repeated_lines(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS
) -> DataFrame:
    """Apply the bitmaps: ``text`` holds the kept lines, ``n_lines`` and ``n_dropped`` count lines.

    A null or empty text is one empty line; a null stays null.  Columns called
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    maps = keep_bitmaps(df, doc_id, text, min_chars)

    @F.arrow_udf("text string, dropped int")
    def apply(texts: pa.Array, keeps: pa.Array) -> pa.Array:
        kept_texts: list[str | None] = [None] * len(texts)
        counts = np.zeros(len(texts), np.int32)
        for row in np.flatnonzero(keeps.is_valid().to_numpy(zero_copy_only=False)).tolist():
            lines = texts[row].as_py().split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keeps[row].as_py()), np.uint8))[: len(lines)]
            gone = set(np.flatnonzero(bits == 0).tolist())
            kept_texts[row] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
            counts[row] = len(gone)
        return pa.StructArray.from_arrays([pa.array(kept_texts, pa.string()), pa.array(counts)], ["text", "dropped"])

    keyed = df.withColumn("_line_doc", F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID))).withColumn("_line_body", F.xxhash64(text))
    maps = maps.select(F.col("doc").alias("_line_doc"), F.col("body").alias("_line_body"), F.col("keep").alias("_line_keep"))
    # Only texts that lose a line go through Python.
    changed = F.when(F.col("_line_keep").isNotNull(), F.col(text))
    applied = keyed.join(maps, ["_line_doc", "_line_body"], "left").withColumn("_line_kept", apply(changed, "_line_keep"))
    n_lines = F.coalesce(F.regexp_count(text, F.lit("\n")), F.lit(0)) + 1
    return (
        applied.withColumn("n_lines", n_lines.cast("long"))
        .withColumn("n_dropped", F.col("_line_kept.dropped").cast("long"))
        .withColumn(text, F.coalesce("_line_kept.text", text))
        .drop("_line_doc", "_line_body", "_line_keep", "_line_kept")
    )


def document_line_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, dropped lines and a digest of the kept text of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )
