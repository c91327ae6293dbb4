"""Rendezvous hashing of record keys over weighted shards.

Every (key, shard) pair has a pseudo-random score that depends on nothing
else, and a record goes to its best shard.  Adding a shard therefore moves
only the records that the new shard wins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyed_export.session import RunFolder

SHARDS = 40


def shard_weights(shards: int | Sequence[float] | Mapping[int, float]) -> dict[int, float]:
    """Shard numbers and weights from a count, a list of weights or a mapping."""
    if isinstance(shards, int):
        return dict.fromkeys(range(shards), 1.0)
    weights = dict(shards) if isinstance(shards, Mapping) else dict(enumerate(shards))
    if not weights or any(w <= 0 for w in weights.values()):
        raise ValueError("every shard needs a weight above 0")
    return weights


def rendezvous_shard(key: Column, shards: int | Sequence[float] | Mapping[int, float]) -> Column:
    """The shard that wins ``key``; a shard gets keys in proportion to its weight.

    The winner has the least ``-ln(u) / weight`` over uniform ``u``.  A null
    key is one more key value.
    """
    options = F.array(
        *(F.struct(F.lit(float(w)).alias("weight"), F.lit(int(s)).alias("shard")) for s, w in shard_weights(shards).items())
    )
    text = F.coalesce(F.concat(F.lit("k"), key.cast("string")), F.lit("null"))

    def cost(option: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(text, option["shard"]), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(uniform) / option["weight"]).alias("cost"), option["shard"].alias("shard"))

    return F.array_min(F.transform(options, cost))["shard"]


def number_rows(df: DataFrame, within: str, name: str = "slot") -> DataFrame:
    """Number the rows of each value of ``within`` from 0, without a gap, as column ``name``.

    No value's rows meet in one task: the rows are written with the number
    of the input split they came from, each split's rows are numbered on
    their own, and every split starts where the earlier ones end.  Null is
    one more value.  A column already called ``name`` is replaced.
    """
    run = RunFolder(df.sparkSession, "numbered-rows")
    kept = [c for c in df.columns if c != name or c == within]
    placed = df.select(
        F.struct(*kept).alias("row"), F.col(within).alias("of"), F.spark_partition_id().alias("split"), F.monotonically_increasing_id().alias("at")
    )
    placed.write.parquet(run.path("rows"))
    rows = df.sparkSession.read.parquet(run.path("rows"))
    earlier = Window.partitionBy("of").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("of", "split").agg(F.count("*").alias("n"))
    starts = sizes.select(
        F.col("of").alias("start_of"), F.col("split").alias("start_split"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    order = Window.partitionBy("split", "of").orderBy("at")
    numbered = rows.withColumn("place", F.row_number().over(order) - 1)
    joined = numbered.join(starts, (F.col("split") == F.col("start_split")) & F.col("of").eqNullSafe(F.col("start_of")))
    return joined.select(*(F.col("row")[c].alias(c) for c in kept if c != name), (F.col("start") + F.col("place")).cast("long").alias(name))


def write_shards(df: DataFrame, path: str, shard: str = "shard", files_per_shard: int = 8) -> None:
    """Write one folder per shard, each dealt over several tasks and files."""
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(files_per_shard))
    df.repartition(F.col(shard), spread).write.partitionBy(shard).parquet(path)


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard, slot and next shard of every document.

    ``size`` is the text's UTF-8 bytes plus 16.  ``shard`` depends on doc_id
    and the number of shards alone; ``grown_shard`` is the shard with one
    more, which is either the same or the new one.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), SHARDS).alias("shard"),
        rendezvous_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
    return number_rows(sized, "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
