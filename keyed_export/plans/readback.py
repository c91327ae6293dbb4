"""Reading an exported dated folder back into catalog rows.

Each file ``<a>_<b>.csv`` holds one line ``a,b,v1,...,vn``.  The folder is
read as text split at commas, so a file's values are records that Spark
splits across tasks like any large text file; no task holds a whole line.
A file split's records arrive in order, so one pass numbers them where they
are read, and nothing is shuffled.  The first two records of a file are its
header and are checked against the file name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_export.operators.destination import EXPORT_FILE_PATTERN

_INTEGER = r"\A-?[0-9]+\z"


def _same_integer(field: Column, name_part: Column) -> Column:
    return F.coalesce(field.rlike(_INTEGER) & (field.try_cast("bigint") == name_part.try_cast("bigint")), F.lit(False))


def _fail(file: Column, why: str) -> Column:
    return F.raise_error(F.concat(F.lit("file "), file, F.lit(" " + why)))


def number_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``_index``, each record's place in its file split, from 0.

    A task may read several splits, one after the other; a new one begins
    where ``file_name`` or ``_block`` changes.
    """
    last, seen = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        names, blocks = batch.column("file_name"), batch.column("_block").to_numpy()
        changed = pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False) | (blocks[1:] != blocks[:-1])
        starts = np.r_[0, np.flatnonzero(changed) + 1]
        lengths = np.diff(np.r_[starts, batch.num_rows])
        index = np.arange(batch.num_rows) - np.repeat(starts, lengths)
        if last == (names[0].as_py(), blocks[0]):
            index[: lengths[0]] += seen
        last, seen = (names[-1].as_py(), blocks[-1]), int(index[-1]) + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(index, pa.int64())], [*batch.schema.names, "_index"])


def parse_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per exported value: ``file_name, LocNbr, DeptNbr, SkuUpcNbr``.

    Files whose name is not ``'<integer>_<integer>.csv'`` are ignored.  A
    header that differs from the file name, or a value that is not a 64-bit
    integer, fails the job naming the file.  Repeated values give repeated
    rows.
    """
    value_bytes = F.octet_length("value")
    records = (
        spark.read.option("lineSep", ",")
        .text(folder)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.regexp_replace("value", r"\n\z", "").alias("_field"),
            # Whether anything follows this record's comma, if it is the file's first.
            (F.col("_metadata.file_size") > value_bytes + 1).alias("_more"),
        )
        .filter(F.col("file_name").rlike(EXPORT_FILE_PATTERN))
    )
    schema = "file_name string, _block long, _field string, _more boolean, _index long"
    numbered = records.mapInArrow(number_records, schema).withColumns(
        {
            "_a": F.regexp_extract("file_name", EXPORT_FILE_PATTERN, 1),
            "_b": F.regexp_extract("file_name", EXPORT_FILE_PATTERN, 2),
        }
    )
    code = F.col("_field").try_cast("bigint")
    place = F.when(F.col("_block") == 0, F.col("_index")).otherwise(F.lit(2))
    header_ok = F.when(place == 0, _same_integer(F.col("_field"), F.col("_a")) & F.col("_more")).otherwise(
        _same_integer(F.col("_field"), F.col("_b"))
    )
    # The checks are part of the filter, so that they also run when the value column is not used.
    is_value = (
        F.when((place < 2) & ~header_ok, _fail(F.col("file_name"), "starts with other numbers than its name"))
        .when(place < 2, F.lit(False))
        .when(F.col("_field").rlike(_INTEGER) & code.isNotNull(), F.lit(True))
        .otherwise(_fail(F.col("file_name"), "holds a field that is not an integer"))
    )
    return numbered.filter(is_value).select(
        "file_name",
        F.col("_a").try_cast("bigint").alias("LocNbr"),
        F.col("_b").try_cast("bigint").alias("DeptNbr"),
        code.alias("SkuUpcNbr"),
    )
