"""Checking an exported dated folder against the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_export.files import join
from keyed_export.functions.columns import composite_key, file_name
from keyed_export.operators.destination import export_files, list_dated_folder
from keyed_export.operators.grouping import GROUP, VALUE
from keyed_export.operators.validation import export_rows
from keyed_export.plans.readback import parse_export_folder


def group_fingerprints(codes: DataFrame) -> DataFrame:
    """Per group, numbers that are equal exactly when the codes are, whatever their order.

    ``n`` counts the rows; the four other numbers are sums of 32-bit parts
    of two hashes of each code, so repeats count and different codes agree
    only with a probability below one in 10^18.
    """
    halves = []
    for seed in (1, 2):
        hashed = F.xxhash64(VALUE, F.lit(seed))
        halves += [hashed.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(hashed, 32)]
    return codes.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), *(F.sum(h).alias(f"h{k}") for k, h in enumerate(halves)))


def verify_dated_folder(spark: SparkSession, catalog: DataFrame, dest: str, run_date: str) -> DataFrame:
    """Groups whose file and catalog rows hold different codes, repeats counted and order ignored.

    ``LocNbr, DeptNbr, status`` (``'missing file'``, ``'surplus file'`` when
    the catalog has no rows, else ``'wrong codes'``), ``n_missing`` (the
    catalog's codes that the file lacks) and ``n_surplus`` (the file's codes
    that the catalog lacks).  Files are only read.  A null in the catalog's
    three columns fails the job, naming the column, and so does a file whose
    content is no export line.

    Files and catalog are first compared by one fingerprint per group.  Only
    the codes of groups that differ are shuffled, so checking a sound folder
    costs two map-side aggregates.
    """
    rows = export_rows(catalog)
    files = export_files(list_dated_folder(spark, dest, run_date)).filter(F.col("base") == file_name(composite_key()))
    files = files.select(*GROUP)
    if files.isEmpty():
        in_files = rows.limit(0)
    else:
        parsed = parse_export_folder(spark, join(dest, run_date))
        in_files = parsed.filter(F.col("file_name") == file_name(composite_key())).select(*GROUP, VALUE)

    numbers = ["n", *(f"h{k}" for k in range(4))]
    found = group_fingerprints(in_files).select(*GROUP, F.struct(*numbers).alias("_found"))
    known = group_fingerprints(rows).select(*GROUP, F.struct(*numbers).alias("_known"))
    differing = found.join(known, list(GROUP), "full_outer").filter(~F.col("_found").eqNullSafe(F.col("_known")))
    faulty = differing.join(files.withColumn("_file", F.lit(True)), list(GROUP), "left").select(
        *GROUP,
        F.when(F.col("_file").isNull(), "missing file")
        .when(F.col("_known").isNull(), "surplus file")
        .otherwise("wrong codes")
        .alias("status"),
    )

    signed = rows.withColumn("_sign", F.lit(1)).unionByName(in_files.withColumn("_sign", F.lit(-1)))
    lacking = signed.join(faulty.select(*GROUP), list(GROUP), "left_semi").groupBy(*GROUP, VALUE).agg(F.sum("_sign").alias("_net"))
    counted = lacking.groupBy(*GROUP).agg(
        F.sum(F.greatest("_net", F.lit(0))).alias("n_missing"), F.sum(F.greatest(-F.col("_net"), F.lit(0))).alias("n_surplus")
    )
    return faulty.join(counted, list(GROUP)).select(*GROUP, "status", "n_missing", "n_surplus")
