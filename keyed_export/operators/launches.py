"""Validating the scheduler's launch requests for the daily export.

A request names the source table and the destination root; the run date is
the New York calendar date of the moment the request was posted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyed_export.functions.columns import run_date_prefix


def _trimmed(text: Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _blank(text: Column) -> Column:
    return text.isNull() | (_trimmed(text) == "")


def launch_plan(requests: DataFrame) -> DataFrame:
    """Resolve each request: ``launch_id, run_date, accepted, reason, table, folder``.

    A request is refused without a table (reason ``'missing table'``,
    checked first) or without a destination (``'missing destination'``);
    blank text counts as missing.  ``table`` is the trimmed name with its
    spelling kept.  ``folder`` is the destination without trailing slashes,
    then ``/<run_date>/``.  Project, instance, database, worker counts and
    profile do not change the plan.
    """
    run_date = run_date_prefix("requested_at")
    no_table, no_dest = _blank(F.col("table_name")), _blank(F.col("dest_path"))
    reason = F.when(no_table, F.lit("missing table")).when(no_dest, F.lit("missing destination"))
    root = F.regexp_replace(F.col("dest_path"), "/+$", "")
    return requests.select(
        "launch_id",
        run_date.alias("run_date"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.when(~no_table, _trimmed(F.col("table_name"))).alias("table"),
        F.when(~no_dest, F.concat(root, F.lit("/"), run_date, F.lit("/"))).alias("folder"),
    )


def same_day_relaunches(requests: DataFrame) -> DataFrame:
    """Run dates requested more than once: ``run_date, n_requests, first_launch_id, last_launch_id``.

    First is the earliest request (ties to the smaller id), last the latest
    (ties to the larger id).  Later runs of a date overwrite its folder.
    """
    stamped = F.struct("requested_at", "launch_id")
    return (
        requests.groupBy(run_date_prefix("requested_at").alias("run_date"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.min(stamped)["launch_id"].alias("first_launch_id"),
            F.max(stamped)["launch_id"].alias("last_launch_id"),
        )
        .filter(F.col("n_requests") > 1)
    )


def table_spellings(requests: DataFrame) -> DataFrame:
    """How launch requests spell their source table.

    One row per distinct spelling as sent (null included): ``table_name``,
    ``normalized`` (trimmed, lower-cased, letters and digits only; null when
    blank) and ``n_requests``.  Spellings with the same normalized name name
    the same table in a case- and punctuation-blind catalog, such as
    ``ProdSku``, ``PRODSKU`` and ``PROD_SKU``.
    """
    normalized = F.regexp_replace(F.lower(_trimmed(F.col("table_name"))), "[^a-z0-9]", "")
    return requests.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_requests")).select(
        "table_name", F.when(normalized != "", normalized).alias("normalized"), "n_requests"
    )
