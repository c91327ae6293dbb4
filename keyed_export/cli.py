"""Command-line entry for the daily export, for ``spark-submit``.

Examples::

    spark-submit --py-files keyed_export.zip -m keyed_export.cli \\
        --table catalog.retail.prod_sku --dest s3a://bucket/upc-export

    spark-submit ... -m keyed_export.cli --files /data/prod_sku.parquet \\
        --dest /exports --run-date 20250102

    spark-submit ... -m keyed_export.cli --jdbc-url jdbc:postgresql://db/catalog \\
        --table prod_sku --partition-column SkuNbr --lower-bound 0 \\
        --upper-bound 100000000 --partitions 64 --dest /exports

The run date defaults to today's New York date.  The manifest (one row per
written file) is printed as a count and, with ``--manifest``, written as
Parquet.  The job fails, and publishes nothing, on a null or non-integer
column.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from keyed_export.plans.database import export_database_table
from keyed_export.plans.export import catalog_export
from keyed_export.sources.tables import scan_named_table


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Export the catalog as one CSV file per division and department.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help="catalog table name (or database table with --jdbc-url)")
    source.add_argument("--files", help="path of the catalog's files")
    parser.add_argument("--format", default="parquet", help="file format for --files")
    parser.add_argument("--jdbc-url", help="read --table from this database")
    parser.add_argument("--partition-column", help="integer column that splits a database read")
    parser.add_argument("--lower-bound", type=int)
    parser.add_argument("--upper-bound", type=int)
    parser.add_argument("--partitions", type=int, default=16)
    parser.add_argument("--dest", required=True, help="destination root for the dated folders")
    parser.add_argument("--run-date", help="yyyyMMdd; default today's New York date")
    parser.add_argument("--manifest", help="write the manifest as Parquet here")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("keyed-export").getOrCreate()
    if args.jdbc_url:
        if args.table is None or args.partition_column is None or args.lower_bound is None or args.upper_bound is None:
            raise SystemExit("--jdbc-url needs --table, --partition-column, --lower-bound and --upper-bound")
        manifest = export_database_table(
            spark,
            args.jdbc_url,
            args.table,
            args.dest,
            args.run_date,
            partition_column=args.partition_column,
            lower_bound=args.lower_bound,
            upper_bound=args.upper_bound,
            num_partitions=args.partitions,
        )
    elif args.files:
        manifest = catalog_export(spark.read.format(args.format).load(args.files), args.dest, args.run_date)
    else:
        manifest = catalog_export(scan_named_table(spark, args.table), args.dest, args.run_date)
    if args.manifest:
        manifest.write.mode("errorifexists").parquet(args.manifest)
    print(f"published {manifest.count()} files")


if __name__ == "__main__":
    main()
