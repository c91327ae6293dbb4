"""Settings for the Python workers that hash and score texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from keyed_export.session import ship_package

_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows in one Arrow batch. Spark's default of 10,000 suits numbers; of whole texts, that many fill a worker's memory.
BATCH_ROWS = 1_000


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in the workers and keep their batches small.

    A batch size that the session sets itself is left as it is.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)
