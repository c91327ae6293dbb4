"""Jobs over the odd tables (nulls, repeated rows, repeated keys).

Jobs that skip or report nulls must equal their DuckDB statements; jobs that
need every number must fail naming a column.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from keyed_export import job_sql, jobs
from tests.conftest import tables
from tests.oracle import assert_same_rows

TOLERANT = {
    "catalog_columns": (jobs.catalog_columns, job_sql.CATALOG_COLUMNS_SQL),
    "catalog_preflight": (jobs.catalog_preflight, job_sql.PREFLIGHT_SQL),
    "catalog_duplicates": (jobs.catalog_duplicates, job_sql.DUPLICATE_TRIPLES_SQL),
    "codes_in_several_groups": (jobs.codes_in_several_groups, job_sql.CODES_IN_SEVERAL_GROUPS_SQL),
    "stale_export_files": (jobs.stale_export_files, job_sql.STALE_FILES_SQL),
    "destination_folders": (jobs.destination_folders, job_sql.DESTINATION_SUMMARY_SQL),
    "launch_plan": (jobs.launch_plan, job_sql.LAUNCH_PLAN_SQL),
    "same_day_relaunches": (jobs.same_day_relaunches, job_sql.SAME_DAY_RELAUNCHES_SQL),
    "launch_run_dates": (jobs.launch_run_dates, job_sql.LAUNCH_RUN_DATES_SQL),
    "change_quarantine": (jobs.change_quarantine, job_sql.CHANGE_QUARANTINE_SQL),
    "catalog_history": (jobs.catalog_history, job_sql.VALIDITY_PERIODS_SQL),
    "overlapping_groups": (jobs.overlapping_groups, job_sql.OVERLAPPING_GROUPS_SQL),
    "apply_catalog_changes": (jobs.apply_catalog_changes, job_sql.CATALOG_AFTER_CHANGES_SQL),
}

STRICT = [
    jobs.checked_catalog_columns,
    jobs.catalog_key_values,
    jobs.catalog_code_texts,
    jobs.catalog_group_codes,
    jobs.catalog_lines,
    jobs.largest_groups,
    jobs.missing_daily_files,
    jobs.changed_export_groups,
    jobs.group_code_delta,
    jobs.export_snapshot,
    jobs.group_slices,
    jobs.export_missed_days,
]


@pytest.mark.parametrize("name", sorted(TOLERANT))
def test_tolerant_jobs_match_reference_sql(spark, name):
    job, sql = TOLERANT[name]
    assert assert_same_rows(job(spark, tables("odd")), tables("odd"), sql) > 0


@pytest.mark.parametrize("job", STRICT, ids=lambda j: j.__name__)
def test_strict_jobs_fail_naming_a_column(spark, job):
    with pytest.raises(PySparkException, match="column (LocNbr|DeptNbr|SkuUpcNbr) holds a null"):
        job(spark, tables("odd")).count()
