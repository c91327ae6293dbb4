"""Every job over the sf0.01 tables equals its DuckDB statement."""

from __future__ import annotations

import pytest

from keyed_export import job_sql, jobs
from tests.oracle import assert_same_rows

CASES = {
    "scan_catalog": (jobs.scan_catalog, job_sql.CATALOG_ROWS_SQL),
    "catalog_columns": (jobs.catalog_columns, job_sql.CATALOG_COLUMNS_SQL),
    "checked_catalog_columns": (jobs.checked_catalog_columns, job_sql.CATALOG_COLUMNS_SQL),
    "catalog_key_values": (jobs.catalog_key_values, job_sql.KEY_VALUE_PAIRS_SQL),
    "catalog_group_codes": (jobs.catalog_group_codes, job_sql.GROUP_CODE_LISTS_SQL),
    "catalog_group_keys": (jobs.catalog_group_keys, job_sql.GROUP_KEYS_SQL),
    "catalog_code_texts": (jobs.catalog_code_texts, job_sql.CODE_TEXTS_SQL),
    "catalog_joined_codes": (jobs.catalog_joined_codes, job_sql.JOINED_CODES_SQL),
    "catalog_key_parts": (jobs.catalog_key_parts, job_sql.KEY_PARTS_SQL),
    "catalog_lines": (jobs.catalog_lines, job_sql.GROUP_LINES_SQL),
    "launch_run_dates": (jobs.launch_run_dates, job_sql.LAUNCH_RUN_DATES_SQL),
    "catalog_output_paths": (jobs.catalog_output_paths, job_sql.OUTPUT_PATHS_SQL),
    "catalog_lines_as_text": (jobs.catalog_lines_as_text, job_sql.TEXT_LINES_SQL),
    "catalog_lines_per_file": (jobs.catalog_lines_per_file, job_sql.FILE_PER_GROUP_SQL),
    "export_snapshot": (jobs.export_snapshot, job_sql.EXPORTED_FILES_SQL),
    "export_snapshot_manifest": (jobs.export_snapshot_manifest, job_sql.EXPORT_MANIFEST_SQL),
    "catalog_preflight": (jobs.catalog_preflight, job_sql.PREFLIGHT_SQL),
    "catalog_duplicates": (jobs.catalog_duplicates, job_sql.DUPLICATE_TRIPLES_SQL),
    "codes_in_several_groups": (jobs.codes_in_several_groups, job_sql.CODES_IN_SEVERAL_GROUPS_SQL),
    "largest_groups": (jobs.largest_groups, job_sql.LARGEST_GROUPS_SQL),
    "stale_export_files": (jobs.stale_export_files, job_sql.STALE_FILES_SQL),
    "destination_folders": (jobs.destination_folders, job_sql.DESTINATION_SUMMARY_SQL),
    "missing_daily_files": (jobs.missing_daily_files, job_sql.MISSING_DAILY_FILES_SQL),
    "launch_plan": (jobs.launch_plan, job_sql.LAUNCH_PLAN_SQL),
    "same_day_relaunches": (jobs.same_day_relaunches, job_sql.SAME_DAY_RELAUNCHES_SQL),
    "change_quarantine": (jobs.change_quarantine, job_sql.CHANGE_QUARANTINE_SQL),
    "apply_catalog_changes": (jobs.apply_catalog_changes, job_sql.CATALOG_AFTER_CHANGES_SQL),
    "changed_export_groups": (jobs.changed_export_groups, job_sql.CHANGED_GROUPS_SQL),
    "group_code_delta": (jobs.group_code_delta, job_sql.CODE_DELTA_SQL),
    "export_plan": (jobs.export_plan, job_sql.EXPORT_PLAN_SQL),
    "export_snapshot_then_changes": (jobs.export_snapshot_then_changes, job_sql.CHANGED_CATALOG_FILES_SQL),
    "launch_table_spellings": (jobs.launch_table_spellings, job_sql.LAUNCH_TABLE_SPELLINGS_SQL),
    "catalog_history": (jobs.catalog_history, job_sql.VALIDITY_PERIODS_SQL),
    "group_slices": (jobs.group_slices, job_sql.GROUP_SLICES_SQL),
    "overlapping_groups": (jobs.overlapping_groups, job_sql.OVERLAPPING_GROUPS_SQL),
    "export_missed_days": (jobs.export_missed_days, job_sql.MISSED_DAY_FILES_SQL),
    "daily_export_diff": (jobs.daily_export_diff, job_sql.DAILY_EXPORT_DIFF_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    n = assert_same_rows(job(spark, sf001), sf001, sql)
    assert n > 0
