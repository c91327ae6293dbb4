"""Reference SQL for the jobs in :mod:`keyed_export.jobs`, written for DuckDB.

Each statement reads the tables registered as views under their own names
(``prod_sku``, ``prod_sku_changes``, ``launch_requests``, ``dest_listing``)
and states what the job of the same subject returns.  The test suite runs
both and compares the results; the statements are independent of Spark.
"""

_LINES = """
WITH grouped AS (
  SELECT LocNbr, DeptNbr, count(*) AS n_values, count(DISTINCT SkuUpcNbr) AS n_distinct,
         string_agg(CAST(SkuUpcNbr AS VARCHAR), ',' ORDER BY SkuUpcNbr) AS codes
  FROM prod_sku GROUP BY LocNbr, DeptNbr
), lines AS (
  SELECT LocNbr, DeptNbr, n_values, n_distinct, LocNbr || '_' || DeptNbr AS group_key,
         LocNbr || ',' || DeptNbr || ',' || codes AS line
  FROM grouped
)
"""

_USABLE_CHANGES = """
WITH usable AS (
  SELECT LocNbr, DeptNbr, SkuUpcNbr, commit_ts, change_id,
         upper(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) AS op
  FROM prod_sku_changes
  WHERE LocNbr IS NOT NULL AND DeptNbr IS NOT NULL AND SkuUpcNbr IS NOT NULL
    AND upper(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) IN ('I', 'D')
), latest AS (
  SELECT LocNbr, DeptNbr, SkuUpcNbr, op FROM usable
  QUALIFY row_number() OVER (PARTITION BY LocNbr, DeptNbr, SkuUpcNbr ORDER BY commit_ts DESC, change_id DESC) = 1
), before AS (
  SELECT LocNbr, DeptNbr, SkuUpcNbr, count(*) AS n_before FROM prod_sku GROUP BY ALL
), delta AS (
  SELECT coalesce(b.LocNbr, l.LocNbr) AS LocNbr, coalesce(b.DeptNbr, l.DeptNbr) AS DeptNbr,
         coalesce(b.SkuUpcNbr, l.SkuUpcNbr) AS SkuUpcNbr, coalesce(b.n_before, 0) AS n_before,
         CASE WHEN l.op IS NULL THEN b.n_before WHEN l.op = 'I' THEN 1 ELSE 0 END AS n_after
  FROM before b FULL OUTER JOIN latest l USING (LocNbr, DeptNbr, SkuUpcNbr)
)
"""

CATALOG_ROWS_SQL = "SELECT * FROM prod_sku"

CATALOG_COLUMNS_SQL = "SELECT LocNbr, DeptNbr, SkuUpcNbr FROM prod_sku"

KEY_VALUE_PAIRS_SQL = (
    "SELECT LocNbr || '_' || DeptNbr AS group_key, CAST(SkuUpcNbr AS VARCHAR) AS value FROM prod_sku"
)

GROUP_CODE_LISTS_SQL = """
SELECT LocNbr, DeptNbr, count(*) AS n_values, list(SkuUpcNbr ORDER BY SkuUpcNbr) AS upcs
FROM prod_sku GROUP BY LocNbr, DeptNbr
"""

GROUP_KEYS_SQL = "SELECT DISTINCT LocNbr, DeptNbr, LocNbr || '_' || DeptNbr AS group_key FROM prod_sku"

CODE_TEXTS_SQL = "SELECT SkuUpcNbr, CAST(SkuUpcNbr AS VARCHAR) AS value FROM prod_sku"

JOINED_CODES_SQL = """
SELECT LocNbr || '_' || DeptNbr AS group_key,
       ',' || string_agg(CAST(SkuUpcNbr AS VARCHAR), ',' ORDER BY SkuUpcNbr) AS joined
FROM prod_sku GROUP BY LocNbr, DeptNbr
"""

KEY_PARTS_SQL = """
SELECT DISTINCT LocNbr || '_' || DeptNbr AS group_key, CAST(LocNbr AS VARCHAR) AS division,
       CAST(DeptNbr AS VARCHAR) AS department
FROM prod_sku
"""

GROUP_LINES_SQL = _LINES + "SELECT group_key, line FROM lines"

LAUNCH_RUN_DATES_SQL = """
SELECT launch_id, strftime(timezone('America/New_York', requested_at), '%Y%m%d') AS run_date
FROM launch_requests
"""

OUTPUT_PATHS_SQL = """
SELECT DISTINCT LocNbr || '_' || DeptNbr AS group_key, '20250102/' || LocNbr || '_' || DeptNbr || '.csv' AS path
FROM prod_sku
"""

TEXT_LINES_SQL = _LINES + "SELECT line FROM lines"

FILE_PER_GROUP_SQL = _LINES + "SELECT group_key || '.csv' AS file_name, line FROM lines"

EXPORTED_FILES_SQL = _LINES + "SELECT '20250102/' || group_key || '.csv' AS path, line || chr(10) AS content FROM lines"

EXPORT_MANIFEST_SQL = (
    _LINES
    + """
SELECT group_key, LocNbr, DeptNbr, '20250102/' || group_key || '.csv' AS path, n_values, n_distinct,
       CAST(octet_length(encode(line)) + 1 AS BIGINT) AS n_bytes
FROM lines
"""
)

PREFLIGHT_SQL = """
WITH sources AS (
  SELECT 'prod_sku' AS table_name, 'LocNbr' AS column_name, lower(any_value(typeof(LocNbr))) AS data_type,
         count(*) FILTER (WHERE LocNbr IS NULL) AS null_count FROM prod_sku
  UNION ALL SELECT 'prod_sku', 'DeptNbr', lower(any_value(typeof(DeptNbr))), count(*) FILTER (WHERE DeptNbr IS NULL) FROM prod_sku
  UNION ALL SELECT 'prod_sku', 'SkuUpcNbr', lower(any_value(typeof(SkuUpcNbr))), count(*) FILTER (WHERE SkuUpcNbr IS NULL) FROM prod_sku
  UNION ALL SELECT 'prod_sku_changes', 'LocNbr', lower(any_value(typeof(LocNbr))), count(*) FILTER (WHERE LocNbr IS NULL) FROM prod_sku_changes
  UNION ALL SELECT 'prod_sku_changes', 'DeptNbr', lower(any_value(typeof(DeptNbr))), count(*) FILTER (WHERE DeptNbr IS NULL) FROM prod_sku_changes
  UNION ALL SELECT 'prod_sku_changes', 'SkuUpcNbr', lower(any_value(typeof(SkuUpcNbr))), count(*) FILTER (WHERE SkuUpcNbr IS NULL) FROM prod_sku_changes
)
SELECT table_name, column_name, data_type, data_type IN ('tinyint', 'smallint', 'integer', 'bigint') AS accepted,
       null_count, data_type IN ('tinyint', 'smallint', 'integer', 'bigint') AND null_count = 0 AS ok
FROM sources
"""

DUPLICATE_TRIPLES_SQL = """
SELECT LocNbr, DeptNbr, SkuUpcNbr, count(*) AS copies FROM prod_sku GROUP BY ALL HAVING count(*) > 1
"""

CODES_IN_SEVERAL_GROUPS_SQL = """
WITH pairs AS (
  SELECT DISTINCT SkuUpcNbr, LocNbr, DeptNbr FROM prod_sku
  WHERE LocNbr IS NOT NULL AND DeptNbr IS NOT NULL AND SkuUpcNbr IS NOT NULL
)
SELECT SkuUpcNbr, count(*) AS n_groups, list(LocNbr || '_' || DeptNbr ORDER BY LocNbr, DeptNbr) AS groups
FROM pairs GROUP BY SkuUpcNbr HAVING count(*) > 1
"""

LARGEST_GROUPS_SQL = """
WITH sizes AS (
  SELECT LocNbr, DeptNbr, count(*) AS n_values,
         CAST(sum(length(CAST(SkuUpcNbr AS VARCHAR)) + 1) + length(CAST(LocNbr AS VARCHAR))
              + length(CAST(DeptNbr AS VARCHAR)) + 2 AS BIGINT) AS n_bytes
  FROM prod_sku GROUP BY LocNbr, DeptNbr
)
SELECT CAST(row_number() OVER (ORDER BY n_values DESC, LocNbr, DeptNbr) AS INTEGER) AS rank,
       LocNbr, DeptNbr, n_values, n_bytes
FROM sizes QUALIFY rank <= 20
"""

STALE_FILES_SQL = """
WITH named AS (
  SELECT path, size_bytes,
         TRY_CAST(regexp_extract(path, '^20250102/(-?[0-9]+)_(-?[0-9]+)\\.csv$', 1) AS BIGINT) AS a,
         TRY_CAST(regexp_extract(path, '^20250102/(-?[0-9]+)_(-?[0-9]+)\\.csv$', 2) AS BIGINT) AS b
  FROM dest_listing WHERE regexp_matches(path, '^20250102/-?[0-9]+_-?[0-9]+\\.csv$')
)
SELECT path, size_bytes FROM named n
WHERE NOT EXISTS (SELECT 1 FROM prod_sku p WHERE p.LocNbr = n.a AND p.DeptNbr = n.b)
"""

DESTINATION_SUMMARY_SQL = """
WITH parts AS (
  SELECT path, size_bytes, modified_ts, split_part(path, '/', 1) AS first,
         len(string_split(path, '/')) AS depth, string_split(path, '/')[-1] AS base
  FROM dest_listing
), tagged AS (
  SELECT CASE WHEN regexp_matches(first, '^[0-9]{8}$') AND depth >= 2 THEN first ELSE 'other' END AS folder,
         (regexp_matches(first, '^[0-9]{8}$') AND depth = 2 AND regexp_matches(base, '^-?[0-9]+_-?[0-9]+\\.csv$')) AS export,
         size_bytes, modified_ts
  FROM parts
)
SELECT folder, count(*) FILTER (WHERE export) AS n_files, count(*) FILTER (WHERE NOT export) AS n_other,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE size_bytes IS NULL) AS null_sizes, max(modified_ts) AS last_modified
FROM tagged GROUP BY folder
"""

MISSING_DAILY_FILES_SQL = """
WITH folders AS (
  SELECT DISTINCT split_part(path, '/', 1) AS folder FROM dest_listing
  WHERE regexp_matches(split_part(path, '/', 1), '^[0-9]{8}$') AND len(string_split(path, '/')) >= 2
), groups AS (SELECT DISTINCT LocNbr, DeptNbr FROM prod_sku)
SELECT f.folder, g.LocNbr, g.DeptNbr FROM folders f CROSS JOIN groups g
WHERE f.folder <> '20250102'
  AND NOT EXISTS (SELECT 1 FROM dest_listing d WHERE d.path = f.folder || '/' || g.LocNbr || '_' || g.DeptNbr || '.csv')
"""

LAUNCH_PLAN_SQL = """
WITH r AS (
  SELECT launch_id, strftime(timezone('America/New_York', requested_at), '%Y%m%d') AS run_date,
         table_name IS NULL OR regexp_replace(table_name, '^\\s+|\\s+$', '', 'g') = '' AS no_table,
         dest_path IS NULL OR regexp_replace(dest_path, '^\\s+|\\s+$', '', 'g') = '' AS no_dest, table_name, dest_path
  FROM launch_requests
)
SELECT launch_id, run_date, NOT (no_table OR no_dest) AS accepted,
       CASE WHEN no_table THEN 'missing table' WHEN no_dest THEN 'missing destination' END AS reason,
       CASE WHEN NOT no_table THEN regexp_replace(table_name, '^\\s+|\\s+$', '', 'g') END AS "table",
       CASE WHEN NOT no_dest THEN regexp_replace(dest_path, '/+$', '') || '/' || run_date || '/' END AS folder
FROM r
"""

SAME_DAY_RELAUNCHES_SQL = """
WITH r AS (
  SELECT launch_id, requested_at, strftime(timezone('America/New_York', requested_at), '%Y%m%d') AS run_date
  FROM launch_requests
)
SELECT run_date, count(*) AS n_requests,
       arg_min(launch_id, (requested_at, launch_id)) AS first_launch_id,
       arg_max(launch_id, (requested_at, launch_id)) AS last_launch_id
FROM r GROUP BY run_date HAVING count(*) > 1
"""

CHANGE_QUARANTINE_SQL = """
WITH flagged AS (
  SELECT change_id, op,
         CASE WHEN LocNbr IS NULL OR DeptNbr IS NULL OR SkuUpcNbr IS NULL THEN 'null key'
              WHEN op IS NULL OR upper(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) NOT IN ('I', 'D') THEN 'bad op'
         END AS reason
  FROM prod_sku_changes
)
SELECT DISTINCT change_id, op, reason FROM flagged WHERE reason IS NOT NULL
"""

CATALOG_AFTER_CHANGES_SQL = (
    _USABLE_CHANGES
    + """
SELECT LocNbr, DeptNbr, SkuUpcNbr FROM delta, range(n_after)
"""
)

CHANGED_GROUPS_SQL = (
    _USABLE_CHANGES
    + """
SELECT LocNbr, DeptNbr, CAST(sum(n_before) AS BIGINT) AS n_before, CAST(sum(n_after) AS BIGINT) AS n_after,
       CASE WHEN sum(n_before) = 0 THEN 'new' WHEN sum(n_after) = 0 THEN 'emptied' ELSE 'changed' END AS status
FROM delta GROUP BY LocNbr, DeptNbr HAVING bool_or(n_before <> n_after)
"""
)

CODE_DELTA_SQL = (
    _USABLE_CHANGES
    + """
SELECT LocNbr, DeptNbr, SkuUpcNbr, n_before, n_after,
       CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed' ELSE 'count' END AS change
FROM delta WHERE n_before <> n_after
"""
)

EXPORT_PLAN_SQL = EXPORT_MANIFEST_SQL

DAILY_EXPORT_DIFF_SQL = (
    _LINES
    + """
, previous AS (
  SELECT max(split_part(path, '/', 1)) AS folder FROM dest_listing
  WHERE regexp_matches(split_part(path, '/', 1), '^[0-9]{8}$') AND len(string_split(path, '/')) >= 2
    AND split_part(path, '/', 1) < '20250102'
), earlier AS (
  SELECT TRY_CAST(regexp_extract(string_split(d.path, '/')[2], '^(-?[0-9]+)_(-?[0-9]+)\\.csv$', 1) AS BIGINT) AS LocNbr,
         TRY_CAST(regexp_extract(string_split(d.path, '/')[2], '^(-?[0-9]+)_(-?[0-9]+)\\.csv$', 2) AS BIGINT) AS DeptNbr,
         string_split(d.path, '/')[2] AS base, d.size_bytes
  FROM dest_listing d, previous p
  WHERE split_part(d.path, '/', 1) = p.folder AND len(string_split(d.path, '/')) = 2
    AND regexp_matches(string_split(d.path, '/')[2], '^-?[0-9]+_-?[0-9]+\\.csv$')
), named AS (
  SELECT LocNbr, DeptNbr, size_bytes FROM earlier WHERE base = LocNbr || '_' || DeptNbr || '.csv'
), today AS (SELECT LocNbr, DeptNbr, CAST(octet_length(encode(line)) + 1 AS BIGINT) AS planned_bytes FROM lines)
SELECT coalesce(e.LocNbr, t.LocNbr) AS LocNbr, coalesce(e.DeptNbr, t.DeptNbr) AS DeptNbr,
       (SELECT folder FROM previous) AS previous_folder, e.size_bytes AS previous_bytes, t.planned_bytes,
       CASE WHEN e.LocNbr IS NULL THEN 'new' WHEN t.planned_bytes IS NULL THEN 'gone'
            WHEN e.size_bytes IS NULL THEN 'unknown_size'
            WHEN e.size_bytes = t.planned_bytes THEN 'same_size' ELSE 'resized' END AS status
FROM named e FULL OUTER JOIN today t ON e.LocNbr = t.LocNbr AND e.DeptNbr = t.DeptNbr
"""
)

LAUNCH_TABLE_SPELLINGS_SQL = """
SELECT table_name,
       nullif(regexp_replace(lower(table_name), '[^a-z0-9]', '', 'g'), '') AS normalized,
       count(*) AS n_requests
FROM launch_requests GROUP BY table_name
"""

CHANGED_CATALOG_FILES_SQL = (
    _USABLE_CHANGES
    + """
, after AS (SELECT LocNbr, DeptNbr, SkuUpcNbr FROM delta, range(n_after))
SELECT '20250102/' || LocNbr || '_' || DeptNbr || '.csv' AS path,
       LocNbr || ',' || DeptNbr || ',' || string_agg(CAST(SkuUpcNbr AS VARCHAR), ',' ORDER BY SkuUpcNbr) || chr(10) AS content
FROM after GROUP BY LocNbr, DeptNbr
"""
)

VALIDITY_PERIODS_SQL = """
WITH usable AS (
  SELECT LocNbr, DeptNbr, SkuUpcNbr, commit_ts, change_id,
         upper(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) AS op
  FROM prod_sku_changes
  WHERE LocNbr IS NOT NULL AND DeptNbr IS NOT NULL AND SkuUpcNbr IS NOT NULL
    AND upper(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) IN ('I', 'D')
), states AS (
  SELECT LocNbr, DeptNbr, SkuUpcNbr, commit_ts, arg_max(op, change_id) = 'I' AS present FROM usable GROUP BY ALL
  UNION ALL SELECT DISTINCT LocNbr, DeptNbr, SkuUpcNbr, NULL::TIMESTAMPTZ, true FROM prod_sku
), spans AS (
  SELECT *, count(*) FILTER (NOT present) OVER (PARTITION BY LocNbr, DeptNbr, SkuUpcNbr ORDER BY commit_ts NULLS FIRST) AS gaps
  FROM states
), ends AS (SELECT LocNbr, DeptNbr, SkuUpcNbr, gaps, min(commit_ts) AS valid_to FROM spans WHERE NOT present GROUP BY ALL)
SELECT s.LocNbr, s.DeptNbr, s.SkuUpcNbr,
       CASE WHEN bool_or(s.commit_ts IS NULL) THEN NULL ELSE min(s.commit_ts) END AS valid_from, any_value(e.valid_to) AS valid_to
FROM spans s LEFT JOIN ends e
  ON s.LocNbr = e.LocNbr AND s.DeptNbr = e.DeptNbr AND s.SkuUpcNbr = e.SkuUpcNbr AND e.gaps = s.gaps + 1
WHERE s.present GROUP BY s.LocNbr, s.DeptNbr, s.SkuUpcNbr, s.gaps
"""

GROUP_SLICES_SQL = """
WITH numbered AS (
  SELECT LocNbr, DeptNbr, row_number() OVER (ORDER BY LocNbr, DeptNbr, SkuUpcNbr) - 1 AS i, count(*) OVER () AS n FROM prod_sku
)
SELECT LocNbr, DeptNbr, count(*) AS n_values, count(DISTINCT i * 100 // n) AS n_slices FROM numbered GROUP BY LocNbr, DeptNbr
"""

OVERLAPPING_GROUPS_SQL = """
WITH triples AS (
  SELECT DISTINCT LocNbr, DeptNbr, SkuUpcNbr FROM prod_sku
  WHERE LocNbr IS NOT NULL AND DeptNbr IS NOT NULL AND SkuUpcNbr IS NOT NULL
), sizes AS (SELECT LocNbr, DeptNbr, count(*) AS n FROM triples GROUP BY ALL), shared AS (
  SELECT a.LocNbr AS LocNbr_a, a.DeptNbr AS DeptNbr_a, b.LocNbr AS LocNbr_b, b.DeptNbr AS DeptNbr_b, count(*) AS n_shared
  FROM triples a JOIN triples b
    ON a.SkuUpcNbr = b.SkuUpcNbr AND (a.LocNbr < b.LocNbr OR (a.LocNbr = b.LocNbr AND a.DeptNbr < b.DeptNbr))
  GROUP BY ALL
)
SELECT s.*, s.n_shared / least(x.n, y.n) AS overlap
FROM shared s JOIN sizes x ON x.LocNbr = s.LocNbr_a AND x.DeptNbr = s.DeptNbr_a
JOIN sizes y ON y.LocNbr = s.LocNbr_b AND y.DeptNbr = s.DeptNbr_b
"""

MISSED_DAY_FILES_SQL = """
WITH days AS (
  SELECT * FROM (VALUES ('20250101', TIMESTAMPTZ '2025-01-01 05:00:00+00'), ('20250102', TIMESTAMPTZ '2025-01-02 05:00:00+00')) AS d(day, start)
), usable AS (
  SELECT LocNbr, DeptNbr, SkuUpcNbr, commit_ts, change_id,
         upper(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) AS op
  FROM prod_sku_changes
  WHERE LocNbr IS NOT NULL AND DeptNbr IS NOT NULL AND SkuUpcNbr IS NOT NULL
    AND upper(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) IN ('I', 'D')
), latest AS (
  SELECT day, LocNbr, DeptNbr, SkuUpcNbr, arg_max(op, (commit_ts, change_id)) AS op
  FROM days JOIN usable ON commit_ts < start GROUP BY ALL
), present AS (
  SELECT day, p.LocNbr, p.DeptNbr, p.SkuUpcNbr FROM prod_sku p CROSS JOIN days ANTI JOIN latest USING (day, LocNbr, DeptNbr, SkuUpcNbr)
  UNION ALL SELECT day, LocNbr, DeptNbr, SkuUpcNbr FROM latest WHERE op = 'I'
)
SELECT day || '/' || LocNbr || '_' || DeptNbr || '.csv' AS path,
       LocNbr || ',' || DeptNbr || ',' || string_agg(CAST(SkuUpcNbr AS VARCHAR), ',' ORDER BY SkuUpcNbr) || chr(10) AS content
FROM present GROUP BY day, LocNbr, DeptNbr
"""
