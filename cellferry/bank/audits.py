"""Audit jobs for the bank's source tables, staged text, pending cell files and target store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellferry.audits import cells, keys, sources, staged
from cellferry.bank import sql
from cellferry.bank.tables import (
    RISK_RESULTS,
    SCHEMAS,
    SOURCE_TABLES,
    column_types,
    read,
    read_catalog,
    read_layouts,
)
from cellferry.operators.lines import get_keyed_lines
from cellferry.operators.rows import get_latest_rows
from cellferry.plans.requests import with_request_windows
from cellferry.sinks.quarantine import quarantine_by_batch
from cellferry.sources.folders import read_folders
from cellferry.workspace import Workspace


def count_export_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows inside each load request's date window and those excluded on its lower bound."""
    times_by_table = {
        spec.table: read(spark, data_dir, spec.table).select(spec.time)
        for spec in SOURCE_TABLES
    }
    windows = with_request_windows(
        read(spark, data_dir, "load_requests"),
        read_layouts(spark, data_dir),
        times_by_table,
    )
    return windows.select(
        "request_id",
        "table_name",
        "date_begin",
        "date_end",
        "rows_inside",
        "rows_on_begin",
    )


REQUEST_WINDOWS_SQL = f"""
    WITH windows AS (
        SELECT request_id, table_name, {sql.REQUESTED_DAY} AS date_end,
               CASE WHEN window_days IS NULL AND coalesce(window_months, 1) >= 1
                        THEN (date_end - to_months(coalesce(window_months, 1)))::DATE
                    WHEN window_months IS NULL AND window_days >= 1 THEN date_end - window_days END AS date_begin,
               date_begin IS NOT NULL AND table_name IN ('risk_results', 'bank_customers') AS is_counted
        FROM load_requests JOIN load_configs USING (table_name)),
    times AS (
        SELECT 'risk_results' AS table_name, trn_time AS moment FROM risk_results
        UNION ALL SELECT 'bank_customers', time_stamp FROM bank_customers)
    SELECT request_id, table_name, date_begin, date_end,
           if(is_counted, count(*) FILTER (moment > date_begin AND moment < date_end), NULL) AS rows_inside,
           if(is_counted, count(*) FILTER (moment = date_begin), NULL) AS rows_on_begin
    FROM windows LEFT JOIN times USING (table_name) WHERE date_end IS NOT NULL
    GROUP BY request_id, table_name, date_begin, date_end, is_counted"""


def export_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that would break an export in each string column of the source tables."""
    counts = (
        sources.count_export_issues(read(spark, data_dir, spec.table)).select(
            F.lit(spec.table).alias("table_name"), "*"
        )
        for spec in SOURCE_TABLES
    )
    return reduce(DataFrame.union, counts)


_SOURCE_STRINGS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, {name} AS value "
    f"FROM (SELECT {name} FROM {table} UNION ALL SELECT 'x')"
    for table in ("risk_results", "bank_customers")
    for name, data_type in column_types(table).items()
    if data_type == "string"
)

EXPORT_ISSUES_SQL = rf"""
    SELECT table_name, column_name, count(*) FILTER (value IS NULL) AS null_count,
           count(*) FILTER (value = '') AS empty_count, count(*) FILTER (value = 'NULL') AS null_word_count,
           count(*) FILTER (contains(value, ',')) AS comma_count, count(*) FILTER (contains(value, '|')) AS pipe_count,
           count(*) FILTER (contains(value, chr(9))) AS tab_count,
           count(*) FILTER (contains(value, '"')) AS quote_count,
           count(*) FILTER (regexp_matches(value, '[\r\n]')) AS line_break_count,
           count(*) FILTER (NOT ({sql.in_code_page("value")})) AS unmappable_count
    FROM ({_SOURCE_STRINGS}) GROUP BY ALL"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid staged lines by table and date, and return the quarantined rows."""
    invalid_lines = staged.find_invalid_lines(
        read(spark, data_dir, "staged_lines"), read_layouts(spark, data_dir)
    )
    quarantine_dirs = quarantine_by_batch(
        invalid_lines, Workspace.scratch(spark), "faulty_lines"
    )
    return read_folders(spark, invalid_lines.schema, quarantine_dirs.values())


INVALID_LINES_SQL = f"""
    SELECT line_id, table_name, data_date, reason, len(fields)::INT AS field_count,
           reason IN ('blank', 'empty_key', 'too_few') AND line_id = last_id AS fatal, line
    FROM (SELECT *, max(line_id) OVER (PARTITION BY table_name, data_date, row_key, is_header) AS last_id,
                 CASE WHEN is_header THEN 'header' WHEN line = '' THEN 'blank' WHEN row_key = '' THEN 'empty_key'
                      WHEN len(fields) < len(qualifiers) THEN 'too_few'
                      WHEN len(fields) > len(qualifiers) THEN 'too_many' END AS reason
          FROM ({sql.split_lines()}))
    WHERE reason IS NOT NULL
    UNION ALL
    SELECT line_id, table_name, data_date, 'no_settings', NULL, false, line
    FROM staged_lines ANTI JOIN load_configs USING (table_name)"""


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the header, superseded, rejected and loadable lines in each staged batch."""
    return staged.audit_batches(
        read(spark, data_dir, "staged_lines"), read_layouts(spark, data_dir)
    )


BATCH_AUDIT_SQL = f"""
    SELECT table_name, data_date, count(*) AS line_count, count(*) FILTER (is_header) AS header_lines,
           count(*) FILTER (NOT is_header AND is_sound IS NULL) AS superseded_lines,
           count(*) FILTER (NOT is_sound) AS rejected_lines, count(*) FILTER (is_sound) AS loadable_lines,
           count(*) FILTER (is_sound AND len(fields) > len(qualifiers)) AS truncated_lines,
           sum(if(is_sound, len(qualifiers) - 1, 0))::BIGINT AS cell_count
    FROM ({sql.split_lines()}) LEFT JOIN (SELECT line_id, is_sound FROM ({sql.latest_lines()})) USING (line_id)
    GROUP BY ALL"""


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with conflicting values among a batch's lines for the same key."""
    return staged.find_duplicate_key_conflicts(
        read(spark, data_dir, "staged_lines"), read_layouts(spark, data_dir)
    )


KEY_CONFLICTS_SQL = f"""
    SELECT table_name, data_date, row_key, qualifier, count(*) AS line_count, count(DISTINCT value) AS distinct_values,
           arg_min(value, line_id) AS first_value, arg_max(value, line_id) AS last_value
    FROM (SELECT table_name, data_date, row_key, line_id, unnest(qualifiers[2:]) AS qualifier,
                 unnest(fields[2:len(qualifiers)]) AS value
          FROM ({sql.KEYED_LINES}) WHERE len(fields) >= len(qualifiers))
    GROUP BY ALL HAVING count(DISTINCT value) > 1"""


def check_field_types(
    spark: SparkSession, data_dir: str, table: str = "risk_results"
) -> DataFrame:
    """Find a source table's staged fields whose format doesn't match their column's data type."""
    spec = read_layouts(spark, data_dir)[table]
    return staged.find_type_mismatches(
        read(spark, data_dir, "staged_lines"), spec, StructType.fromDDL(SCHEMAS[table])
    )


_TYPE_CATEGORIES = {
    "int": "integer",
    "bigint": "integer",
    "decimal(18,2)": "decimal",
    "timestamp_ntz": "timestamp",
}

TYPE_MISMATCHES_SQL = rf"""
    SELECT * FROM (
        SELECT line_id, unnest(qualifiers) AS qualifier, data_date, row_key,
               unnest({[_TYPE_CATEGORIES.get(dtype, dtype) for dtype in column_types("risk_results").values()]}) AS expected,
               unnest(fields[:len(qualifiers)]) AS value
        FROM ({sql.DATA_LINES}) WHERE table_name = 'risk_results' AND len(fields) >= len(qualifiers))
    WHERE value NOT IN ('', 'NULL') AND NOT CASE expected
        WHEN 'integer' THEN regexp_full_match(value, '-?[0-9]+')
        WHEN 'decimal' THEN regexp_full_match(value, '-?[0-9]+(\.[0-9][0-9]?)?')
        WHEN 'timestamp' THEN {sql.is_valid_timestamp("value")} END"""


def profile_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute column statistics for each staged batch, including drift in the missing value rate."""
    return staged.profile_columns(
        read(spark, data_dir, "staged_lines"), read_layouts(spark, data_dir)
    )


COLUMN_PROFILES_SQL = f"""
    WITH fields AS (
        SELECT table_name, data_date, unnest(qualifiers) AS qualifier,
               nullif(nullif(unnest(fields), ''), 'NULL') AS value
        FROM ({sql.DATA_LINES}) WHERE len(fields) = len(qualifiers)),
    profiles AS (
        SELECT table_name, data_date, qualifier, count(*) AS value_count, count(*) - count(value) AS missing_count,
               count(DISTINCT value) AS distinct_count, max(strlen(value)) AS max_bytes, min(value) AS min_value,
               max(value) AS max_value
        FROM fields GROUP BY ALL)
    SELECT *, missing_count / value_count - lag(missing_count / value_count)
                  OVER (PARTITION BY table_name, qualifier ORDER BY data_date) AS missing_change
    FROM profiles"""


def lookalike_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged or stored keys that differ only in case, surrounding spaces or leading zeros."""
    lines = get_keyed_lines(
        read(spark, data_dir, "staged_lines"), read_layouts(spark, data_dir)
    )
    return keys.find_near_duplicate_keys(lines, read(spark, data_dir, "target_cells"))


NEAR_DUPLICATE_KEYS_SQL = f"""
    WITH sightings AS (
        SELECT table_name, row_key, true AS is_stored FROM target_cells
        UNION ALL SELECT table_name, row_key, false FROM ({sql.KEYED_LINES})),
    all_keys AS (
        SELECT table_name, row_key, translate(ltrim(trim(row_key, ' '), '0'), {sql.ASCII_LOWER}) AS plain_key,
               bool_or(is_stored) AS in_target, bool_or(NOT is_stored) AS in_staged
        FROM sightings GROUP BY table_name, row_key)
    SELECT table_name, row_key, plain_key, count(*) OVER (PARTITION BY table_name, plain_key) AS variants,
           in_target, in_staged
    FROM all_keys QUALIFY variants > 1"""


def resolve_release_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's release chain to the original request, flagging missing parents and cycles."""
    requests = get_latest_rows(
        read(spark, data_dir, "risk_results"), RISK_RESULTS, ["release_key_id"]
    )
    edges = requests.selectExpr(
        "req_id AS row_key", "nullif(release_key_id, '') AS parent"
    )
    return keys.resolve_parent_chains(edges).toDF("req_id", "state", "root_id", "depth")


RELEASE_CHAINS_SQL = f"""
    WITH RECURSIVE links AS (SELECT req_id, nullif(release_key_id, '') AS parent FROM ({sql.latest_evaluations()})),
    reached AS (
        SELECT req_id, if(parent IS NULL, 'rooted', 'dangling') AS state, req_id AS root_id, 0 AS depth
        FROM links WHERE parent IS NULL OR parent NOT IN (SELECT req_id FROM links)
        UNION ALL
        SELECT links.req_id, state, root_id, depth + 1 FROM links JOIN reached ON parent = reached.req_id)
    SELECT req_id, coalesce(state, 'loop') AS state, root_id, depth FROM links LEFT JOIN reached USING (req_id)"""


def validate_cell_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pending cell file is sorted, has no duplicates and uses only known families."""
    return cells.validate_cell_files(
        read(spark, data_dir, "pending_cells"), read_catalog(spark, data_dir)
    )


CELL_FILE_VALIDITY_SQL = f"""
    SELECT table_name, file_id, count(*) AS cell_count, count(*) FILTER (cell < previous) AS out_of_order,
           count(*) FILTER (cell = previous) AS repeated_cells,
           count(*) FILTER (NOT coalesce(list_contains(families, family), false)) AS unknown_family,
           min(row_key) AS min_key, max(row_key) AS max_key,
           nullif(count(DISTINCT {sql.RANGE_ID}), 0)::INT AS range_count,
           out_of_order + repeated_cells + unknown_family = 0 AS valid
    FROM (SELECT *, [row_key, family, qualifier] AS cell,
                 lag([row_key, family, qualifier]) OVER (PARTITION BY table_name, file_id ORDER BY cell_id) AS previous
          FROM pending_cells LEFT JOIN target_tables USING (table_name))
    GROUP BY table_name, file_id"""


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that are missing from the target, missing from the source, or differ between them."""
    return sources.reconcile(
        read(spark, data_dir, "risk_results"),
        RISK_RESULTS,
        read(spark, data_dir, "target_cells"),
    )


SOURCE_TARGET_DIFFERENCES_SQL = f"""
    SELECT row_key,
           CASE WHEN count(have.value) = 0 THEN 'not_loaded' WHEN count(want.value) = 0 THEN 'orphan'
                ELSE 'differs' END AS state,
           count(*) FILTER (have.value IS NULL) AS missing_cells, count(*) FILTER (want.value IS NULL) AS extra_cells,
           count(*) FILTER (want.value <> have.value) AS changed_cells
    FROM ({sql.risk_cells(sql.latest_evaluations())}) want
    FULL JOIN (SELECT * FROM ({sql.CURRENT_CELLS}) WHERE table_name = 'risk_results' AND family = 'cf') have
    USING (row_key, qualifier)
    GROUP BY row_key HAVING missing_cells + extra_cells + changed_cells > 0"""


def range_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum for each key range in the target store."""
    return cells.compute_range_checksums(
        read(spark, data_dir, "target_cells"), read_catalog(spark, data_dir)
    )
