"""Jobs that export the source table and the target store to text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellferry.bank import sql
from cellferry.bank.tables import (
    NEXT_DATA_DATE,
    RISK_RESULTS,
    VERSIONED_CELL_COLUMNS,
    column_types,
    create_empty_target,
    read,
    read_catalog,
    read_layouts,
)
from cellferry.functions.codepages import (
    SIMPLIFIED_CHINESE,
    unquote_field,
    with_transcoded,
)
from cellferry.plans import client_loads, exports
from cellferry.settings import Layouts
from cellferry.sinks import dumps
from cellferry.sources import scan_batches
from cellferry.sources.dumps import read_dump_records
from cellferry.workspace import Workspace

_KEY_AND_NUMBER = r'\A((?:"[^"]*+")*+),([^,]*)'


def export_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump all risk results in the Simplified Chinese code page, and return the records as written."""
    path = dumps.export_encoded(
        read(spark, data_dir, "risk_results"),
        Workspace.scratch(spark),
        RISK_RESULTS.table,
    )
    records = with_transcoded(
        read_dump_records(spark, path), record=F.decode("raw_bytes", SIMPLIFIED_CHINESE)
    )
    quoted_key, seq_no = (
        F.regexp_extract("record", _KEY_AND_NUMBER, group) for group in (1, 2)
    )
    return records.select(
        unquote_field(quoted_key).alias("req_id"),
        seq_no.try_cast("long").alias("seq_no"),
        "record",
        F.length("raw_bytes").cast("long").alias("byte_count"),
    )


_DUMPED_FIELDS = ", ',', ".join(
    (
        f"""'"' || replace({sql.format_column(name, data_type)}, '"', '""') || '"'"""
        if data_type in ("string", "timestamp_ntz")
        else name
    )
    for name, data_type in column_types("risk_results").items()
)

DUMP_RECORDS_SQL = rf"""
    SELECT *, length(record) + length(regexp_replace(record, '[\x00-\x7F]', '', 'g')) AS byte_count
    FROM (SELECT req_id, seq_no, concat({_DUMPED_FIELDS}) AS record FROM risk_results)
    WHERE {sql.in_code_page("record")}"""


def load_dump_files(
    spark: SparkSession, data_dir: str, data_date: str = NEXT_DATA_DATE
) -> DataFrame:
    """Dump all risk results, load the dump files into an empty target, and return the published cells."""
    target = create_empty_target(spark, read_catalog(spark, data_dir))
    path = dumps.export_encoded(
        read(spark, data_dir, "risk_results"), target.workspace, RISK_RESULTS.table
    )
    client_loads.load_dump_files(path, RISK_RESULTS, data_date, target)
    return target.current(RISK_RESULTS.table).select(*VERSIONED_CELL_COLUMNS)


_IN_DUMP = sql.in_code_page(f"concat({_DUMPED_FIELDS})")

TABLE_FROM_DUMP_FILES_SQL = f"""
    SELECT * EXCLUDE (table_name) FROM ({sql.risk_cells(sql.latest_evaluations(_IN_DUMP), sql.NEXT_VERSION)})"""


def stage_monthly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage historical risk results as monthly comma-separated batches, and read them back."""
    workspace = Workspace.scratch(spark)
    layouts = Layouts([RISK_RESULTS])
    batches = exports.stage_monthly_batches(
        read(spark, data_dir, "risk_results"), RISK_RESULTS, workspace
    )
    return scan_batches(workspace, layouts, batches).select(
        "data_date", layouts.key.alias("row_key"), "line"
    )


_MONTH_AFTER = "strftime(date_trunc('month', trn_time) + INTERVAL 1 MONTH, '%Y%m%d')"

MONTHLY_LINES_SQL = rf"""
    SELECT data_date, req_id AS row_key,
           array_to_string(list_transform(fields, lambda field: coalesce(field, '')), ',') AS line
    FROM ({sql.latest_evaluations("trn_time IS NOT NULL", _MONTH_AFTER)})
    WHERE NOT regexp_matches(array_to_string(fields, ''), '[,\r\n]')"""


def backfill_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the risk results missed by the monthly exports, and return each with the reason it was missed."""
    risk_results = read(spark, data_dir, "risk_results")
    missed_rows = exports.write_missed_rows(
        risk_results, RISK_RESULTS, "time_stamp", Workspace.scratch(spark)
    )
    return missed_rows.select(
        "req_id", "seq_no", "reason", "data_date", "trn_time", "time_stamp"
    )


MISSED_ROWS_SQL = f"""
    SELECT DISTINCT req_id, seq_no,
           CASE WHEN trn_time IS NULL THEN 'no_time'
                WHEN trn_time = date_trunc('month', trn_time) THEN 'on_bound'
                WHEN time_stamp >= date_trunc('month', trn_time) + INTERVAL 1 MONTH THEN 'late' END AS reason,
           {_MONTH_AFTER} AS data_date, trn_time, time_stamp
    FROM risk_results WHERE reason IS NOT NULL"""


def export_target_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every configured target table as delimited lines, and read them back."""
    workspace = Workspace.scratch(spark)
    layouts = read_layouts(spark, data_dir)
    batches = exports.stage_target(
        read(spark, data_dir, "target_cells"), layouts, workspace, NEXT_DATA_DATE
    )
    return scan_batches(workspace, layouts, batches).select(
        "table_name", layouts.key.alias("row_key"), "line"
    )


TARGET_LINES_SQL = rf"""
    WITH stored_rows AS (
        SELECT table_name, family, row_key, list(qualifier) AS names, list(value) AS texts
        FROM ({sql.CURRENT_CELLS}) GROUP BY ALL),
    lines AS (
        SELECT *, [row_key] || list_transform(
                      qualifiers[2:], lambda name: coalesce(texts[list_position(names, name)], '')) AS fields,
               list_reduce(fields, lambda a, b: a || field_delimiter || b) AS line
        FROM stored_rows JOIN load_configs USING (table_name, family))
    SELECT table_name, row_key, line FROM lines
    WHERE string_split(line, field_delimiter) = fields AND NOT regexp_matches(line, '[\r\n]')"""
