"""Individual load steps, run in isolation so that intermediate results can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellferry import operators, sinks, sources
from cellferry.bank import sql
from cellferry.bank.tables import (
    CUSTOMERS,
    DATA_DATE,
    UNVERSIONED_CELL_COLUMNS,
    RISK_RESULTS,
    read,
    read_layouts,
)
from cellferry.functions.text import NULL_MARKER, client_escape
from cellferry.operators.lines import get_data_lines
from cellferry.operators.ordering import with_positions
from cellferry.plans.exports import write_sorted_lines
from cellferry.plans.staged_loads import stage_uploads
from cellferry.settings import Batch, Layouts, LoadSpec
from cellferry.settings.batches import BATCH_KEY_COLUMNS
from cellferry.sources.spools import SPOOL_DELIMITER
from cellferry.workspace import Workspace

TERMINAL_COLUMNS = ("TERM_ID", "TERMINAL", "TXN_DEVICE", "IP", "AREA", "STATUS")

RESULTS_WITH_CUSTOMERS = """
    SELECT r.req_id, r.seq_no, r.trn_time, r.trn_amt, r.cst_no,
           c.cst_name AS customer_name, c.status AS customer_status,
           coalesce(c.time_stamp > date_begin AND c.time_stamp < date_end, false) AS customer_changed
    FROM {results} r LEFT JOIN {customers} c ON r.cst_no = c.cst_no
    WHERE r.trn_time > date_begin AND r.trn_time < date_end"""


def run_windowed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export two months of risk results joined to customers, using a query with named date bounds.

    Both sides of the join come directly from a shuffle, so Spark splits skewed customer partitions automatically.
    """
    return sources.windowed_query(
        spark,
        RESULTS_WITH_CUSTOMERS,
        DATA_DATE,
        months=2,
        results=read(spark, data_dir, "risk_results"),
        customers=read(spark, data_dir, "bank_customers"),
    )


RESULTS_WITH_CUSTOMERS_SQL = f"""
    SELECT req_id, seq_no, trn_time, trn_amt, r.cst_no, c.cst_name AS customer_name, c.status AS customer_status,
           coalesce(c.time_stamp > TIMESTAMP '2019-09-01' AND c.time_stamp < TIMESTAMP '2019-11-01', false)
               AS customer_changed
    FROM risk_results r LEFT JOIN bank_customers c ON r.cst_no = c.cst_no
    WHERE {sql.SEPTEMBER_AND_OCTOBER}"""


def date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter risk results to the monthly export window: the month before the data date, with exclusive bounds."""
    return operators.date_window(
        read(spark, data_dir, "risk_results"), "trn_time", DATA_DATE
    )


MONTH_OF_RESULTS_SQL = f"SELECT * FROM risk_results WHERE {sql.OCTOBER}"


def project_key_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format risk results for export, with the row key first and all other columns as strings."""
    results = read(spark, data_dir, "risk_results")
    return operators.project_key_first(results, "req_id", results.columns[1:])


FORMATTED_RESULTS_SQL = f"""
    SELECT req_id AS row_key,
           {", ".join(f"fields[{index}] AS {name.lower()}" for index, name in enumerate(RISK_RESULTS.qualifiers, 2))}
    FROM (SELECT req_id, {sql.format_row("risk_results")} AS fields FROM risk_results)"""


def redelimit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace tabs in spooled database client output with each table's configured delimiter."""
    layouts = read_layouts(spark, data_dir)
    lines = read(spark, data_dir, "spool_lines").filter(layouts.configured)
    return operators.redelimit(lines, SPOOL_DELIMITER, layouts.delimiter)


REDELIMITED_SPOOLS_SQL = """
    SELECT line_id, spool_id, table_name, data_date, replace(line, chr(9), field_delimiter) AS line
    FROM spool_lines JOIN load_configs USING (table_name)"""


def extract_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged data lines with their row keys, extracted using each table's delimiter."""
    return get_data_lines(
        read(spark, data_dir, "staged_lines"), read_layouts(spark, data_dir)
    )


LINES_WITH_KEYS_SQL = (
    f"SELECT line_id, table_name, data_date, line, row_key FROM ({sql.DATA_LINES})"
)


def parse_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged terminal lines into named columns, padding short lines instead of rejecting them."""
    lines = (
        read(spark, data_dir, "staged_lines")
        .filter("table_name = 'terminals'")
        .drop("table_name")
    )
    rows = operators.parse_fields(
        lines, TERMINAL_COLUMNS, "::", on_short="pad", header=True
    )
    return rows.toDF(*(name.lower() for name in rows.columns))


PARSED_TERMINALS_SQL = f"""
    SELECT line_id, data_date, f[1] AS row_key, f[2] AS terminal, f[3] AS txn_device, f[4] AS ip, f[5] AS area,
           f[6] AS status, len(f)::INT AS field_count
    FROM (SELECT *, string_split(line, '::') AS f FROM staged_lines WHERE table_name = 'terminals')
    WHERE line <> '{"::".join(TERMINAL_COLUMNS)}' AND f[1] <> ''"""


def dedup_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest evaluation for each request, preserving all columns and their types."""
    return operators.dedup_last(
        read(spark, data_dir, "risk_results"), "req_id", "seq_no"
    )


LATEST_EVALUATIONS_SQL = """
    SELECT * FROM risk_results QUALIFY row_number() OVER (PARTITION BY req_id ORDER BY seq_no DESC) = 1"""


def sort_by_row_key(
    spark: SparkSession, data_dir: str, num_files: int | None = None
) -> DataFrame:
    """Write each table's deduplicated lines sorted bytewise by row key, and number them in output order."""
    lines = read(spark, data_dir, "staged_lines")
    return write_sorted_lines(
        lines, read_layouts(spark, data_dir), Workspace.scratch(spark), num_files
    )


SORTED_LINES_SQL = f"""
    SELECT table_name, row_key, row_number() OVER (PARTITION BY table_name ORDER BY row_key) AS sort_position, line
    FROM (SELECT * FROM ({sql.KEYED_LINES})
          QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY data_date DESC, line_id DESC) = 1)"""


def to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the customer table into string cells versioned by data date, skipping nulls."""
    version = Batch(CUSTOMERS.table, DATA_DATE).version
    return operators.to_cells(
        _read_customer_rows(spark, data_dir),
        CUSTOMERS.family,
        CUSTOMERS.qualifiers,
        version,
    )


_CUSTOMER_FIELDS = f"""
    SELECT cst_no::VARCHAR AS row_key, 'cf' AS family, unnest({sql.qualifier_list("bank_customers")}[2:]) AS qualifier,
           unnest({sql.format_row("bank_customers")}[2:]) AS value
    FROM bank_customers"""

CUSTOMER_CELLS_SQL = f"SELECT *, {sql.VERSION} AS version FROM ({_CUSTOMER_FIELDS}) WHERE value IS NOT NULL"


def to_binary_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the customer table into UTF-8 binary cells, replacing nulls with the database client's null marker."""
    rows = _read_customer_rows(spark, data_dir)
    cells = operators.to_cells(
        rows,
        CUSTOMERS.family,
        CUSTOMERS.qualifiers,
        binary=True,
        null_value=NULL_MARKER,
    )
    return cells.select(*UNVERSIONED_CELL_COLUMNS)


BINARY_CUSTOMER_CELLS_SQL = f"""
    SELECT encode(row_key) AS row_key, encode(family) AS family, encode(qualifier) AS qualifier,
           encode(coalesce(value, 'NULL')) AS value
    FROM ({_CUSTOMER_FIELDS})"""


def stage_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all customers as a dated batch of tab-separated text and read it back.

    Tabs and line breaks in values are escaped to match database client output; staging rejects any left unescaped.
    """
    customers = read(spark, data_dir, "bank_customers")
    escaped = {
        name: client_escape(F.col(name))
        for name, data_type in customers.dtypes
        if data_type == "string"
    }
    batch_location = (
        Workspace.scratch(spark),
        CUSTOMERS.input_path,
        CUSTOMERS.table,
        DATA_DATE,
    )
    sinks.stage_delimited(
        customers.withColumns(escaped), *batch_location, SPOOL_DELIMITER, NULL_MARKER
    )
    return sources.scan_lines(*batch_location).drop("line_id")


STAGED_CUSTOMERS_SQL = rf"""
    SELECT 'bank_customers' AS table_name, '20191101' AS data_date,
           array_to_string(list_transform({sql.format_row("bank_customers")}, lambda field: coalesce(
               replace(replace(replace(replace(field, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'),
               'NULL')), chr(9)) AS line
    FROM bank_customers"""


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all uploaded lines, including headers and unknown tables, and read them back numbered in file order."""
    uploaded_lines = read(spark, data_dir, "staged_lines")
    workspace = Workspace.scratch(spark)
    layouts = Layouts(
        LoadSpec(batch.table, ["LINE"]) for batch in Batch.found_in(uploaded_lines)
    )
    lines = sources.scan_batches(
        workspace, layouts, sinks.stage_lines(uploaded_lines, layouts, workspace)
    )
    return with_positions(lines, BATCH_KEY_COLUMNS, ["line_id"]).select(
        *BATCH_KEY_COLUMNS, (F.col("position") + 1).alias("line_no"), "line"
    )


NUMBERED_BATCH_LINES_SQL = """
    SELECT table_name, data_date,
           row_number() OVER (PARTITION BY table_name, data_date ORDER BY line_id) AS line_no, line
    FROM staged_lines"""


def replace_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the initial uploads, overwrite any re-uploaded batches and read back the staging area."""
    layouts = read_layouts(spark, data_dir)
    workspace = Workspace.scratch(spark)
    initial_batches = stage_uploads(
        read(spark, data_dir, "staged_lines"), layouts, workspace
    )
    restaged_batches = stage_uploads(
        read(spark, data_dir, "restaged_lines"), layouts, workspace
    )
    return sources.scan_batches(
        workspace, layouts, [*initial_batches, *restaged_batches]
    ).drop("line_id")


STAGING_AREA_SQL = f"""
    SELECT table_name, data_date, line FROM ({sql.split_lines("restaged_lines")}) WHERE NOT is_header
    UNION ALL
    SELECT table_name, data_date, line FROM ({sql.DATA_LINES}) ANTI JOIN restaged_lines USING (table_name, data_date)"""


def _read_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return operators.project_key_first(
        read(spark, data_dir, "bank_customers"), CUSTOMERS.key, CUSTOMERS.qualifiers
    )
