"""Jobs that load the source tables into the store."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellferry.bank import sql
from cellferry.bank.tables import (
    DATA_DATE,
    NEXT_DATA_DATE,
    UNVERSIONED_CELL_COLUMNS,
    RISK_RESULTS,
    SOURCE_TABLES,
    VERSIONED_CELL_COLUMNS,
    create_empty_target,
    read,
    read_catalog,
    create_seeded_target,
)
from cellferry.functions.dates import as_data_date
from cellferry.functions.keys import composite_key, reversed_time
from cellferry.operators.rows import get_latest_records, get_latest_rows
from cellferry.plans import source_loads
from cellferry.plans.batch_files import write_undated
from cellferry.settings import Catalog, LoadSpec
from cellferry.sources.cell_files import build_manifest, read_ranged_cells
from cellferry.workspace import Workspace

LATEST_TRANSACTIONS = LoadSpec(
    "bank_customers",
    ["CST_NO", "REQ_ID", "TRN_TIME", "TRN_AMT", "STATUS"],
    family="risk",
    time_column="trn_time",
    order_by=["trn_time", "seq_no", "req_id"],
)
CUSTOMER_INDEX = LoadSpec(
    "customer_index",
    ["INDEX_KEY", "SEQ_NO", "TRN_AMT", "CHANNEL", "STATUS"],
    unique_key=True,
)
DAILY_TOTALS = LoadSpec(
    "daily_totals",
    ["DAY_KEY", "REQUESTS", "RISKY", "TOTAL_AMT", "MAX_AMT"],
    unique_key=True,
)

_STORED_RESULTS = sql.stored_cells("table_name = 'risk_results'")


def export_and_load(
    spark: SparkSession,
    data_dir: str,
    table: str = "risk_results",
    data_date: str = DATA_DATE,
) -> DataFrame:
    """Upsert the last month of a source table into the store and return the published table."""
    spec = SOURCE_TABLES[table]
    target = create_seeded_target(spark, data_dir, read_catalog(spark, data_dir))
    source_loads.export_and_load(read(spark, data_dir, table), spec, data_date, target)
    return target.current(table).select(*VERSIONED_CELL_COLUMNS)


TABLE_AFTER_MONTHLY_LOAD_SQL = f"""
    SELECT row_key, family, qualifier, version, value
    FROM ({sql.upsert(_STORED_RESULTS, sql.risk_cells(sql.latest_evaluations(sql.OCTOBER), sql.VERSION))})"""


def export_stage_and_load(
    spark: SparkSession,
    data_dir: str,
    table: str = "risk_results",
    data_date: str = DATA_DATE,
) -> DataFrame:
    """Stage two months of a source table as text, upsert them and return the published table."""
    spec = replace(SOURCE_TABLES[table], months=2)
    target = create_seeded_target(spark, data_dir, read_catalog(spark, data_dir))
    source_loads.export_stage_and_load(
        read(spark, data_dir, table), spec, data_date, target
    )
    return target.current(table).select(*VERSIONED_CELL_COLUMNS)


_STAGEABLE_EVALUATIONS = rf"""
    SELECT req_id, list_transform(fields, lambda field: coalesce(field, 'NULL')) AS fields
    FROM ({sql.latest_evaluations(sql.SEPTEMBER_AND_OCTOBER)})
    WHERE NOT regexp_matches(array_to_string(fields, ''), '[,\r\n]')"""

TABLE_AFTER_TEXT_ROUTE_SQL = f"""
    SELECT row_key, family, qualifier, version, value
    FROM ({sql.upsert(_STORED_RESULTS, sql.risk_cells(_STAGEABLE_EVALUATIONS, sql.VERSION))})"""


def run_initial_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all risk results into an empty, pre-split table and return a manifest grouped by key range."""
    target = create_empty_target(spark, read_catalog(spark, data_dir))
    entry = source_loads.load_rows(
        read(spark, data_dir, "risk_results"), RISK_RESULTS, NEXT_DATA_DATE, target
    )
    return build_manifest(read_ranged_cells(spark, entry.path), ["range_id"])


FULL_LOAD_MANIFEST_SQL = f"""
    SELECT {sql.RANGE_ID} AS range_id, min(row_key) AS first_key, max(row_key) AS last_key,
           count(DISTINCT row_key) AS key_count, count(*) AS cell_count, sum(strlen(value))::BIGINT AS value_bytes
    FROM ({sql.risk_cells(sql.latest_evaluations())}) JOIN target_tables USING (table_name)
    GROUP BY 1"""


def run_daily_incremental_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load risk results incrementally in daily batches and return the published table."""
    target = create_empty_target(spark, Catalog.for_specs([RISK_RESULTS]))
    source_loads.load_daily_batches(
        read(spark, data_dir, "risk_results"), RISK_RESULTS, target
    )
    return target.current(RISK_RESULTS.table).select(*VERSIONED_CELL_COLUMNS)


_DAILY_EVALUATIONS = sql.latest_evaluations(
    "trn_time IS NOT NULL", "trn_time::DATE + 1"
)

TABLE_AFTER_DAILY_LOADS_SQL = f"""
    SELECT row_key, family, qualifier, version, value
    FROM ({sql.upsert(sql.risk_cells(_DAILY_EVALUATIONS, "epoch_ms(data_date)"))})"""


def load_second_family(
    spark: SparkSession, data_dir: str, data_date: str = DATA_DATE
) -> DataFrame:
    """Upsert each customer's latest transaction into the customer table's ``risk`` column family."""
    target = create_seeded_target(spark, data_dir, read_catalog(spark, data_dir))
    source_loads.export_and_load(
        read(spark, data_dir, "risk_results"), LATEST_TRANSACTIONS, data_date, target
    )
    return target.current(LATEST_TRANSACTIONS.table).select(*VERSIONED_CELL_COLUMNS)


_LATEST_TRANSACTION_CELLS = f"""
    SELECT 'bank_customers' AS table_name, row_key, 'risk' AS family, qualifier, {sql.VERSION} AS version, value
    FROM (SELECT cst_no::VARCHAR AS row_key, r.req_id AS REQ_ID, strftime(r.trn_time, '%Y-%m-%d %H:%M:%S') AS TRN_TIME,
                 r.trn_amt::VARCHAR AS TRN_AMT, r.status AS STATUS
          FROM risk_results r WHERE cst_no IS NOT NULL AND {sql.OCTOBER}
          QUALIFY row_number() OVER (PARTITION BY cst_no ORDER BY r.trn_time DESC, seq_no DESC, r.req_id DESC) = 1)
    UNPIVOT (value FOR qualifier IN (REQ_ID, TRN_TIME, TRN_AMT, STATUS))"""

CUSTOMERS_WITH_RISK_FAMILY_SQL = f"""
    SELECT row_key, family, qualifier, version, value
    FROM ({sql.upsert(sql.stored_cells("table_name = 'bank_customers'"), _LATEST_TRANSACTION_CELLS)})"""


def load_customer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a secondary index of requests whose composite key sorts by customer, then newest first."""
    requests = _read_dated_requests(spark, data_dir, "trn_amt", "channel", "status")
    index_key = composite_key(
        F.col("cst_no"), reversed_time(F.col("trn_time")), F.col("req_id")
    )
    return _write(requests.withColumn("index_key", index_key), CUSTOMER_INDEX)


_DATED_REQUESTS = f"SELECT * FROM ({sql.latest_evaluations()}) WHERE cst_no IS NOT NULL AND trn_time IS NOT NULL"

CUSTOMER_INDEX_SQL = f"""
    SELECT row_key, 'cf' AS family, qualifier, value
    FROM (SELECT concat(cst_no, '|', translate(strftime(trn_time, '%Y%m%d%H%M%S'), '0123456789', '9876543210'), '|',
                        req_id) AS row_key,
                 seq_no::VARCHAR AS SEQ_NO, trn_amt::VARCHAR AS TRN_AMT, channel AS CHANNEL, status AS STATUS
          FROM ({_DATED_REQUESTS}))
    UNPIVOT (value FOR qualifier IN (SEQ_NO, TRN_AMT, CHANNEL, STATUS))"""


def load_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write request counts and amounts aggregated by customer and day."""
    day_key = composite_key(
        F.col("cst_no"), as_data_date(F.col("trn_time").cast("date"))
    )
    totals = (
        _read_dated_requests(spark, data_dir, "trn_amt", "is_risk")
        .groupBy(day_key.alias("day_key"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("is_risk") == 1).alias("risky"),
            F.sum("trn_amt").alias("total_amt"),
            F.max("trn_amt").alias("max_amt"),
        )
    )
    return _write(totals, DAILY_TOTALS)


DAILY_TOTALS_SQL = f"""
    SELECT row_key, 'cf' AS family, qualifier, value
    FROM (SELECT concat(cst_no, '|', strftime(trn_time, '%Y%m%d')) AS row_key, count(*)::VARCHAR AS REQUESTS,
                 (count(*) FILTER (is_risk = 1))::VARCHAR AS RISKY, sum(trn_amt)::VARCHAR AS TOTAL_AMT,
                 max(trn_amt)::VARCHAR AS MAX_AMT
          FROM ({_DATED_REQUESTS}) GROUP BY 1)
    UNPIVOT (value FOR qualifier IN (REQUESTS, RISKY, TOTAL_AMT, MAX_AMT))"""


def _read_dated_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the latest evaluation per request, then drop rows with a null customer or transaction time."""
    requests = get_latest_rows(
        read(spark, data_dir, "risk_results"),
        RISK_RESULTS,
        ["cst_no", "trn_time", *columns],
    )
    return requests.filter("cst_no IS NOT NULL AND trn_time IS NOT NULL")


def _write(df: DataFrame, spec: LoadSpec) -> DataFrame:
    return write_undated(
        get_latest_records(df, spec), spec, Workspace.scratch(df.sparkSession)
    ).select(*UNVERSIONED_CELL_COLUMNS)
