"""Store queries: point-in-time reads, range scans, lookups, typed exports and change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellferry.bank import sql
from cellferry.bank.tables import (
    CUSTOMERS,
    DATA_DATE,
    EVALUATION_KEY,
    PREVIOUS_DATA_DATE,
    SCHEMAS,
    column_types,
    read,
)
from cellferry.operators.merge import VERSIONED_CELL
from cellferry.plans.exports import write_typed_table
from cellferry.settings.batches import data_date_version
from cellferry.store import history, reads
from cellferry.workspace import Workspace

_PREVIOUS_STATE = sql.upsert(sql.stored_cells(f"version <= {sql.PREVIOUS_VERSION}"))


def read_as_of(
    spark: SparkSession, data_dir: str, data_date: str = PREVIOUS_DATA_DATE
) -> DataFrame:
    """Return a snapshot of the entire store as of ``data_date``."""
    cells = read(spark, data_dir, "target_cells")
    return reads.read_as_of(cells, data_date_version(data_date)).select(*VERSIONED_CELL)


PAST_STATE_SQL = f"SELECT * EXCLUDE (layer) FROM ({_PREVIOUS_STATE})"


def scan_key_range(
    spark: SparkSession, data_dir: str, start: str = "MB4", stop: str = "PS"
) -> DataFrame:
    """Return the time, amount, warning level and status of requests in a key range currently flagged as rule hits."""
    rows = reads.scan_key_range(
        read(spark, data_dir, "target_cells"),
        "risk_results",
        "cf",
        ["TRN_TIME", "TRN_AMT", "WARN_LEVEL", "STATUS"],
        start,
        stop,
        having={"IS_HIT": "1"},
    )
    return rows.toDF(*(name.lower() for name in rows.columns))


RULE_HITS_IN_RANGE_SQL = f"""
    SELECT row_key, max(value) FILTER (qualifier = 'TRN_TIME') AS trn_time,
           max(value) FILTER (qualifier = 'TRN_AMT') AS trn_amt,
           max(value) FILTER (qualifier = 'WARN_LEVEL') AS warn_level,
           max(value) FILTER (qualifier = 'STATUS') AS status
    FROM ({sql.CURRENT_CELLS})
    WHERE table_name = 'risk_results' AND family = 'cf' AND row_key >= 'MB4' AND row_key < 'PS'
    GROUP BY row_key HAVING bool_or(qualifier = 'IS_HIT' AND value = '1')"""


def lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each evaluation with the customer's current name and statuses from the store."""
    evaluations = (
        read(spark, data_dir, "risk_results")
        .select(*EVALUATION_KEY, "cst_no")
        .distinct()
    )
    columns = {
        "cst_name": ("cf", "CST_NAME"),
        "customer_status": ("cf", "STATUS"),
        "risk_status": ("risk", "STATUS"),
    }
    return reads.lookup_rows(
        evaluations,
        "cst_no",
        read(spark, data_dir, "target_cells"),
        CUSTOMERS.table,
        columns,
    )


EVALUATIONS_WITH_STORED_CUSTOMERS_SQL = f"""
    SELECT req_id, seq_no, cst_no, row_key IS NOT NULL AS found, cst_name, customer_status, risk_status
    FROM (SELECT DISTINCT req_id, seq_no, cst_no FROM risk_results)
    LEFT JOIN (SELECT row_key, max(value) FILTER (family = 'cf' AND qualifier = 'CST_NAME') AS cst_name,
                      max(value) FILTER (family = 'cf' AND qualifier = 'STATUS') AS customer_status,
                      max(value) FILTER (family = 'risk' AND qualifier = 'STATUS') AS risk_status
               FROM ({sql.CURRENT_CELLS}) WHERE table_name = 'bank_customers' GROUP BY row_key)
    ON row_key = cst_no::VARCHAR"""


def restore_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the typed customer table from stored strings, counting values that are invalid for their type."""
    schema = StructType.fromDDL(SCHEMAS[CUSTOMERS.table])[1:]
    return write_typed_table(
        read(spark, data_dir, "target_cells"),
        CUSTOMERS,
        schema,
        Workspace.scratch(spark),
    )


_STORED_CUSTOMER_TEXT = ", ".join(
    f"nullif(max(value) FILTER (qualifier = '{name.upper()}'), 'NULL') AS {name}"
    for name in list(column_types("bank_customers"))[1:]
)

TYPED_CUSTOMERS_SQL = rf"""
    WITH texts AS (
        SELECT row_key, {_STORED_CUSTOMER_TEXT}
        FROM ({sql.CURRENT_CELLS}) WHERE table_name = 'bank_customers' AND family = 'cf' GROUP BY row_key),
    judged AS (
        SELECT *, {sql.is_valid_timestamp("open_acc_time")} AS opened_fits, {sql.is_valid_timestamp("time_stamp")} AS stamp_fits,
               regexp_full_match(limit_amt_day, '-?[0-9]{{1,16}}(\.[0-9]{{1,2}})?') AS limit_fits
        FROM texts)
    SELECT * EXCLUDE (opened_fits, stamp_fits, limit_fits) REPLACE (
               if(opened_fits, open_acc_time, NULL)::TIMESTAMP AS open_acc_time,
               if(limit_fits, limit_amt_day, NULL)::DECIMAL(18,2) AS limit_amt_day,
               if(stamp_fits, time_stamp, NULL)::TIMESTAMP AS time_stamp),
           (if(judged.open_acc_time <> '' AND NOT opened_fits, 1, 0)
               + if(judged.time_stamp <> '' AND NOT stamp_fits, 1, 0)
               + if(judged.limit_amt_day <> '' AND NOT limit_fits, 1, 0))::INT AS bad_values
    FROM judged"""


def get_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's value history with validity intervals, collapsing consecutive versions of the same value."""
    return history.build_cell_history(read(spark, data_dir, "target_cells"))


CELL_HISTORY_SQL = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY {sql.CELL_KEY} ORDER BY version)
                  - row_number() OVER (PARTITION BY {sql.CELL_KEY}, value ORDER BY version) AS run
        FROM (SELECT DISTINCT * FROM target_cells)),
    runs AS (
        SELECT {sql.CELL_KEY}, value, min(version) AS valid_from, count(*) AS version_count
        FROM numbered GROUP BY {sql.CELL_KEY}, value, run)
    SELECT {sql.CELL_KEY}, valid_from, lead(valid_from) OVER (PARTITION BY {sql.CELL_KEY} ORDER BY valid_from) AS valid_to,
           value, version_count
    FROM runs"""


def diff_snapshots(
    spark: SparkSession,
    data_dir: str,
    old_date: str = PREVIOUS_DATA_DATE,
    new_date: str = DATA_DATE,
) -> DataFrame:
    """Return cells added or changed between two data dates, as a change feed for downstream replicas."""
    cells = read(spark, data_dir, "target_cells")
    return history.snapshot_diff(
        cells, data_date_version(old_date), data_date_version(new_date)
    )


CHANGED_CELLS_SQL = f"""
    SELECT {sql.CELL_KEY}, if(earlier.value IS NULL, 'added', 'changed') AS change, earlier.value AS old_value,
           later.value AS new_value, later.version AS new_version
    FROM ({sql.upsert(sql.stored_cells(f"version <= {sql.VERSION}"))}) later
    LEFT JOIN ({_PREVIOUS_STATE}) earlier USING ({sql.CELL_KEY})
    WHERE earlier.value IS DISTINCT FROM later.value"""


def find_stale_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells that were not overwritten by the latest load of their row."""
    return history.leftover_cells(read(spark, data_dir, "target_cells"))


STALE_CELLS_SQL = f"""
    SELECT {sql.CELL_KEY}, version, value, load_version
    FROM ({sql.CURRENT_CELLS})
    JOIN (SELECT table_name, row_key, family, max(version) AS load_version
          FROM target_cells WHERE version % 86400000 = 0 GROUP BY ALL) USING (table_name, row_key, family)
    WHERE version < load_version"""
