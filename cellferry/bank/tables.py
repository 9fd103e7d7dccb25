"""Schemas, load specs and readers for the bank's tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cellferry.runtime import bind_to_session, small_task_session
from cellferry.settings import Catalog, Layouts, LoadSpec, TargetTable
from cellferry.store import Target
from cellferry.workspace import Workspace

# DDL schema for each table. Each risk result is one evaluation of a payment request against the risk rules.
SCHEMAS = {
    "risk_results": """
        req_id string, seq_no bigint, priority int, warn_level int, channel string, organ string,
        tran_type string, operate_code string, operate_desc string, trade_time timestamp_ntz,
        kafaka_time timestamp_ntz, storm_time timestamp_ntz, time_stamp timestamp_ntz, question string,
        answer string, if_success int, fail_reason string, acc_rst_code string, acc_rst_desc string,
        acc_rst_time timestamp_ntz, is_queried int, remark string, country string, organization_id string,
        is_hit int, ip string, txn_device string, cur_auth_mode string, rcv_bank string, rcv_branch string,
        rcv_name string, rcv_acc_no string, session_id string, trn_type string, trn_amt decimal(18,2),
        trn_time timestamp_ntz, open_acc_time timestamp_ntz, opt_auth_mode string, cst_no bigint,
        sum_money decimal(18,2), limit_amt_day decimal(18,2), limit_amt decimal(18,2), term int,
        free_amt decimal(18,2), ctf_no string, ctf_type string, payer_acc string, payer_balance decimal(18,2),
        core_cst_no string, batch_num string, term_id string, is_set_question int, phone_no string,
        cst_name string, area string, province string, largedelay int, delayno string, orgno string,
        post_action string, if_release int, terminal string, react_result_code string,
        react_result_name string, release_key_id string, strategy_id_hit string, is_risk int, status string""",
    "bank_customers": """
        cst_no bigint, core_cst_no string, cst_name string, ctf_type string, ctf_no string, phone_no string,
        province string, area string, payer_acc string, open_acc_time timestamp_ntz,
        limit_amt_day decimal(18,2), time_stamp timestamp_ntz, status string""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "staged_lines": "line_id bigint, table_name string, data_date string, line string",
    "restaged_lines": "line_id bigint, table_name string, data_date string, line string",
    "spool_lines": "line_id bigint, spool_id bigint, table_name string, data_date string, line string",
    "dump_records": "record_id bigint, raw_bytes binary",
    "target_cells": """
        row_key string, table_name string, family string, qualifier string, version bigint, value string""",
    "pending_cells": """
        cell_id bigint, file_id bigint, table_name string, row_key string, family string, qualifier string,
        version bigint, value string""",
    "load_configs": """
        table_name string, family string, qualifiers array<string>, field_delimiter string,
        input_path string, output_path string, window_months int, window_days int""",
    "target_tables": """
        table_name string, families array<string>, split_keys array<string>, max_versions int, ttl_days int""",
    "load_requests": """
        request_id bigint, submitted_at timestamp_ntz, db_type string, table_name string, data_date string""",
}

# Previous, current and next data dates for the bank's monthly jobs.
PREVIOUS_DATA_DATE = "20191001"
DATA_DATE = "20191101"
NEXT_DATA_DATE = "20191201"

# Cell columns for a single table, with and without the version.
VERSIONED_CELL_COLUMNS = ("row_key", "family", "qualifier", "version", "value")
UNVERSIONED_CELL_COLUMNS = ("row_key", "family", "qualifier", "value")


def column_types(table: str) -> dict[str, str]:
    """Return a mapping of a table's column names to data types, in schema order."""
    tokens = SCHEMAS[table].split()
    return {
        name: data_type.rstrip(",")
        for name, data_type in zip(tokens[::2], tokens[1::2])
    }


# A request is evaluated several times; deduplication keeps the evaluation with the highest seq_no.
RISK_RESULTS = LoadSpec(
    "risk_results",
    [name.upper() for name in column_types("risk_results")],
    time_column="trn_time",
    order_by=["seq_no"],
)
EVALUATION_KEY = ("req_id", "seq_no")

CUSTOMERS = LoadSpec(
    "bank_customers",
    [name.upper() for name in column_types("bank_customers")],
    time_column="time_stamp",
    unique_key=True,
)

SOURCE_TABLES = Layouts([RISK_RESULTS, CUSTOMERS])


def table_path(data_dir: str, table: str) -> str:
    """Return the path to a table's Parquet data."""
    return f"{data_dir}/{table}.parquet"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a bank table, using small input splits for tables whose rows expand significantly during a sort."""
    if table in ("risk_results", "staged_lines", "restaged_lines"):
        reader = small_task_session(spark).read.schema(SCHEMAS[table])
        return bind_to_session(reader.parquet(table_path(data_dir, table)), spark)
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_layouts(spark: SparkSession, data_dir: str) -> Layouts:
    """Read the bank's load configurations."""
    return Layouts.from_frame(read(spark, data_dir, "load_configs"))


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the catalog of target tables in the bank's store."""
    return Catalog.from_frame(read(spark, data_dir, "target_tables"))


def create_empty_target(spark: SparkSession, catalog: Iterable[TargetTable]) -> Target:
    """Create an empty target in a new scratch workspace."""
    return Target.create(Workspace.scratch(spark), catalog)


def create_seeded_target(
    spark: SparkSession, data_dir: str, catalog: Iterable[TargetTable]
) -> Target:
    """Create a target in a new scratch workspace, seeded from the bank's stored cells without modifying them."""
    return Target.create(
        Workspace.scratch(spark), catalog, table_path(data_dir, "target_cells")
    )
