"""Load jobs for the orders table, which has no load configuration of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellferry.bank.tables import UNVERSIONED_CELL_COLUMNS, read
from cellferry.functions.printing import as_money
from cellferry.operators import date_window, dedup_last, project_key_first, to_cells
from cellferry.operators.rows import get_latest_records
from cellferry.plans.batch_files import write_undated
from cellferry.settings import LoadSpec
from cellferry.workspace import Workspace

ORDERS = LoadSpec(
    "orders",
    ["order_id", "customer_id", "status", "amount", "order_date", "priority"],
    unique_key=True,
)

_FORMATS = {"amount": as_money, "order_date": F.to_date}

_FORMATTED_ORDERS = """
    SELECT o_orderkey, o_orderdate, o_orderkey::VARCHAR AS order_id, o_custkey::VARCHAR AS customer_id,
           o_orderstatus AS status, try_cast(o_totalprice::VARCHAR AS DECIMAL(18,2))::VARCHAR AS amount,
           strftime(o_orderdate, '%Y-%m-%d') AS order_date, o_orderpriority AS priority
    FROM orders"""


def get_latest_order_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells for each customer's order with the highest id in the twelve months before November 1997."""
    qualifiers = ["order_id", "status", "amount", "order_date"]
    orders = (
        _read_orders(spark, data_dir)
        .select("customer_id", *qualifiers)
        .filter("customer_id IS NOT NULL")
    )
    latest_orders = dedup_last(
        date_window(orders, "order_date", "19971101", months=12),
        "customer_id",
        "order_id",
    )
    return to_cells(
        project_key_first(latest_orders, "customer_id", qualifiers, _FORMATS),
        "cf",
        qualifiers,
    )


LATEST_ORDER_CELLS_SQL = f"""
    SELECT customer_id AS row_key, 'cf' AS family, qualifier, value
    FROM (SELECT * FROM ({_FORMATTED_ORDERS})
          WHERE customer_id IS NOT NULL
            AND o_orderdate > TIMESTAMP '1996-11-01' AND o_orderdate < TIMESTAMP '1997-11-01'
          QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY o_orderkey DESC) = 1)
    UNPIVOT (value FOR qualifier IN (order_id, status, amount, order_date))"""


def write_cell_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all orders as sorted cell files and read them back. The key is unique, so only one shuffle is needed."""
    orders = _read_orders(spark, data_dir).withColumns(
        {name: convert(F.col(name)) for name, convert in _FORMATS.items()}
    )
    return write_undated(
        get_latest_records(orders, ORDERS), ORDERS, Workspace.scratch(spark)
    ).select(*UNVERSIONED_CELL_COLUMNS)


ORDER_CELLS_SQL = f"""
    SELECT order_id AS row_key, 'cf' AS family, qualifier, value
    FROM ({_FORMATTED_ORDERS}) UNPIVOT (value FOR qualifier IN (customer_id, status, amount, order_date, priority))"""


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "orders").toDF(*ORDERS.columns)
