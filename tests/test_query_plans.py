"""Physical plan checks for the optimizations that keep jobs efficient on large tables."""

from __future__ import annotations

import re

import pytest

from cellferry import Layouts
from cellferry.bank import audits, orders, reads, sizing, source_loads, steps, upkeep
from cellferry.bank.tables import CUSTOMERS, RISK_RESULTS, read
from cellferry.operators import bulk_merge
from cellferry.operators.rows import get_latest_records
from cellferry.sinks.cell_files import sorted_record_cells
from tests.helpers import get_physical_plan, count_shuffles


@pytest.fixture
def data(tables):
    return tables("sf0.001")


def operators(df) -> list[str]:
    """Return the operator names in the physical plan, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_scan_detail(df, detail: str) -> str:
    return " ".join(
        re.findall(rf"^{detail}: (.*)$", get_physical_plan(df), re.MULTILINE)
    )


@pytest.mark.parametrize(
    ("job", "filters"),
    [
        (
            steps.date_window,
            [
                "GreaterThan(trn_time,2019-10-01T00:00)",
                "LessThan(trn_time,2019-11-01T00:00)",
            ],
        ),
        (
            steps.run_windowed_query,
            [
                "GreaterThan(trn_time,2019-09-01T00:00)",
                "LessThan(trn_time,2019-11-01T00:00)",
            ],
        ),
        (
            orders.get_latest_order_cells,
            ["GreaterThan(o_orderdate,1996-11-01T00:00)", "IsNotNull(o_custkey)"],
        ),
        (
            reads.scan_key_range,
            ["GreaterThanOrEqual(row_key,MB4)", "LessThan(row_key,PS)", "In(qualifier"],
        ),
        (reads.read_as_of, ["LessThanOrEqual(version,1569888000000)"]),
        (audits.check_field_types, ["EqualTo(table_name,risk_results)"]),
        (source_loads.export_and_load, ["EqualTo(table_name,risk_results)"]),
    ],
)
def test_filters_are_pushed_down(spark, data, job, filters):
    pushed_filters = get_scan_detail(job(spark, data), "PushedFilters")
    assert [predicate for predicate in filters if predicate not in pushed_filters] == []


@pytest.mark.parametrize(
    ("job", "unused"),
    [
        (reads.lookup_rows, "remark"),
        (audits.count_export_window_rows, "req_id"),
        (sizing.approx_hot_keys, "value"),
    ],
)
def test_unused_columns_are_pruned(spark, data, job, unused):
    assert unused not in get_scan_detail(job(spark, data), "ReadSchema")


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (steps.to_binary_cells, 0),
        (steps.parse_fields, 0),
        (audits.check_field_types, 0),
        (upkeep.bulk_merge, 1),
        (orders.get_latest_order_cells, 1),
        (reads.scan_key_range, 1),
        (reads.diff_snapshots, 1),
        (upkeep.preview_merge, 1),
        (upkeep.roll_back_batch, 1),
    ],
)
def test_result_plan_has_expected_shuffle_count(spark, data, job, count):
    assert count_shuffles(job(spark, data)) == count


def test_dedup_applies_window_group_limit_before_shuffle(spark, data):
    operator_names = operators(steps.dedup_last(spark, data))
    assert "WindowGroupLimit" in operator_names[: operator_names.index("Exchange")]


def test_merge_shuffles_once_after_window_group_limit(spark, data):
    cells_df = read(spark, data, "target_cells")
    operator_names = operators(bulk_merge(cells_df, cells_df))
    assert operator_names.count("Exchange") == 1
    assert "WindowGroupLimit" in operator_names[: operator_names.index("Exchange")]


@pytest.mark.parametrize(("spec", "count"), [(CUSTOMERS, 1), (RISK_RESULTS, 2)])
def test_rows_are_exploded_after_last_shuffle(spark, data, spec, count):
    cells_df, _ = sorted_record_cells(
        get_latest_records(read(spark, data, spec.table), spec), Layouts([spec]), ["5"]
    )
    operator_names = operators(cells_df)
    assert operator_names.count("Exchange") == count
    assert "Exchange" not in operator_names[operator_names.index("Generate") :]
