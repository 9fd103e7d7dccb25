"""Tests that bank jobs with a SQL equivalent match the result of that SQL in DuckDB."""

from __future__ import annotations

import pytest

from cellferry.bank import orders, steps, text_loads
from cellferry.errors import (
    InvalidArgumentError,
    BatchFailedWarning,
    MissingInputError,
    UnknownFamilyError,
    UnknownTableError,
)
from tests.helpers import assert_matches_sql


def test_staged_load_raises_on_missing_batch(spark, tables):
    with pytest.raises(MissingInputError):
        text_loads.load_staged(spark, tables("empty"))


@pytest.mark.parametrize(
    ("table", "data_date", "error"),
    [
        ("risk_results", "20191131", InvalidArgumentError),
        (None, "20191101", InvalidArgumentError),
        ("no_settings", "20191101", UnknownTableError),
        ("not_stored", "20191101", UnknownTableError),
        ("lost_family", "20191101", UnknownFamilyError),
    ],
)
def test_staged_load_rejects_invalid_arguments(spark, tables, table, data_date, error):
    with pytest.raises(error):
        text_loads.load_staged(spark, tables("awkward"), table, data_date)


def test_failed_staged_load_warns_and_returns_the_unchanged_table(spark, tables):
    with pytest.warns(BatchFailedWarning, match="risk_results/20191001 was not loaded"):
        result_df = text_loads.load_staged(
            spark, tables("awkward"), "risk_results", "20191001"
        )
    expected_sql = """
        SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
        FROM target_cells WHERE table_name = 'risk_results' GROUP BY ALL"""
    assert_matches_sql(result_df, expected_sql, tables("awkward"))
