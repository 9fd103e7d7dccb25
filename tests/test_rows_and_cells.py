"""Tests for date windows, value formatting, deduplication, row-to-cell conversion and upserts."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import TimestampType

from cellferry import LoadSpec
from cellferry.errors import InvalidArgumentError, InvalidSettingsError
from cellferry.functions.printing import as_money, parse_formatted
from cellferry.operators import (
    bulk_merge,
    date_window,
    dedup_last,
    project_key_first,
    to_cells,
)
from cellferry.operators.rows import get_latest_records
from tests.helpers import make_df, rows, values

VERSIONED_CELLS_SCHEMA = (
    "row_key string, family string, qualifier string, version bigint, value string"
)
NULLABLE_SMALL_INT_STRATEGY = st.none() | st.integers(0, 3)


@pytest.mark.parametrize(
    ("closed", "kept"),
    [
        ("neither", [2, 3]),
        ("left", [1, 2, 3]),
        ("right", [2, 3, 4]),
        ("both", [1, 2, 3, 4]),
    ],
)
def test_date_window_boundaries(spark, closed, kept):
    timestamps = [
        datetime(2019, 9, 30, 23, 59, 59),
        datetime(2019, 10, 1),
        datetime(2019, 10, 1, 0, 0, 0, 1),
        datetime(2019, 10, 31, 23, 59, 59),
        datetime(2019, 11, 1),
        None,
    ]
    source_df = make_df(spark, "id int, time timestamp_ntz", enumerate(timestamps))
    assert rows(
        date_window(source_df, "time", "20191101", closed=closed), "id"
    ) == list(zip(kept))


def test_date_window_rejects_invalid_closed_option(spark):
    with pytest.raises(InvalidArgumentError):
        date_window(make_df(spark, "time date", []), "time", "20191101", closed="open")


def test_value_formatting_is_independent_of_time_zone(spark):
    dst_gap_timestamp = datetime(2019, 3, 10, 2, 30, 5, 999)
    source_df = make_df(
        spark,
        "amount decimal(18,2), id bigint, time timestamp_ntz, day date, `a.b` string, raw binary, list array<int>",
        [
            (
                Decimal("10000000"),
                -7,
                dst_gap_timestamp,
                date(2019, 1, 2),
                " x ",
                b"\xff",
                [1, None],
            )
        ],
    )
    formatted_df = project_key_first(
        source_df, "ID", ["AMOUNT", "time", "day", "a.b", "raw", "list"]
    )
    assert formatted_df.columns == [
        "row_key",
        "AMOUNT",
        "time",
        "day",
        "a.b",
        "raw",
        "list",
    ]
    assert rows(formatted_df) == [
        (
            "-7",
            "10000000.00",
            "2019-03-10 02:30:05",
            "2019-01-02",
            " x ",
            "FF",
            "[1,null]",
        )
    ]


def test_money_rounds_half_away_from_zero_without_scientific_notation(spark):
    amounts_df = make_df(
        spark,
        "id int, amount double",
        enumerate([1e7, 1.005, -2.675, -0.001, 1e16, float("nan")]),
    )
    formatted_rows = rows(
        project_key_first(amounts_df, "id", ["amount"], {"amount": as_money})
    )
    assert [amount for _, amount in formatted_rows] == [
        "10000000.00",
        "1.01",
        "-2.68",
        "0.00",
        None,
        None,
    ]


def test_missing_source_column_is_named_in_error(spark):
    with pytest.raises(InvalidSettingsError, match="nowhere"):
        project_key_first(make_df(spark, "id int", []), "id", ["nowhere"])


def test_get_latest_records_keeps_whole_row_and_orders_by_source_type(spark):
    source_df = make_df(
        spark,
        "id string, seq int, name string",
        [("a", 9, "old"), ("a", 10, None), ("", 1, "x")],
    )
    spec = LoadSpec("t", ["ID", "SEQ", "NAME"], order_by=["seq"])
    assert rows(get_latest_records(source_df, spec), "row_key", "fields") == [
        ("a", ["a", "10", None])
    ]


def test_source_column_names_do_not_collide_with_cell_columns(spark):
    columns = ["value", "row_key", "fields", "table_name", "version"]
    source_df = make_df(
        spark, ", ".join(f"{name} string" for name in columns), [tuple("abcde")]
    )
    records_df = get_latest_records(
        source_df, LoadSpec("t", columns, order_by=["version"])
    )
    assert rows(records_df, "table_name", "row_key", "fields") == [
        ("t", "a", list("abcde"))
    ]


@given(
    st.lists(
        st.tuples(
            NULLABLE_SMALL_INT_STRATEGY,
            NULLABLE_SMALL_INT_STRATEGY,
            NULLABLE_SMALL_INT_STRATEGY,
        ),
        min_size=10,
        max_size=40,
    ),
    st.integers(1, 7),
)
def test_dedup_is_idempotent_and_independent_of_partitioning(
    spark, records, num_partitions
):
    def nulls_first_key(row):
        return [(value is not None, value) for value in row]

    expected = sorted(
        {row[0]: row for row in sorted(records, key=nulls_first_key)}.values(),
        key=nulls_first_key,
    )
    deduped_df = dedup_last(
        make_df(spark, "k int, seq int, v int", records).repartition(num_partitions),
        "k",
        "seq",
    )
    assert rows(deduped_df) == rows(dedup_last(deduped_df, "k", "seq")) == expected


def test_to_cells_skips_nulls_and_keeps_empty_strings(spark):
    source_df = make_df(
        spark, "row_key string, name string, value string", [("1", None, "")]
    )
    assert rows(to_cells(source_df, "cf", ["name", "value"], version=5)) == [
        ("1", "cf", "value", "", 5)
    ]
    assert values(to_cells(source_df, "cf", ["name", "value"], null_value="NULL")) == {
        ("1", "name"): "NULL",
        ("1", "value"): "",
    }
    assert rows(to_cells(source_df, "cf", [])) == []


def test_binary_cells_are_utf8(spark):
    cells_df = to_cells(
        make_df(spark, "row_key string, name string", [("终", "😀")]),
        "cf",
        ["name"],
        binary=True,
    )
    assert rows(cells_df) == [("终".encode(), b"cf", b"name", "😀".encode())]


@pytest.mark.parametrize("key", [None, ""])
def test_null_or_empty_row_key_raises(spark, key):
    with pytest.raises(SparkRuntimeException, match="null or empty key"):
        to_cells(
            make_df(spark, "row_key string, name string", [(key, "a")]), "cf", ["name"]
        ).count()


@given(
    st.dictionaries(
        st.text("ab1", min_size=1),
        st.tuples(*[st.none() | st.text("xy", max_size=2)] * 3),
        min_size=5,
    )
)
def test_pivoting_cells_restores_source_rows(spark, rows_by_key):
    source_df = make_df(
        spark,
        "row_key string, c string, a string, b string",
        [(key, *row) for key, row in rows_by_key.items()],
    )
    cells = values(to_cells(source_df, "cf", ["c", "a", "b"]))
    assert len(cells) == sum(
        value is not None for row in rows_by_key.values() for value in row
    )
    assert {
        key: tuple(cells.get((key, qualifier)) for qualifier in "cab")
        for key in rows_by_key
    } == rows_by_key


def test_bulk_merge_upserts_cells_by_version(spark):
    def make_cells_df(*entries):
        return make_df(
            spark,
            VERSIONED_CELLS_SCHEMA,
            [
                (key, "cf", qualifier, version, value)
                for key, qualifier, value, version in entries
            ],
        )

    target_df = make_cells_df(
        ("1", "name", "a", 1),
        ("1", "amt", "5", 1),
        ("3", "name", "z", 2),
        ("4", "name", "f", 3),
        ("5", "name", "h", 1),
    )
    batch_df = make_cells_df(
        ("1", "name", "b", 2),
        ("2", "name", "c", 2),
        ("3", "name", "e", 2),
        ("4", "name", "g", 2),
        ("5", "name", "", 2),
    )
    merged_df = bulk_merge(target_df, batch_df, ["cf"])
    assert rows(merged_df, "row_key", "qualifier", "value", "version") == [
        ("1", "amt", "5", 1),
        ("1", "name", "b", 2),
        ("2", "name", "c", 2),
        ("3", "name", "e", 2),
        ("4", "name", "f", 3),
        ("5", "name", "", 2),
    ]
    assert rows(bulk_merge(merged_df, batch_df)) == rows(merged_df)


def test_merging_into_unknown_family_raises(spark):
    batch_df = make_df(spark, VERSIONED_CELLS_SCHEMA, [("1", "CF", "name", 1, "a")])
    with pytest.raises(SparkRuntimeException, match="no family CF"):
        bulk_merge(make_df(spark, VERSIONED_CELLS_SCHEMA, []), batch_df, ["cf"]).count()


def test_timestamp_keys_keep_microseconds_and_values_truncate_to_seconds(spark):
    timestamps = [datetime(2019, 10, 1, 10, 0, 0, micros) for micros in (0, 1, 2)]
    source_df = make_df(
        spark, "id timestamp_ntz, time timestamp_ntz", zip(timestamps, timestamps)
    )
    keys = [
        "2019-10-01 10:00:00",
        "2019-10-01 10:00:00.000001",
        "2019-10-01 10:00:00.000002",
    ]
    records_df = get_latest_records(source_df, LoadSpec("t", ["id", "time"]))
    assert rows(records_df, "row_key", "fields") == [
        (key, [key, keys[0]]) for key in keys
    ]
    assert rows(project_key_first(source_df, "id", ["time"])) == [
        (key, keys[0]) for key in keys
    ]


@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_doubles_round_trip_without_scientific_notation(spark, numbers):
    numbers = [1e7, -1.25e7, 12345678.9, 5e-4, 5e-324, 1.7e308, *numbers]
    formatted_df = project_key_first(
        make_df(spark, "id int, number double", enumerate(numbers)), "id", ["number"]
    )
    formatted_values = [
        text
        for _, text in sorted((int(key), text) for key, text in formatted_df.collect())
    ]
    assert formatted_values[:4] == ["10000000.0", "-12500000.0", "12345678.9", "0.0005"]
    assert list(map(float, formatted_values)) == numbers and set(
        "".join(formatted_values)
    ) <= set("-.0123456789")


def test_zoned_timestamps_round_trip_in_utc_regardless_of_session_time_zone(spark):
    source_df = spark.sql("SELECT 1 AS id, TIMESTAMP '2019-11-03 09:30:00Z' AS time")
    formatted_df = project_key_first(source_df, "id", ["time"])
    assert rows(formatted_df, "time") == [("2019-11-03 09:30:00",)]
    assert rows(
        formatted_df.select(parse_formatted(formatted_df.time, TimestampType()))
    ) == rows(source_df, "time")
