"""Tests for bytewise key ordering, key range assignment and row positions in groups of any size."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from cellferry.operators import assign_key_ranges, sort_by_row_key
from cellferry.operators.ordering import with_positions
from cellferry.runtime import session_settings
from tests.helpers import make_df, rows

KEYS_IN_BYTE_ORDER = ["1", "10", "2", "B", "a", "～", "😀"]


@pytest.mark.parametrize("partitions", [None, 1, 3])
def test_keys_sort_by_utf8_bytes(spark, partitions):
    keys_df = make_df(spark, "row_key string", zip(reversed(KEYS_IN_BYTE_ORDER)))
    assert [
        row.row_key for row in sort_by_row_key(keys_df, partitions).collect()
    ] == KEYS_IN_BYTE_ORDER


def test_split_key_is_inclusive_lower_bound(spark):
    keys_df = make_df(spark, "row_key string", zip(["10", "2999", "3", "59", "6", "a"]))
    assert [
        range_id for _, range_id in rows(assign_key_ranges(keys_df, ["3", "6"]))
    ] == [0, 0, 1, 1, 2, 2]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 7, 8, 9, 5000])
def test_key_ranges_for_any_number_of_split_keys(spark, count):
    split_keys = sorted(str(3 * i) for i in range(count))
    keys_df = spark.range(-1, 3 * count + 2).selectExpr("string(id) AS row_key")
    assert all(
        range_id == bisect_right(split_keys, key)
        for key, range_id in rows(assign_key_ranges(keys_df, split_keys))
    )


def test_positions_are_contiguous_across_partitions(spark):
    groups = {"large": range(500), "single": range(1), "small": range(7)}
    weighted_rows = [
        (name, number, number % 5 + 1)
        for name, numbers in groups.items()
        for number in numbers
    ]
    source_df = make_df(
        spark, "name string, number int, weight bigint", weighted_rows
    ).orderBy(F.xxhash64("number"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        positions_df = with_positions(source_df, ["name"], ["number"], "weight")
    expected = []
    for name, numbers in groups.items():
        prefix_sums = [0, *accumulate(number % 5 + 1 for number in numbers)]
        expected += [
            (name, number, number, len(numbers), prefix_sums[number], prefix_sums[-1])
            for number in numbers
        ]
    assert (
        rows(
            positions_df,
            "name",
            "number",
            "position",
            "group_size",
            "weight_before",
            "group_weight",
        )
        == expected
    )
