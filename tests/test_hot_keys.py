"""Tests that skew handling distributes hot keys across partitions without changing results."""

from __future__ import annotations

import random
from functools import partial
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cellferry import LoadSpec
from cellferry.audits.cells import validate_cell_files
from cellferry.audits.keys import resolve_parent_chains
from cellferry.bank import audits, reads, steps
from cellferry.bank.tables import read, read_catalog
from cellferry.operators import skew
from cellferry.operators.rows import get_latest_records
from cellferry.operators.skew import broadcast_if_small, busy_keys, lookup_join
from cellferry.runtime import session_settings
from cellferry.store.history import VERSION_BLOCK_BITS, build_cell_history
from tests.helpers import (
    CELLS_SCHEMA,
    assert_matches_sql,
    make_df,
    get_physical_plan,
    rows,
)

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("listed_keys", [1, 100])
def test_salted_join_matches_unsalted_join_even_at_hot_key_limit(
    spark, monkeypatch, how, listed_keys
):
    monkeypatch.setattr(skew, "MAX_BUSY_KEYS", listed_keys)
    facts_df = spark.range(3000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 50 END AS k"
    )
    lookup_df = spark.range(40).selectExpr("id AS k", "id * 2 AS found")
    joined_df = lookup_join(
        facts_df,
        lookup_df,
        ["k"],
        ["id"],
        how,
        busy_keys(facts_df, ["k"], rows_per_salt=20),
    )
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "k", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(40_000).selectExpr("id", "if(id % 10 > 0, 0, id) AS k")
    lookup_df = spark.range(40_000).selectExpr("id AS k")
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        joined_df = lookup_join(
            facts_df,
            lookup_df,
            ["k"],
            ["id"],
            busy=busy_keys(facts_df, ["k"], rows_per_salt=200),
        )
        partition_sizes = rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(count for (count,) in partition_sizes) == 40_000
    assert max(partition_sizes) < (8000,)


def test_broadcasts_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        assert "Broadcast" in get_physical_plan(
            spark.range(99).join(broadcast_if_small(spark.range(10)), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            spark.range(99).join(broadcast_if_small(spark.range(11)), "id")
        )


@pytest.mark.parametrize("change_rate", [0.0, 0.02, 0.5, 1.0])
def test_hot_cell_history_merges_runs_across_version_blocks(spark, change_rate):
    rng = random.Random(1)
    span = 20 << VERSION_BLOCK_BITS
    value, versions = 0, []
    for version in sorted(rng.sample(range(-span, span), 300)):
        value ^= rng.random() < change_rate
        versions.append((version, str(value)))
    runs = [list(run) for _, run in groupby(versions, key=lambda entry: entry[1])]
    end_versions = [run[0][0] for run in runs[1:]] + [None]
    cells_df = make_df(
        spark,
        CELLS_SCHEMA,
        [("t", "k", "cf", "q", *entry) for entry in versions + versions[::7]],
    )
    actual = rows(
        build_cell_history(cells_df, busy_rows=10),
        "valid_from",
        "value",
        "valid_to",
        "version_count",
    )
    assert actual == [
        (*run[0], valid_to, len(run)) for run, valid_to in zip(runs, end_versions)
    ]


def test_history_matches_sql_with_hot_and_regular_keys(spark, tables):
    history_df = build_cell_history(
        read(spark, tables("awkward"), "target_cells"), busy_rows=33
    )
    assert_matches_sql(history_df, reads.CELL_HISTORY_SQL, tables("awkward"))


@pytest.mark.parametrize("data", ["sf0.001", "awkward"])
def test_cell_file_validation_matches_sql_with_small_blocks(spark, tables, data):
    pending_df = read(spark, tables(data), "pending_cells")
    catalog = read_catalog(spark, tables(data))
    assert_matches_sql(
        validate_cell_files(pending_df, catalog, block_bits=6),
        audits.CELL_FILE_VALIDITY_SQL,
        tables(data),
    )


@pytest.mark.parametrize("broadcast_rows", [0, 300])
def test_parent_resolution_handles_long_chains_high_fan_in_and_cycles(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("cellferry.audits.keys.MAX_BROADCAST_ROWS", broadcast_rows)
    parents = {f"chain{i}": f"chain{i - 1}" for i in range(1, 300)} | {"chain0": None}
    parents |= {f"lost{i}": f"lost{i - 1}" for i in range(40)}
    parents |= {f"spoke{i}": "chain7" for i in range(200)}
    parents |= {f"ring{i}": f"ring{(i + 1) % 16}" for i in range(16)} | {
        "tail": "ring3",
        "me": "me",
    }
    expected = [(f"chain{i}", "rooted", "chain0", i) for i in range(300)]
    expected += [(f"lost{i}", "dangling", "lost0", i) for i in range(40)]
    expected += [(f"spoke{i}", "rooted", "chain0", 8) for i in range(200)]
    expected += [
        (key, "loop", None, None)
        for key in parents
        if key.startswith(("ring", "tail", "me"))
    ]
    assert rows(
        resolve_parent_chains(
            make_df(spark, "row_key string, parent string", parents.items())
        )
    ) == sorted(expected)


@pytest.fixture
def as_large_files(monkeypatch):
    monkeypatch.setattr("cellferry.operators.rows.reads_large_files", lambda df: True)
    monkeypatch.setattr(
        "cellferry.operators.rows.busy_keys", partial(busy_keys, rows_per_salt=2)
    )


def test_hot_and_regular_keys_break_ties_identically_with_special_column_names(
    spark, as_large_files
):
    input_rows = [
        ("busy", 1, "a"),
        ("busy", 1, "c"),
        ("busy", None, "z"),
        ("calm", 1, "a"),
        ("calm", 1, "c"),
    ]
    source_df = spark.createDataFrame(
        input_rows, "`the.key` string, count int, `a``b` string"
    )
    latest_df = get_latest_records(
        source_df, LoadSpec("t", ["the.key", "a`b"], order_by=["count"])
    )
    assert rows(latest_df, "row_key", "fields") == [
        ("busy", ["busy", "c"]),
        ("calm", ["calm", "c"]),
    ]
