"""Tests for distributed union-find, tiling and scratch tables."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from cellferry.llm import scratch as scratch_tables
from cellferry.llm.graph import (
    TILE_KEY,
    find_connected_components,
    assign_tiles,
    find_unresolved_members,
)
from cellferry.llm.scratch import ScratchSpace, broadcast_table_if_small
from tests.helpers import make_df, to_local_path, rows
from tests.llm.corpus import groups_of


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = {
        *pairwise(rng.sample(range(100), 100)),
        *pairwise(range(100, 140)),
        *((300, leaf) for leaf in range(200, 300)),
        *((rng.randrange(-150, 0), rng.randrange(-150, 0)) for _ in range(80)),
        (500, 500),
    }
    components = groups_of(
        {node for edge in edges for node in edge},
        lambda a, b: (a, b) in edges or (b, a) in edges,
    )
    with ScratchSpace(spark) as scratch:
        actual = rows(
            find_connected_components(
                scratch, make_df(spark, "a long, b long", [*edges, *edges])
            ),
            "node",
            "root",
        )
    assert actual == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_skips_large_connected_bucket_and_pairs_unresolved_members_with_each_member_once(
    spark,
):
    members = [(1, node, 0) for node in range(5_000)] + [
        (2, node, min(node, 3)) for node in range(100)
    ]
    with ScratchSpace(spark) as scratch:
        unresolved_df, all_members_df = assign_tiles(
            find_unresolved_members(
                scratch,
                make_df(spark, "bucket long, node long, label long", members),
                2,
            )
        )
        pairs = rows(
            unresolved_df.alias("a").join(all_members_df.alias("b"), TILE_KEY),
            "bucket",
            "a.node",
            "b.node",
        )
        assert (
            all_members_df.groupBy(*TILE_KEY).count().agg({"count": "max"}).first()[0]
            < 10
        )
    assert pairs == [(2, node, other) for node in range(3) for other in range(100)]


def test_scratch_space_retains_only_results_after_failure(spark):
    checkpoint_dir = to_local_path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("corpus-*"))
    with pytest.raises(ZeroDivisionError), ScratchSpace(spark) as scratch:
        result_df = scratch.result(scratch.table(spark.range(3)))
        raise ZeroDivisionError
    assert len(set(checkpoint_dir.glob("corpus-*")) - existing_dirs) == 1
    assert result_df.count() == 3


@pytest.mark.parametrize("bound", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_table_exceeding_row_or_byte_limit_is_not_broadcast(spark, monkeypatch, bound):
    with ScratchSpace(spark) as scratch:
        df = scratch.table(spark.range(3))
        assert broadcast_table_if_small(df) is not df
        monkeypatch.setattr(scratch_tables, bound, 2)
        assert broadcast_table_if_small(df) is df
