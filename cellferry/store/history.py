"""Queries over stored cell versions: change history, snapshot diffs and stale cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellferry.functions.dates import DAY_MILLIS
from cellferry.operators.dedup import dedup_last
from cellferry.operators.merge import (
    CELL_KEY_COLUMNS,
    VERSIONED_CELL,
    get_cell_key_columns,
    current_cells,
    latest_version_agg,
    get_precedence_columns,
)
from cellferry.operators.skew import (
    ROWS_PER_SALT,
    busy_keys,
    lookup_join,
    with_salt_count,
)
from cellferry.runtime import materialize

# A version block spans 2 ** 20 milliseconds (about 17 minutes). This limits a block to about
# a million versions, and a century to about three million blocks.
VERSION_BLOCK_BITS = 20

_ROW_KEY_COLUMNS = ("table_name", "row_key")


def build_cell_history(cells: DataFrame, busy_rows: int = ROWS_PER_SALT) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive equal values in a cell's versions.

    A run is valid from its first version until the next run starts, and the last run is open-ended.
    ``version_count`` is the number of distinct versions in the run.

    After a pass over the keys, the values are read and shuffled once. Hot keys (more than ``busy_rows``
    rows) are split into version blocks that are processed independently; only each block's first and
    last runs are then merged in a single task. Every other cell is processed as one block.
    """
    key_columns = get_cell_key_columns(cells)
    group_columns = [*key_columns, "block"]
    salted_df = with_salt_count(
        cells, _ROW_KEY_COLUMNS, busy_keys(cells, _ROW_KEY_COLUMNS, busy_rows)
    )
    block = F.when(F.col("_salts") > 1, F.shiftright("version", VERSION_BLOCK_BITS))
    # collect_set drops exact duplicates before the shuffle.
    distinct_versions = F.collect_set(F.struct(*get_precedence_columns(cells), "value"))
    version_sets_df = salted_df.groupBy(*key_columns, block.alias("block")).agg(
        distinct_versions.alias("set")
    )
    versions_df = dedup_last(
        version_sets_df.select(*group_columns, F.inline("set")),
        [*group_columns, "version"],
        get_precedence_columns(cells),
    )
    initial_runs_df = versions_df.selectExpr(
        *group_columns,
        "version AS valid_from",
        "CAST(NULL AS BIGINT) AS valid_to",
        "value",
        "1L AS version_count",
    )
    runs_df = _merge_adjacent_runs(initial_runs_df, group_columns)
    # Writing the predicate as a sum prevents partial pushdown, so both branches reuse the same shuffle.
    is_boundary_run = F.expr(
        "int(block IS NOT NULL) + int(versions_before = 0 OR valid_to IS NULL) = 2"
    )
    columns = [*CELL_KEY_COLUMNS, "valid_from", "valid_to", "value", "version_count"]
    return (
        runs_df.filter(~is_boundary_run)
        .select(columns)
        .union(
            _merge_adjacent_runs(runs_df.filter(is_boundary_run), key_columns).select(
                columns
            )
        )
    )


def _merge_adjacent_runs(runs: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Within each group, merge an open-ended run with the next if their values match, or close it where the next starts."""
    window_spec = f"PARTITION BY {', '.join(group_columns)} ORDER BY valid_from"
    run_starts_df = runs.selectExpr(
        *group_columns,
        "valid_from",
        "value",
        f"lag(if(valid_to IS NULL, value, NULL)) OVER ({window_spec}) AS open_value",
        f"coalesce(lag(valid_to) OVER ({window_spec}), valid_from) AS previous_end",
        f"sum(version_count) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - version_count AS versions_before",
        f"sum(version_count) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS versions",
    ).filter("value IS DISTINCT FROM open_value")
    return run_starts_df.selectExpr(
        *group_columns,
        "valid_from",
        "value",
        "versions_before",
        f"lead(previous_end) OVER ({window_spec}) AS valid_to",
        f"coalesce(lead(versions_before) OVER ({window_spec}), versions) - versions_before AS version_count",
    )


def snapshot_diff(cells: DataFrame, old_version: int, new_version: int) -> DataFrame:
    """Return the cells that were ``added`` or ``changed`` between ``old_version`` and ``new_version``.

    Both states are computed in one scan and one shuffle. Values that changed and then reverted are excluded.
    """
    states_df = (
        cells.filter(F.col("version") <= new_version)
        .groupBy(get_cell_key_columns(cells))
        .agg(
            latest_version_agg(cells, F.col("version") <= old_version).alias("old"),
            latest_version_agg(cells).alias("new"),
        )
    )
    return states_df.filter("old.value IS DISTINCT FROM new.value").selectExpr(
        *CELL_KEY_COLUMNS,
        "if(old IS NULL, 'added', 'changed') AS change",
        "old.value AS old_value",
        "new.value AS new_value",
        "new.version AS new_version",
    )


def compute_rollback_effects(cells: DataFrame, version: int) -> DataFrame:
    """Compute the effect of rolling back ``version`` on each cell that has that version.

    The ``effect`` is ``deleted`` if no version remains, ``restored`` if an older version becomes
    current, and ``unaffected`` if a newer version is already current.
    """
    is_rolled_back = F.col("version") == version
    states_df = cells.groupBy(get_cell_key_columns(cells)).agg(
        latest_version_agg(cells, is_rolled_back).alias("removed"),
        latest_version_agg(cells, ~is_rolled_back).alias("kept"),
    )
    return states_df.filter("removed IS NOT NULL").selectExpr(
        *CELL_KEY_COLUMNS,
        """CASE WHEN kept IS NULL THEN 'deleted'
                WHEN kept.version < removed.version THEN 'restored'
                ELSE 'unaffected' END AS effect""",
        "removed.value AS removed_value",
        "kept.version AS version",
        "kept.value AS value",
    )


def leftover_cells(cells: DataFrame) -> DataFrame:
    """Return stale cells: current cells that are older than the latest load of their row and family.

    Upserts never delete, so the source may have since set these values to null. Loads are
    distinguished from other writes by their version, which is a midnight timestamp.
    """
    group_columns = [*_ROW_KEY_COLUMNS, "family"]
    load_version = F.max(
        F.when(F.pmod("version", F.lit(DAY_MILLIS)) == 0, F.col("version"))
    ).alias("load_version")
    row_stats_df = materialize(
        cells.groupBy(group_columns).agg(F.count("*").alias("count"), load_version)
    )
    hot_keys = busy_keys(row_stats_df, group_columns, counted=True)
    joined_df = lookup_join(
        current_cells(cells),
        row_stats_df.drop("count"),
        group_columns,
        ["qualifier"],
        busy=hot_keys,
    )
    return joined_df.filter("version < load_version").select(
        *VERSIONED_CELL, "load_version"
    )
