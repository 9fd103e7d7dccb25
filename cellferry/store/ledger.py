"""Report the ledger of committed batches, with the table's size after each batch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellferry.functions.literals import constant, create_constant_df
from cellferry.store.target import LedgerEntry, Target


def ledger_with_growth(target: Target, table: str) -> DataFrame:
    """Return one row per published batch of a table.

    ``loaded_keys`` and ``loaded_cells`` count what the batch loaded; ``target_keys`` and
    ``target_cell_count`` count the table's distinct keys and cells after the load.

    Counting after each batch would scan the table once per batch. Instead, each run of consecutive
    commits to the table is counted once, attributing each key and cell to the batch that
    first loaded it.
    """
    commit_runs: list[list[LedgerEntry]] = [[]]
    for entry in target.snapshot().ledger:
        if entry.table == table:
            if commit_runs[-1] and entry.snapshot > commit_runs[-1][-1].snapshot + 1:
                commit_runs.append([])
            commit_runs[-1].append(entry)
    return reduce(
        DataFrame.union,
        (_compute_growth(target, table, entries) for entries in commit_runs),
    )


def _compute_growth(
    target: Target, table: str, entries: Sequence[LedgerEntry]
) -> DataFrame:
    loads = constant(
        [
            {"load_no": entry.load_no, "version": entry.batch.version}
            for entry in entries
        ],
        "array<struct<load_no: bigint, version: bigint>>",
    )
    # Steps are 1-based; step 0 is the data that was in the table before this run of commits.
    step = F.array_position(loads, F.struct("load_no", "version"))
    stored_df = target.stored(
        table, target.snapshot(entries[-1].snapshot if entries else 0)
    ).withColumn("step", step)

    def count_new_per_step(count_column: str, *key_columns: str) -> DataFrame:
        first_seen_df = stored_df.groupBy(*key_columns).agg(F.min("step").alias("step"))
        return (
            first_seen_df.groupBy("step")
            .agg(F.count("*").alias(count_column))
            .withColumn("table_name", F.lit(table))
        )

    ledger_df = create_constant_df(
        target.spark,
        [
            vars(entry) | {"table_name": table, "step": step_no}
            for step_no, entry in enumerate(entries, 1)
        ],
        "table_name string, step bigint, data_date string, keys bigint, cells bigint",
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("step")
    return (
        ledger_df.unionByName(
            count_new_per_step("new_keys", "row_key"), allowMissingColumns=True
        )
        .unionByName(
            count_new_per_step("new_cells", "row_key", "family", "qualifier"),
            allowMissingColumns=True,
        )
        .select(
            "data_date",
            F.col("keys").alias("loaded_keys"),
            F.col("cells").alias("loaded_cells"),
            F.coalesce(F.sum("new_keys").over(cumulative_window), F.lit(0)).alias(
                "target_keys"
            ),
            F.coalesce(F.sum("new_cells").over(cumulative_window), F.lit(0)).alias(
                "target_cell_count"
            ),
        )
        .filter("data_date IS NOT NULL")
    )
