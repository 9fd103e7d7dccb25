"""Store maintenance jobs that need no source data: merging pending cell files, compaction, splitting and rollback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellferry.bank import sql
from cellferry.bank.tables import (
    DATA_DATE,
    NEXT_DATA_DATE,
    read,
    read_catalog,
    create_seeded_target,
)
from cellferry.operators.merge import VERSIONED_CELL
from cellferry.plans import pending_cells
from cellferry.runtime import collect_bounded
from cellferry.settings import Catalog
from cellferry.settings.batches import data_date_version
from cellferry.sizing.splits import plan_splits_by_key_count
from cellferry.sources.cell_files import read_ranged_cells
from cellferry.store import maintenance
from cellferry.workspace import Workspace

_ROW_CRC = "crc32(concat_ws(chr(31), row_key, family, qualifier, version, value))"

_LATEST_PENDING = f"""
    SELECT {sql.CELL_KEY}, version, value FROM pending_cells
    QUALIFY row_number() OVER (PARTITION BY {sql.CELL_KEY} ORDER BY version DESC, cell_id DESC) = 1"""


def bulk_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending cell files into the store, retaining older versions, and return the current cells."""
    target = create_seeded_target(spark, data_dir, read_catalog(spark, data_dir))
    pending_cells.merge_pending(read(spark, data_dir, "pending_cells"), target)
    return target.current().select(*VERSIONED_CELL)


MERGED_TARGET_SQL = f"""
    SELECT * EXCLUDE (layer)
    FROM ({sql.upsert(sql.stored_cells(), f"SELECT * FROM ({_LATEST_PENDING}) WHERE {sql.HAS_FAMILY}")})"""


def preview_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and report whether each pending cell would be inserted, updated, unchanged or dropped."""
    pending_df = read(spark, data_dir, "pending_cells")
    stored_df = read(spark, data_dir, "target_cells")
    return pending_cells.preview_merge(
        pending_df, stored_df, read_catalog(spark, data_dir)
    )


MERGE_PREVIEW_SQL = f"""
    SELECT {sql.CELL_KEY},
           CASE WHEN NOT {sql.HAS_FAMILY} THEN 'refused' WHEN stored.version IS NULL THEN 'insert'
                WHEN waiting.version < stored.version THEN 'stale' WHEN waiting.value = stored.value THEN 'same'
                ELSE 'update' END AS action,
           stored.version AS old_version, stored.value AS old_value,
           waiting.version AS new_version, waiting.value AS new_value
    FROM ({_LATEST_PENDING}) waiting LEFT JOIN ({sql.CURRENT_CELLS}) stored USING ({sql.CELL_KEY})"""


def split_cell_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the pending cell files at the store's split keys and return a manifest of the output files."""
    pending_df = read(spark, data_dir, "pending_cells")
    return pending_cells.split_pending(
        pending_df, read_catalog(spark, data_dir), Workspace.scratch(spark)
    )


CELL_FILE_SPLITS_SQL = f"""
    SELECT table_name, file_id, family, {sql.RANGE_ID} AS range_id, min(row_key) AS first_key,
           max(row_key) AS last_key, count(DISTINCT row_key) AS key_count, count(*) AS cell_count,
           sum(strlen(value))::BIGINT AS value_bytes
    FROM (SELECT * FROM pending_cells JOIN target_tables USING (table_name) WHERE list_contains(families, family)
          QUALIFY row_number() OVER (PARTITION BY file_id, {sql.CELL_KEY}, version ORDER BY cell_id DESC) = 1)
    GROUP BY 1, 2, 3, 4"""


def compact_versions(
    spark: SparkSession, data_dir: str, today: str = NEXT_DATA_DATE
) -> DataFrame:
    """Compact the store, dropping duplicates, excess versions and expired cells, and return the retained cells."""
    target = create_seeded_target(spark, data_dir, read_catalog(spark, data_dir))
    path = maintenance.compact(target, now=data_date_version(today))
    return read_ranged_cells(spark, path).select(*VERSIONED_CELL, "range_id")


RETAINED_VERSIONS_SQL = f"""
    SELECT {sql.CELL_KEY}, version, value, coalesce({sql.RANGE_ID}, 0) AS range_id
    FROM (SELECT DISTINCT * FROM target_cells) LEFT JOIN target_tables USING (table_name)
    QUALIFY coalesce(row_number() OVER (PARTITION BY {sql.CELL_KEY} ORDER BY version DESC) <= max_versions, true)
        AND coalesce(version >= epoch_ms(TIMESTAMP '2019-12-01') - ttl_days::BIGINT * 86400000, true)"""


def apply_split_plan(spark: SparkSession, data_dir: str, ranges: int = 16) -> DataFrame:
    """Split every table into ranges of equal key count and return per-range statistics from the published files.

    A table with too few keys keeps its existing split keys. ``checksum`` sums the CRC-32 of all stored rows
    in a range, so it can be compared against any copy of the data.
    """
    catalog = read_catalog(spark, data_dir)
    target = create_seeded_target(spark, data_dir, catalog)
    splits_df = plan_splits_by_key_count(target.stored().filter(catalog.listed), ranges)
    table_splits_df = splits_df.groupBy("table_name").agg(
        F.sort_array(F.collect_list("split_key"))
    )
    split_plan = {table.name: table.split_keys for table in catalog} | dict(
        collect_bounded(table_splits_df, "tables")
    )
    published_df = read_ranged_cells(
        spark, maintenance.apply_split_plan(target, split_plan)
    )
    range_stats_df = (
        published_df.groupBy("table_name", "range_id", "row_key")
        .agg(F.count("*").alias("rows"), F.expr(f"sum(decimal({_ROW_CRC})) AS crc"))
        .groupBy("table_name", "range_id")
        .agg(
            F.min("row_key").alias("first_key"),
            F.max("row_key").alias("last_key"),
            F.count("*").alias("key_count"),
            F.sum("rows").alias("stored_rows"),
            F.expr(f"bigint(sum(crc) % {2**32}) AS checksum"),
        )
    )
    all_ranges_df = target.snapshot().catalog.ranges(spark).drop("end_key")
    return all_ranges_df.join(
        range_stats_df, ["table_name", "range_id"], "left"
    ).fillna(0)


def roll_back_batch(
    spark: SparkSession, data_dir: str, data_date: str = DATA_DATE
) -> DataFrame:
    """Roll back a data date in all tables and return the resulting state of each of its cells."""
    return maintenance.roll_back(
        create_seeded_target(spark, data_dir, Catalog()), data_date
    )


ROLLBACK_EFFECTS_SQL = f"""
    SELECT {sql.CELL_KEY},
           CASE WHEN kept.version IS NULL THEN 'deleted' WHEN kept.version < removed.version THEN 'restored'
                ELSE 'unaffected' END AS effect,
           removed.value AS removed_value, kept.version, kept.value
    FROM (SELECT DISTINCT * FROM target_cells WHERE version = {sql.VERSION}) removed
    LEFT JOIN ({sql.upsert(sql.stored_cells(f"version <> {sql.VERSION}"))}) kept USING ({sql.CELL_KEY})"""
