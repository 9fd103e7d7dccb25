"""Load size estimation and key range planning for the bank's store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellferry.bank import sql
from cellferry.bank.tables import read, read_catalog, read_layouts
from cellferry.operators.lines import get_keyed_lines
from cellferry.settings import Catalog
from cellferry.sizing import splits, volumes
from cellferry.sizing.key_filter import RowKeyBloomFilter
from cellferry.workspace import Workspace


def assign_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged lines and distinct keys that map to each key range of the store."""
    layouts = read_layouts(spark, data_dir)
    catalog = Catalog(
        table for table in read_catalog(spark, data_dir) if table.name in layouts
    )
    return volumes.compute_range_volumes(
        get_keyed_lines(read(spark, data_dir, "staged_lines"), layouts), catalog
    )


RANGE_LOADS_SQL = f"""
    WITH ranges AS (
        SELECT table_name, split_keys, unnest(range(len(split_keys) + 1))::INT AS range_id
        FROM target_tables SEMI JOIN load_configs USING (table_name)),
    placed AS (
        SELECT table_name, row_key, {sql.RANGE_ID} AS range_id
        FROM ({sql.KEYED_LINES}) JOIN target_tables USING (table_name))
    SELECT table_name, range_id, split_keys[nullif(range_id, 0)] AS start_key, split_keys[range_id + 1] AS end_key,
           count(row_key) AS line_count, count(DISTINCT row_key) AS key_count
    FROM ranges LEFT JOIN placed USING (table_name, range_id) GROUP BY ALL"""


def plan_split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split keys that divide each staged table into 16 ranges of equal key count."""
    return splits.plan_splits_by_key_count(
        _read_staged_keys(spark, data_dir), ranges=16
    )


EVEN_KEY_SPLITS_SQL = f"""
    SELECT table_name, split_no::INT AS split_no, all_keys[split_no * len(all_keys) // 16 + 1] AS split_key,
           split_no * len(all_keys) // 16 AS keys_below
    FROM (SELECT table_name, list(DISTINCT row_key ORDER BY row_key) AS all_keys, unnest(range(1, 16)) AS split_no
          FROM ({sql.KEYED_LINES}) GROUP BY table_name)
    WHERE len(all_keys) >= 16"""


def approx_split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate split keys that divide each stored table into 16 ranges of roughly equal row count."""
    return splits.plan_splits_by_row_count(
        read(spark, data_dir, "target_cells"), ranges=16
    )


EVEN_ROW_SPLITS_SQL = """
    SELECT table_name, split_no::INT AS split_no, all_keys[(split_no * len(all_keys) + 15) // 16] AS split_key,
           len(all_keys) AS stored_rows
    FROM (SELECT table_name, list(row_key ORDER BY row_key) AS all_keys, unnest(range(1, 16)) AS split_no
          FROM target_cells GROUP BY table_name)"""


def split_oversized_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect the store's key ranges until each holds at most 1/64 of its table's rows or a single key."""
    return splits.split_oversized_ranges(
        read(spark, data_dir, "target_cells"), read_catalog(spark, data_dir), parts=64
    )


HALVED_RANGES_SQL = f"""
    WITH RECURSIVE placed AS (
        SELECT table_name, row_key, {sql.RANGE_ID} AS range_id, count(*) AS weight
        FROM target_cells JOIN target_tables USING (table_name) GROUP BY 1, 2, 3),
    starts AS (
        SELECT table_name, unnest([''] || split_keys) AS start_key, unnest(range(len(split_keys) + 1)) AS range_id,
               (SELECT count(*) FROM target_cells c WHERE c.table_name = t.table_name) AS total
        FROM target_tables t),
    ranges AS (
        SELECT table_name, total, start_key, 0 AS depth,
               coalesce(list(row_key ORDER BY row_key) FILTER (weight > 0), []) AS members,
               coalesce(list(weight ORDER BY row_key) FILTER (weight > 0), []) AS weights
        FROM starts LEFT JOIN placed USING (table_name, range_id) GROUP BY 1, 2, 3
        UNION ALL
        SELECT table_name, total, unnest([start_key, members[half + 1]]), depth + 1,
               unnest([members[:half], members[half + 1:]]), unnest([weights[:half], weights[half + 1:]])
        FROM (SELECT *, len(members) // 2 AS half FROM ranges
              WHERE len(members) > 1 AND 64 * list_sum(weights) > total))
    SELECT table_name, start_key, lead(start_key) OVER (PARTITION BY table_name ORDER BY start_key) AS end_key,
           len(members) AS key_count, coalesce(list_sum(weights), 0)::BIGINT AS stored_rows, depth
    FROM ranges WHERE len(members) < 2 OR 64 * list_sum(weights) <= total"""


def approx_batch_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct key count per staged batch and cumulatively per table."""
    return volumes.compute_batch_sizes(_read_staged_keys(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of a table's stored rows and would overload their range."""
    return volumes.find_hot_keys(read(spark, data_dir, "target_cells"), one_in=100)


HOT_KEYS_SQL = """
    SELECT table_name, row_key, count(*) AS key_rows,
           (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS stored_rows
    FROM target_cells GROUP BY table_name, row_key QUALIFY 100 * key_rows >= stored_rows"""


def approx_value_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of stored value sizes per qualifier."""
    return volumes.compute_value_size_stats(read(spark, data_dir, "target_cells"))


VALUE_SIZES_SQL = """
    SELECT table_name, family, qualifier, len(sizes) AS stored_rows, list_sum(sizes)::BIGINT AS total_bytes,
           sizes[-1] AS max_bytes, sizes[(50 * len(sizes) + 99) // 100] AS p50_bytes,
           sizes[(90 * len(sizes) + 99) // 100] AS p90_bytes, sizes[(99 * len(sizes) + 99) // 100] AS p99_bytes
    FROM (SELECT table_name, family, qualifier, list_sort(list(strlen(value))) AS sizes
          FROM target_cells GROUP BY ALL)"""


def approx_key_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the stored keys and probe it to identify staged keys that are definitely new."""
    cells = read(spark, data_dir, "target_cells")
    path = Workspace.scratch(spark).replace(
        "key_filter", lambda temp_path: RowKeyBloomFilter.write(cells, temp_path)
    )
    return RowKeyBloomFilter.read(spark, path).probe(_read_staged_keys(spark, data_dir))


def _read_staged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_keyed_lines(
        read(spark, data_dir, "staged_lines"), read_layouts(spark, data_dir)
    )
