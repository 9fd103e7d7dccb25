"""Test helpers for building small DataFrames and inspecting results, output files and query plans."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

LINES_SCHEMA = "line_id bigint, table_name string, data_date string, line string"
CELLS_SCHEMA = "table_name string, row_key string, family string, qualifier string, version bigint, value string"


def make_df(spark, schema: str, data) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in data], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def make_lines_df(spark, *batches) -> DataFrame:
    """Create a DataFrame of numbered lines from ``(table, data_date, lines)`` tuples."""
    records = [
        (table, data_date, line)
        for table, data_date, lines in batches
        for line in lines
    ]
    return make_df(
        spark,
        LINES_SCHEMA,
        [(line_id, *record) for line_id, record in enumerate(records)],
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def values(cells_df: DataFrame) -> dict[tuple[str, str], str]:
    """Collect one table's cells as a mapping from ``(row_key, qualifier)`` to value."""
    collected = rows(cells_df, "row_key", "qualifier", "value")
    mapping = {(key, qualifier): value for key, qualifier, value in collected}
    assert len(mapping) == len(collected)
    return mapping


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def list_data_files(path: str) -> list[Path]:
    return sorted(to_local_path(path).rglob("part-*"))


def read_parquet_rows(file: Path) -> list[dict]:
    return pq.ParquetFile(file).read().to_pylist()


def snapshot_folder(path: str) -> dict[Path, tuple[int, bytes]]:
    """Map each file under a path to its modification time and contents."""
    return {
        file: (file.stat().st_mtime_ns, file.read_bytes())
        for file in to_local_path(path).rglob("*")
        if file.is_file()
    }


def assert_sorted_cell_files(
    path: str, split_keys=(), disjoint_keys: bool = True
) -> None:
    """Assert that a table's files are strictly sorted, stay within their key ranges and don't overlap within a family."""
    bounds_by_family: dict[str, list] = {}
    for file in list_data_files(path):
        cells = read_parquet_rows(file)
        sort_keys = [
            (c["row_key"].encode(), c["qualifier"].encode(), -(c.get("version") or 0))
            for c in cells
        ]
        assert all(
            previous < current for previous, current in pairwise(sort_keys)
        ), file
        range_ids = {
            sum(split.encode() <= key for split in split_keys)
            for key, _, _ in sort_keys
        }
        assert range_ids == {int(re.search(r"range_id=(\d+)", str(file))[1])}, file
        (family,) = {cell["family"] for cell in cells}
        bounds_by_family.setdefault(family, []).append((sort_keys[0], sort_keys[-1]))
    assert bounds_by_family
    for file_bounds in bounds_by_family.values():
        for (_, end), (start, _) in pairwise(sorted(file_bounds)):
            assert end[0] < start[0] if disjoint_keys else end < start


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without truncation."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    connection = connect_duckdb(data_dir)
    actual = df.toArrow()
    expected = connection.sql(query).to_arrow_table()
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    actual_rows, expected_rows = (
        Counter(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (unexpected[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(unexpected)} surplus and {len(missing)} missing rows"
