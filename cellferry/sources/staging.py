"""Read staged text as lines tagged with their batch and their position within it."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellferry.functions.literals import constant, create_constant_df
from cellferry.functions.text import unguard_line
from cellferry.runtime import bind_to_session, small_task_session
from cellferry.settings import Batch, Layouts
from cellferry.workspace import Workspace

# Input bytes per task. Loads sort their input, and a short line uses several times its length in sort memory.
SCAN_BYTES = 16 << 20

# Order files by name length and then by name, so that part 100000 comes after part 99999.
# The row number alone is not enough, because Spark packs file splits into tasks by size.
_LINE_ID_EXPR = """named_struct(
    'name_length', length(_metadata.file_name), 'file', _metadata.file_name,
    'block', _metadata.file_block_start, 'row', monotonically_increasing_id())"""

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

_LINES_SCHEMA = (
    "table_name string, data_date string, "
    "line_id struct<name_length: int, file: string, block: bigint, row: bigint>, line string"
)


def scan_lines(
    workspace: Workspace, path_template: str, table: str, data_date: str
) -> DataFrame:
    """Read one staged batch as ``table_name``, ``data_date``, ``line_id`` and ``line``.

    ``line_id`` preserves the line order in the files, regardless of how Spark splits them. The template
    may resolve to a folder or a single file. Files uploaded since the batch was last overwritten take
    precedence over its current revision. Raises ``MissingInputError`` if neither exists.
    """
    batch = Batch(table, data_date)
    return _scan_folders(workspace, {batch: batch.folder(path_template)})


def scan_batches(
    workspace: Workspace, layouts: Layouts, batches: Iterable[Batch]
) -> DataFrame:
    """Read multiple staged batches like :func:`scan_lines`, using one scan for uploads and one for revisions."""
    return _scan_folders(
        workspace,
        {batch: batch.folder(layouts[batch.table].input_path) for batch in batches},
    )


def _scan_folders(
    workspace: Workspace, folder_by_batch: Mapping[Batch, str]
) -> DataFrame:
    uploads, revisions, dfs = {}, {}, []
    for batch, folder in folder_by_batch.items():
        if files := workspace.uploads(folder):
            uploads |= dict.fromkeys(files, batch)
        else:
            revisions[workspace.current(folder)] = batch
    if uploads:
        dfs.append(_read(workspace, uploads, levels_below=0))
    if revisions:
        dfs.append(
            _read(workspace, revisions, levels_below=1).withColumn(
                "line", unguard_line(F.col("line"))
            )
        )
    return (
        reduce(DataFrame.unionByName, dfs)
        if dfs
        else create_constant_df(workspace.spark, [], _LINES_SCHEMA)
    )


def _read(
    workspace: Workspace, batch_by_path: Mapping[str, Batch], levels_below: int
) -> DataFrame:
    """Read files at or one level below the given paths, identifying each batch by the shortest unique path suffix."""
    split_paths = [workspace.uri(path).split("/") for path in batch_by_path]
    depth = next(
        depth
        for depth in count(1)
        if len({tuple(segments[-depth:]) for segments in split_paths})
        == len(split_paths)
    )
    batch_by_suffix = {
        "/".join(segments[-depth:]): vars(batch)
        for segments, batch in zip(split_paths, batch_by_path.values())
    }
    suffix = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -depth - levels_below), "/", depth
    )
    if len(set(batch_by_path.values())) == 1:
        suffix = F.lit(min(batch_by_suffix))
    batch = constant(
        batch_by_suffix, "map<string, struct<table: string, data_date: string>>"
    )[suffix]
    reader = small_task_session(workspace.spark, SCAN_BYTES).read
    lines_df = reader.text(
        [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in batch_by_path]
    ).select(
        batch["table"].alias("table_name"),
        batch["data_date"].alias("data_date"),
        F.expr(_LINE_ID_EXPR).alias("line_id"),
        F.col("value").alias("line"),
    )
    return bind_to_session(lines_df, workspace.spark)
