"""Tests for writing to and reading from the staging area."""

from __future__ import annotations

import gzip
import os

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from cellferry import Batch, Layouts, LoadSpec, Workspace
from cellferry.errors import InvalidSettingsError, MissingInputError
from cellferry.functions.text import BYTE_ORDER_MARK, LINE_GUARD
from cellferry.operators import dedup_last, extract_row_key
from cellferry.plans.exports import write_sorted_lines
from cellferry.plans.staged_loads import stage_uploads
from cellferry.runtime import session_settings
from cellferry.sinks import replace_batch, stage_delimited, stage_lines, stage_records
from cellferry.sources import scan_batches, scan_lines
from tests.helpers import (
    list_data_files,
    read_parquet_rows,
    snapshot_folder,
    make_df,
    make_lines_df,
    to_local_path,
    rows,
)

PATH_TEMPLATE = "staged/{table}/{date}"
LAYOUTS = Layouts(
    [LoadSpec("t", ["K", "A"]), LoadSpec("u", ["K", "A"], delimiter="::")]
)


def read_staged_lines(
    workspace, table="t", data_date="20191101", template=PATH_TEMPLATE
) -> list[str]:
    return [
        row.line
        for row in scan_lines(workspace, template, table, data_date)
        .orderBy("line_id")
        .collect()
    ]


def upload(workspace, file_name: str, content: bytes):
    file = to_local_path(workspace.path(f"staged/t/20191101/{file_name}"))
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    return file


def test_dedup_keeps_last_line_per_key_across_file_splits(spark, workspace):
    lines = [f"{i % 97},{i}" for i in range(50_000)]
    upload(workspace, "t.txt", "\n".join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        scanned_df = scan_lines(workspace, PATH_TEMPLATE, "t", "20191101")
        assert scanned_df.select("line_id.block").distinct().count() > 20
        latest_lines = rows(
            dedup_last(extract_row_key(scanned_df, ","), "row_key", "line_id"), "line"
        )
    assert latest_lines == sorted(zip(lines[-97:]))


def test_uploaded_files_are_read_in_natural_order_and_may_be_compressed(workspace):
    upload(workspace, "part-99999", b"a\r\n\r\nb\r\n")
    upload(workspace, "part-100000", b"c")
    upload(workspace, "part-100001.gz", gzip.compress(b"d\n"))
    assert read_staged_lines(workspace) == ["a", "", "b", "c", "d"]


@pytest.mark.parametrize("name", ["t.txt", "t"])
def test_single_file_template_supports_restaging_and_reupload(spark, workspace, name):
    template = f"{PATH_TEMPLATE}/{name}"
    layouts = Layouts([LoadSpec("t", ["K", "A"], input_path=template)])
    file = upload(workspace, name, b"1,a\n")
    assert read_staged_lines(workspace, template=template) == ["1,a"]
    for line in ("1,b", "1,c"):
        stage_lines(make_lines_df(spark, ("t", "20191101", [line])), layouts, workspace)
        assert (read_staged_lines(workspace, template=template), file.read_bytes()) == (
            [line],
            b"1,a\n",
        )
    upload(workspace, name, b"1,again\n")
    assert read_staged_lines(workspace, template=template) == ["1,again"]


def test_superseded_upload_is_ignored_after_new_upload(spark, workspace):
    upload(workspace, "a.txt", b"withdrawn")
    stage_lines(make_lines_df(spark, ("t", "20191101", ["staged"])), LAYOUTS, workspace)
    upload(workspace, "b.txt", b"new")
    assert read_staged_lines(workspace) == ["new"]


def test_upload_and_revision_precedence_ignores_mtime_order(spark, workspace):
    os.utime(upload(workspace, "from-the-future.txt", b"k,withdrawn"), (2**32, 2**32))
    stage_lines(
        make_lines_df(spark, ("t", "20191101", ["k,wrong"])), LAYOUTS, workspace
    )
    assert read_staged_lines(workspace) == ["k,wrong"]
    os.utime(upload(workspace, "from-the-past.txt", b"k,corrected"), (0, 0))
    assert read_staged_lines(workspace) == ["k,corrected"]


def test_external_readers_find_current_revision_via_pointer_file(spark, workspace):
    for line in ("first", "second"):
        stage_lines(make_lines_df(spark, ("t", "20191101", [line])), LAYOUTS, workspace)
    folder = to_local_path(workspace.path("staged/t/20191101"))
    assert rows(spark.read.text(str(folder / (folder / "_CURRENT").read_text()))) == [
        ("second",)
    ]


def test_scan_batches_preserves_content_and_handles_special_file_names(workspace):
    batches = [
        Batch(table, data_date)
        for table in "tu"
        for data_date in ("20191101", "20191102")
    ]
    for batch in batches:
        folder = to_local_path(workspace.path(batch.folder(PATH_TEMPLATE)))
        folder.mkdir(parents=True)
        (folder / "copy [1] of 100%.txt").write_text(
            f"{LINE_GUARD}{batch}", encoding="utf-8"
        )
    scanned_rows = rows(
        scan_batches(workspace, LAYOUTS, batches), "table_name", "data_date", "line"
    )
    assert scanned_rows == [
        (batch.table, batch.data_date, f"{LINE_GUARD}{batch}") for batch in batches
    ]


def test_latest_upload_or_revision_takes_precedence(spark, workspace):
    os.utime(upload(workspace, "t.txt", b"uploaded first"), (0, 0))
    stage_lines(
        make_lines_df(
            spark, ("t", "20191101", ["staged"]), ("u", "20191101", ["other"])
        ),
        LAYOUTS,
        workspace,
    )
    assert read_staged_lines(workspace) == ["staged"]
    upload(workspace, "t.txt", b"uploaded last")
    scanned_df = scan_batches(
        workspace, LAYOUTS, [Batch("t", "20191101"), Batch("u", "20191101")]
    )
    assert rows(scanned_df, "table_name", "line") == [
        ("t", "uploaded last"),
        ("u", "other"),
    ]


def test_missing_batch_raises(workspace):
    with pytest.raises(MissingInputError):
        read_staged_lines(workspace)


@given(
    st.lists(
        st.text(f'a,"\\ \t\x00\x85终😀{BYTE_ORDER_MARK}{LINE_GUARD}', max_size=3),
        min_size=20,
        max_size=60,
    ),
    st.integers(1, 12),
)
def test_staged_lines_round_trip_in_order(spark, lines, num_files):
    workspace = Workspace.scratch(spark)
    lines = [BYTE_ORDER_MARK + "first", *lines, ""]
    batch_df = (
        make_lines_df(spark, ("", "", lines))
        .withColumns(Batch("t", "20191101").as_columns())
        .repartition(3)
    )
    stage_lines(batch_df, LAYOUTS, workspace, num_files=num_files)
    assert read_staged_lines(workspace) == lines


def test_upload_overwrites_only_its_batch_even_when_empty(spark, workspace):
    initial_df = make_lines_df(
        spark,
        ("t", "20191101", ["K,A", "1,a"]),
        ("t", "20191102", ["2,b"]),
        ("u", "20191101", ["3::c"]),
    )
    stage_uploads(initial_df, LAYOUTS, workspace)
    other_batches_before = [
        snapshot_folder(workspace.path(folder))
        for folder in ("staged/t/20191102", "staged/u")
    ]
    assert read_staged_lines(workspace) == ["1,a"]
    stage_uploads(make_lines_df(spark, ("t", "20191101", ["K,A"])), LAYOUTS, workspace)
    assert read_staged_lines(workspace) == []
    assert [
        snapshot_folder(workspace.path(folder))
        for folder in ("staged/t/20191102", "staged/u")
    ] == other_batches_before


def test_colliding_staging_paths_are_rejected(spark, workspace):
    with pytest.raises(InvalidSettingsError):
        replace_batch(
            spark.range(1), workspace, "staged/{table}", "t", "20191101", "parquet"
        )
    colliding_layouts = Layouts(
        LoadSpec(table, ["K"], input_path="staged/{date}") for table in "tu"
    )
    with pytest.raises(InvalidSettingsError):
        stage_lines(
            make_lines_df(spark, ("t", "20191101", ["1"]), ("u", "20191101", ["2"])),
            colliding_layouts,
            workspace,
        )
    assert not workspace.exists("staged")


def test_staging_preserves_null_field_positions(spark, workspace):
    source_df = make_df(spark, "id int, name string, amt int", [(1, None, 2)])
    stage_delimited(
        source_df, workspace, PATH_TEMPLATE, "t", "20191101", "|", null_value="NULL"
    )
    assert read_staged_lines(workspace) == ["1|NULL|2"]


@pytest.mark.parametrize(
    ("name", "delimiter"), [("a,b", ","), ("a\nb", ","), ("a\r", ","), ("a:", "::")]
)
def test_strict_staging_rejects_delimiter_collisions_and_line_breaks(
    spark, workspace, name, delimiter
):
    source_df = make_df(spark, "id int, name string, amt int", [(1, name, 2)])
    with pytest.raises(SparkRuntimeException, match="cannot stage"):
        stage_delimited(source_df, workspace, PATH_TEMPLATE, "t", "20191101", delimiter)
    assert not workspace.exists("staged")


def test_lenient_staging_quarantines_unsafe_rows_until_clean_rerun(spark, workspace):
    def stage_and_read_quarantine(*records):
        batch_rows = [("t", "20191101", fields[0], fields) for fields in records]
        schema = (
            "table_name string, data_date string, row_key string, fields array<string>"
        )
        stage_records(make_df(spark, schema, batch_rows), LAYOUTS, workspace)
        files = list_data_files(workspace.current("quarantine/unsafe_rows/t/20191101"))
        return sorted(
            (row["fields"], row["reason"])
            for file in files
            for row in read_parquet_rows(file)
        )

    assert stage_and_read_quarantine(["1", "a,b"], ["2", "a\nb"], ["3", None]) == [
        (["1", "a,b"], "delimiter"),
        (["2", "a\nb"], "line_break"),
    ]
    assert read_staged_lines(workspace) == ["3,"]
    assert stage_and_read_quarantine(["3", ","]) == [(["3", ","], "delimiter")]
    assert read_staged_lines(workspace) == []
    assert stage_and_read_quarantine(["1", "a"]) == []


@pytest.mark.parametrize("num_files", [1, 5])
def test_sorted_line_files_are_disjoint_with_contiguous_positions(
    spark, workspace, num_files
):
    keys = sorted(str(i) for i in range(300))
    lines_df = make_lines_df(
        spark, ("t", "20191101", [f"{key},a" for key in reversed(keys)])
    )
    positions_df = write_sorted_lines(lines_df, LAYOUTS, workspace, num_files)
    assert rows(positions_df, "sort_position", "row_key") == list(enumerate(keys, 1))
    files = list_data_files(workspace.current("sorted_lines"))
    assert len(files) == num_files
    assert [row["row_key"] for file in files for row in read_parquet_rows(file)] == keys
