"""Tests for streaming across restarts: late data, duplicates and micro-batch replay after a crash."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest

from cellferry import (
    Catalog,
    Layouts,
    LoadSpec,
    Target,
    TargetTable,
    Workspace,
    streaming,
)
from cellferry.sources.folders import read_folders
from cellferry.streaming.repeats import drop_exact_duplicates
from tests.executions import record_executions
from tests.helpers import (
    CELLS_SCHEMA,
    LINES_SCHEMA,
    assert_sorted_cell_files,
    make_df,
    to_local_path,
    rows,
    values,
)

SOURCE_SCHEMA = "id string, seq bigint, name string, amt decimal(18,2), time timestamp_ntz, written timestamp_ntz"
SPEC = LoadSpec("t", ["id", "name", "amt"], time_column="time")
TABLE = TargetTable("t", split_keys=["2"])
FIRST = datetime(2019, 10, 1, 12)
SECOND = datetime(2019, 10, 2)


@pytest.fixture
def job(workspace):
    return streaming.StreamJob(workspace, "test", partitions=2)


def run_stream_with_replays(job, schema, start_query, *input_batches):
    """Write each input batch, run the stream, then simulate a crash and restart.

    Deleting the last micro-batch's commit log entry leaves the checkpoint as if the query had
    crashed right after writing its output, so the restart has to replay that micro-batch.
    """
    spark = job.workspace.spark
    input_path = job.workspace.path("inbox")
    for input_rows in input_batches:
        make_df(spark, schema, input_rows).write.mode("append").parquet(input_path)
        query = start_query(streaming.arriving_files(spark, input_path, schema))
        query.awaitTermination()
        commits_dir = to_local_path(job.workspace.path(job.folder("progress/commits")))
        batch_id = query.lastProgress.batchId
        for file_name in (f"{batch_id}", f".{batch_id}.crc"):
            (commits_dir / file_name).unlink()
        replay_query = start_query(streaming.arriving_files(spark, input_path, schema))
        replay_query.awaitTermination()
        assert replay_query.lastProgress.batchId == batch_id


def test_upsert_lines_orders_by_date_and_line_id_not_arrival(spark, job):
    invalid_lines = [(8, "t", "20191103", "1"), (9, "u", "20191101", "")]
    target = Target.create(job.workspace, [TABLE])
    run_stream_with_replays(
        job,
        LINES_SCHEMA,
        lambda lines_df: streaming.upsert_lines(lines_df, Layouts([SPEC]), target, job),
        [
            (5, "t", "20191101", "1,a,1"),
            (1, "t", "20191102", "2,a,1"),
            (6, "t", "20191101", "id,name,amt"),
        ],
        [(4, "t", "20191101", "1,z,9"), (7, "t", "20191101", "2,z,9"), *invalid_lines],
    )
    assert values(target.current()) == {
        ("1", "name"): "a",
        ("1", "amt"): "1",
        ("2", "name"): "a",
        ("2", "amt"): "1",
    }
    assert len(target.snapshot().parts) == 2
    for part in target.snapshot().parts:
        assert_sorted_cell_files(part.path, TABLE.split_keys)
    rejected_df = read_folders(
        spark, "line_id bigint, reason string", [job.workspace.path("quarantine")]
    )
    assert rows(rejected_df) == [(8, "too_few"), (9, "no_settings")]


def test_newer_null_does_not_overwrite_older_cell(spark, job):
    target = Target.create(job.workspace, [TABLE])
    run_stream_with_replays(
        job,
        SOURCE_SCHEMA,
        lambda stream_df: streaming.upsert_rows(stream_df, SPEC, "seq", target, job),
        [("1", 10, None, Decimal(2), None, None), ("", 1, "keyless", None, None, None)],
        [
            ("1", 9, "early", Decimal(1), None, None),
            ("1", 8, "earliest", None, None, None),
        ],
    )
    assert rows(target.current(), "qualifier", "version", "value") == [
        ("amt", 10, "2.00"),
        ("name", 9, "early"),
    ]
    assert target.stored().count() == 4
    assert_sorted_cell_files(target.snapshot().parts[-1].path, TABLE.split_keys)
    assert rows(
        read_folders(spark, "name string", [job.workspace.path("quarantine")])
    ) == [("keyless",)]


def test_reusing_job_name_with_new_checkpoint_skips_no_data(spark, workspace):
    target = Target.create(workspace, [TABLE])
    for key in "12":
        new_job = streaming.StreamJob(Workspace.scratch(spark), "same name")
        start_query = partial(
            streaming.upsert_rows, spec=SPEC, version="seq", target=target, job=new_job
        )
        run_stream_with_replays(
            new_job, SOURCE_SCHEMA, start_query, [(key, 1, "a", None, None, None)]
        )
    assert rows(target.stored(), "row_key") == [("1",), ("2",)]


def test_each_record_is_staged_exactly_once_under_its_data_date(job):
    duplicate_row = ("1", 1, "a\tb\\\r\n", None, SECOND, None)
    run_stream_with_replays(
        job,
        SOURCE_SCHEMA,
        lambda stream_df: streaming.stage_daily(stream_df, SPEC, ["id", "seq"], job),
        [duplicate_row, duplicate_row, ("2", 1, "undated", None, None, None)],
        [duplicate_row, ("1", 2, "late", Decimal(5), FIRST, None)],
    )
    assert rows(streaming.read_daily_lines(job)) == [
        ("20191002", "1\tlate\t5.00"),
        ("20191003", "1\ta\\tb\\\\\\r\\n\tNULL"),
    ]
    assert rows(streaming.read_daily_lines(job, "quarantined")) == [
        (None, "2\tundated\tNULL")
    ]


def test_records_are_deduplicated_per_partition_before_shuffle(spark, job):
    input_path = job.workspace.path("inbox")
    spark.range(4000, numPartitions=4).selectExpr("7 AS record").write.parquet(
        input_path
    )
    deduped_df = drop_exact_duplicates(
        streaming.arriving_files(spark, input_path, "record int"), "record"
    )
    query = job.start(deduped_df.writeStream.format("noop"))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        query.lastProgress.numInputRows,
        query.lastProgress.sink.numOutputRows,
        state.numRowsTotal,
    ) == (4000, 1, 1)
    assert state.customMetrics["numDroppedDuplicateRows"] <= 3


def test_control_totals_include_late_rows_and_ignore_duplicates(job):
    def start_query(stream_df):
        totals_df = streaming.control_totals(
            stream_df, ["id", "seq"], "time", "name", "amt", "written"
        )
        return streaming.keep_table(totals_df, job)

    duplicate_row = ("1", 1, None, Decimal("0.10"), FIRST, FIRST)
    run_stream_with_replays(
        job,
        SOURCE_SCHEMA,
        start_query,
        [
            duplicate_row,
            ("2", 1, "WEB", None, SECOND, None),
            ("3", 1, "", Decimal(9), None, None),
        ],
        [duplicate_row, ("", 1, "", Decimal("0.20"), FIRST, SECOND)],
    )
    assert rows(streaming.read_table(job)) == [
        (date(2019, 10, 1), "", 2, Decimal("0.30"), 1, SECOND),
        (date(2019, 10, 2), "WEB", 1, Decimal(0), 0, None),
    ]


def test_range_growth_accumulates_across_restarts_and_preserves_session_config(
    spark, job
):
    cell = ("t", "1", "cf", "q", 5, "终")
    run_stream_with_replays(
        job,
        CELLS_SCHEMA,
        lambda cells_df: streaming.keep_table(
            streaming.range_growth(cells_df, Catalog([TABLE])), job
        ),
        [cell, ("t", "1", "CF", "q", 0, "refused")],
        [cell, ("t", "2", "cf", "q", 1, "")],
    )
    assert rows(streaming.read_table(job)) == [
        ("t", 0, 2, 14, 5, 5),
        ("t", 1, 1, 4, 1, 1),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_reading_streamed_table_shuffles_only_keys_with_multiple_records(
    spark, job, tmp_path_factory
):
    target = Target.create(job.workspace, [TABLE])
    input_rows = [(str(key), 1, "first", Decimal(1), None, None) for key in range(1000)]
    input_rows += [("7", 2, "second", None, None, None)]
    run_stream_with_replays(
        job,
        SOURCE_SCHEMA,
        lambda stream_df: streaming.upsert_rows(stream_df, SPEC, "seq", target, job),
        input_rows,
    )
    with record_executions(spark, tmp_path_factory.mktemp("read")) as read_metrics:
        cell_values = values(target.current())
    assert (len(cell_values), cell_values["7", "name"], cell_values["7", "amt"]) == (
        2000,
        "second",
        "1.00",
    )
    assert read_metrics.shuffled.total() < 1100
