"""Tests for writing and reading dumps of quoted records in a given character encoding."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest

from cellferry import LoadSpec, Target, TargetTable
from cellferry.errors import InvalidArgumentError, MissingInputError
from cellferry.plans.client_loads import load_dump, load_dump_files
from cellferry.sinks import export_encoded
from cellferry.sinks.quarantine import quarantine
from cellferry.sources import parse_dump_records, read_dump
from tests.executions import record_executions
from tests.helpers import (
    assert_sorted_cell_files,
    list_data_files,
    make_df,
    rows,
    values,
)

RECORDS_SCHEMA = "record_id bigint, raw_bytes binary"


def test_export_writes_expected_bytes(spark, workspace):
    source_df = make_df(
        spark,
        "id int, name string, blank string, nothing string, amount decimal(18,2), time timestamp_ntz",
        [(1, '中文 "a",\n\\', "", None, Decimal(5), datetime(2019, 11, 1))],
    )
    path = export_encoded(source_df, workspace, "t")
    written_bytes = b"".join(file.read_bytes() for file in list_data_files(path))
    assert (
        written_bytes
        == b'1,"\xd6\xd0\xce\xc4 ""a"",\n\\","",,5.00,"2019-11-01 00:00:00"\n'
    )
    assert rows(read_dump(spark, path, 6), "raw_bytes") == [(written_bytes[:-1],)]
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_rows_with_unmappable_characters_are_quarantined_intact(spark, workspace):
    source_df = make_df(
        spark, "id int, name string", [(1, "?"), (2, "😀"), (3, "體"), (4, None)]
    )
    path = export_encoded(source_df, workspace, "t")
    assert rows(read_dump(spark, path, 2), "fields") == [(["1", "?"],), (["4", None],)]
    assert rows(
        spark.read.parquet(workspace.current("quarantine/unmappable_rows/t"))
    ) == [(2, "😀"), (3, "體")]


@pytest.mark.parametrize(("encoding", "delimiter"), [("GB2312", ","), ("UTF-8", "|")])
def test_special_character_combinations_round_trip(
    spark, workspace, encoding, delimiter
):
    alphabet = ['"', delimiter, "\n", "\r", " ", "\\", "\x00", "#", "中"]
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in product(alphabet, repeat=length)
        ),
    ]
    source_df = make_df(
        spark,
        "first string, id int, last string",
        [(text, i, text) for i, text in enumerate(texts)],
    )
    path = export_encoded(source_df, workspace, "t", encoding, delimiter)
    records = read_dump(spark, path, 3, encoding, delimiter).collect()
    actual = sorted(
        (record.fields for record in records), key=lambda fields: int(fields[1])
    )
    assert actual == [[text, str(i), text] for i, text in enumerate(texts)]


@pytest.mark.parametrize("delimiter", ["", "::", '"', ".", "，"])
def test_ambiguous_dump_delimiter_is_rejected(spark, workspace, delimiter):
    with pytest.raises(InvalidArgumentError):
        export_encoded(spark.range(1), workspace, "t", delimiter=delimiter)


def test_malformed_records_are_tagged_with_rejection_reason(spark):
    # The malformed records are synthetic.
    expected_reasons = {
        b'"k","a,b\n"': None,
        b"k,": None,
        b'"k","\xd6"': "invalid_bytes",
        b'"k",a"b': "bad_quoting",
        b'"k","a"b': "bad_quoting",
        b'"k", "a"': "bad_quoting",
        b'"k","a': "bad_quoting",
        b'"",a': "empty_key",
        b",a": "empty_key",
        b"": "empty_key",
        b'"k,a"': "too_few",
        b"k,a,": "too_many",
    }
    parsed_df = parse_dump_records(
        make_df(spark, RECORDS_SCHEMA, enumerate(expected_reasons)), width=2
    )
    assert dict(rows(parsed_df, "raw_bytes", "reason")) == expected_reasons


def test_parses_large_value_with_many_escaped_quotes(spark):
    parsed_df = parse_dump_records(
        make_df(spark, RECORDS_SCHEMA, [(1, b'k,"' + b'a""' * 200_000 + b'"')]), width=2
    )
    assert rows(parsed_df, "fields") == [(["k", 'a"' * 200_000],)]


def test_malformed_record_does_not_overwrite_valid_record(spark, workspace):
    dump_df = make_df(
        spark, RECORDS_SCHEMA, enumerate([b'"k","old",1', b'"k","",', b'"k","cut'])
    )
    assert values(load_dump(dump_df, LoadSpec("t", ["K", "A", "B"]), workspace)) == {
        ("k", "A"): ""
    }
    quarantined_df = spark.read.parquet(
        workspace.current("quarantine/damaged_records/t")
    )
    assert rows(quarantined_df) == [(2, b'"k","cut', "bad_quoting")]


def test_quarantine_preserves_all_column_values(spark, workspace):
    schema = "`a.b` string, nothing int, amount decimal(38,10), ratio double, raw binary, time timestamp_ntz"
    row = (
        "😀\n",
        None,
        Decimal("1234567890123456789.0000000001"),
        0.1,
        b"\xff",
        datetime(2019, 3, 10, 2, 30, 0, 1),
    )
    assert (
        list_data_files(export_encoded(make_df(spark, schema, [row]), workspace, "t"))
        == []
    )
    assert rows(
        spark.read.parquet(workspace.current("quarantine/unmappable_rows/t"))
    ) == [row]


def test_dump_load_deduplicates_by_numeric_order_and_continues_after_malformed_records(
    spark, workspace, tmp_path
):
    # The malformed records are synthetic.
    (tmp_path / "t.del").write_bytes(
        b'"a",10,"x\n""y"",\r"\n"a",9,"old"\n"a",11,"cut\n"b",1,""\n"",1,"z"\n"c",1,'
    )
    spec = LoadSpec("t", ["K", "SEQ", "A"], order_by=["seq"])
    target = Target.create(workspace, [TargetTable("t", split_keys=["b"])])
    assert_sorted_cell_files(
        load_dump_files(str(tmp_path / "t.del"), spec, "20191201", target).path, ["b"]
    )
    assert values(target.current()) == {
        ("a", "SEQ"): "10",
        ("a", "A"): 'x\n"y",\r',
        ("b", "SEQ"): "1",
        ("b", "A"): "",
        ("c", "SEQ"): "1",
    }
    quarantined_df = spark.read.parquet(
        workspace.current("quarantine/damaged_records/t/20191201")
    )
    assert rows(quarantined_df, "raw_bytes", "reason") == [
        (b'"",1,"z"', "empty_key"),
        (b'"a",11,"cut', "bad_quoting"),
    ]
    with pytest.raises(MissingInputError):
        load_dump_files(str(tmp_path / "other.del"), spec, "20191201", target)


@pytest.mark.parametrize(
    ("condition", "count"), [("false", 0), ("id > 9", 0), ("id = 0", 1), ("id > 5", 2)]
)
def test_non_empty_quarantine_is_logged_without_rereading_output(
    spark, workspace, tmp_path, caplog, condition, count
):
    rejected_df = (
        spark.range(8, numPartitions=4)
        .filter(condition)
        .selectExpr("string(NULL) AS key")
    )
    with record_executions(spark, tmp_path) as metrics:
        path = quarantine(rejected_df, workspace, "odd rows %41")
    assert len(metrics.plans) == 1
    assert (path in caplog.text) == bool(count)
    assert rows(spark.read.parquet(path)) == [(None,)] * count


def test_load_and_quarantine_share_one_ranking_stage(spark, workspace, tmp_path):
    # The malformed records are synthetic.
    (tmp_path / "t.del").write_bytes(
        b'"a",1,"old"\n"a",2,\n"a",2,\n"b",,""\n,1,"z"\n,1,"z"\n\n'
    )
    spec = LoadSpec("t", ["K", "SEQ", "A"], order_by=["seq"])
    target = Target.create(workspace, [TargetTable("t")])
    with record_executions(spark, tmp_path) as metrics:
        load_dump_files(str(tmp_path / "t.del"), spec, "20191201", target)
    assert len(metrics.scanned) == len(
        ["parse", "rank", "quarantine", "sample", "shuffle", "write"]
    )
    assert values(target.current()) == {("a", "SEQ"): "2", ("b", "A"): ""}
    quarantined_df = spark.read.parquet(
        workspace.current("quarantine/damaged_records/t/20191201")
    )
    assert rows(quarantined_df, "raw_bytes") == [(b"",), (b',1,"z"',), (b',1,"z"',)]
