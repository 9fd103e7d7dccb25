"""Tests for splitting, parsing and joining delimited lines."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cellferry import Layouts, LoadSpec
from cellferry.errors import InvalidArgumentError
from cellferry.functions.text import client_escape, client_unescape
from cellferry.operators import extract_row_key, parse_fields, redelimit
from cellferry.operators.lines import join_fields
from tests.helpers import make_df, make_lines_df, rows

COLUMNS = ["id", "name", "amt"]
DELIMITERS = [",", ".", "|", "\t", "::", "\\", "\\E", "ab", "*+", "，", " "]
EDGE_CASE_TEXT_STRATEGY = st.text(',.|\t:\\Eab*+， "', max_size=8)


def parse(spark, *lines, delimiter=",", **options):
    parsed_df = parse_fields(
        make_df(spark, "line string", zip(lines)), COLUMNS, delimiter, **options
    )
    return rows(parsed_df, "row_key", "name", "amt")


@pytest.mark.parametrize(
    ("line", "options", "expected"),
    [
        ("1,a,2,extra", {}, [("1", "a", "2")]),
        ("1,a,2,extra", {"on_long": "drop"}, []),
        ("1,,", {}, [("1", "", "")]),
        ("1,a", {"on_short": "pad"}, [("1", "a", None)]),
        ("1,a", {"on_short": "drop"}, []),
        ('1,"a,b",2', {}, [("1", '"a', 'b"')]),
        (" 1, a ,NULL", {}, [(" 1", " a ", "NULL")]),
        ("id,name,amt", {}, [("id", "name", "amt")]),
        ("id,name,amt", {"header": True}, []),
    ],
)
def test_parsing(spark, line, options, expected):
    assert parse(spark, line, **options) == expected


@pytest.mark.parametrize(
    ("line", "problem"),
    [
        ("1,a", "too few"),
        ("1,a,2,3", "too many"),
        (",a,2", "empty key"),
        (",,", "empty key"),
        ("", "empty key"),
    ],
)
def test_strict_parsing_raises_even_if_no_column_is_used(spark, line, problem):
    with pytest.raises(SparkRuntimeException, match=problem):
        parse_fields(
            make_df(spark, "line string", [(line,)]), COLUMNS, ",", on_long="error"
        ).count()


@pytest.mark.parametrize("on_short", ["drop", "pad"])
def test_lenient_parsing_drops_empty_keys(spark, on_short):
    assert parse(spark, ",a,2", ",,", "", on_short=on_short) == []


@pytest.mark.parametrize(
    "options", [{"on_short": "ignore"}, {"on_long": "pad"}, {"delimiter": ""}]
)
def test_invalid_parsing_option_is_rejected(spark, options):
    with pytest.raises(InvalidArgumentError):
        parse(spark, "1,a,2", **options)


@pytest.mark.parametrize("delimiter", DELIMITERS)
def test_delimiters_are_literal(spark, delimiter):
    assert parse(spark, delimiter.join("1x2"), delimiter=delimiter) == [("1", "x", "2")]


def test_row_keys_are_extracted_verbatim(spark):
    lines_df = make_df(spark, "line string", zip(["1|a", "01|b", " 1|c", "1", "|d"]))
    assert rows(extract_row_key(lines_df, "|"), "row_key") == [
        ("",),
        (" 1",),
        ("01",),
        ("1",),
        ("1",),
    ]


def test_redelimit_replaces_all_tabs_without_escaping(spark):
    lines_df = make_df(spark, "line string", [("1\ta\t",), ("2\ta,b\t\\t",)])
    assert rows(redelimit(lines_df)) == [("1,a,",), ("2,a,b,\\t",)]


@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=20, max_size=40))
def test_key_fields_and_count_match_python_split_for_mixed_tables(spark, texts):
    layouts = Layouts(
        LoadSpec(delimiter, COLUMNS, delimiter=delimiter) for delimiter in DELIMITERS
    )
    lines_df = make_lines_df(
        spark, *((delimiter, "20191101", texts) for delimiter in DELIMITERS)
    )
    for delimiter, line, key, fields, count in lines_df.select(
        "table_name", "line", layouts.key, layouts.fields, layouts.field_count
    ).collect():
        assert (fields, key, count) == (line.split(delimiter), fields[0], len(fields))


@given(
    st.lists(
        st.lists(
            st.none() | EDGE_CASE_TEXT_STRATEGY | st.just("\r"), min_size=3, max_size=3
        ),
        min_size=20,
        max_size=40,
    )
)
def test_joined_line_is_valid_iff_it_round_trips(spark, records):
    layouts = Layouts(
        LoadSpec(delimiter, COLUMNS, delimiter=delimiter) for delimiter in DELIMITERS
    )
    input_rows = [(delimiter, fields) for delimiter in DELIMITERS for fields in records]
    for row in join_fields(
        make_df(spark, "table_name string, fields array<string>", input_rows), layouts
    ).collect():
        expected_fields = [field or "" for field in row.fields]
        assert row.line == row.table_name.join(expected_fields)
        assert (row.reason is None) == (
            row.line.split(row.table_name) == expected_fields and "\r" not in row.line
        )


@given(st.lists(st.text("\\\t\ntnx", max_size=8), min_size=30, max_size=60))
def test_client_escaping_round_trips(spark, texts):
    escaped_df = make_df(spark, "text string", zip(texts)).withColumn(
        "escaped", client_escape(F.col("text"))
    )
    for text, escaped, restored in escaped_df.withColumn(
        "restored", client_unescape(F.col("escaped"))
    ).collect():
        assert restored == text and not set(escaped) & set("\t\n")


def test_unknown_escapes_keep_their_backslash(spark):
    fields_df = make_df(spark, "field string", [("\\x\\\\\\y\\",)])
    assert rows(fields_df.select(client_unescape(F.col("field")))) == [("\\x\\\\y\\",)]
