"""Tests for bank jobs with no SQL equivalent, validated by brute force or on held-out data."""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from cellferry.bank import audits, learning, sizing, sql, text_loads
from cellferry.bank.tables import RISK_RESULTS, read
from cellferry.sizing.splits import plan_splits_by_row_count
from tests.helpers import assert_matches_sql, connect_duckdb, rows

PARAMETRIZE_ALL_DATASETS = pytest.mark.parametrize(
    "data", ["sf0.01", "awkward", "empty"]
)
PARAMETRIZE_REAL_DATASETS = pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])

COMPLETE_LINES_SQL = f"{sql.DATA_LINES} AND table_name = 'risk_results' AND len(fields) >= len(qualifiers)"
UNLABELLED_SQL = f"""
    SELECT * FROM ({sql.latest_evaluations()})
    WHERE NOT coalesce(trn_time < TIMESTAMP '2019-11-01' AND is_risk IN (0, 1), false)"""


def compute_auc(labelled_scores: list[tuple[float, bool]]) -> float:
    negatives = sorted(
        score for score, is_positive in labelled_scores if not is_positive
    )
    positives = [score for score, is_positive in labelled_scores if is_positive]
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def parse_dump_record(raw_bytes: bytes) -> list[str | None] | None:
    """Parse a dump record into fields character by character, returning None if it is malformed."""
    try:
        text = raw_bytes.decode("gb2312")
    except UnicodeDecodeError:
        return None
    values, value, state = [], None, "start"
    for char in text + ",":
        if state == "quoted":
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == ",":
            values.append(value)
            value, state = None, "start"
        elif char == '"' and state in ("start", "closed"):
            value = "" if state == "start" else value + char
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            value, state = (value or "") + char, "bare"
    return values if state == "start" else None


@PARAMETRIZE_ALL_DATASETS
def test_dump_load_matches_reference_parser(spark, tables, data):
    latest_by_key = {}
    for (raw_bytes,) in (
        connect_duckdb(tables(data))
        .execute("SELECT raw_bytes FROM dump_records ORDER BY record_id")
        .fetchall()
    ):
        values = parse_dump_record(raw_bytes)
        if values and values[0] and len(values) == len(RISK_RESULTS.columns):
            latest_by_key[values[0]] = zip(RISK_RESULTS.qualifiers, values[1:])
    expected = [
        (key, "cf", qualifier, value)
        for key, cells in latest_by_key.items()
        for qualifier, value in cells
        if value is not None
    ]
    assert rows(text_loads.load_encoded_dump(spark, tables(data))) == sorted(expected)


@PARAMETRIZE_ALL_DATASETS
def test_range_checksums_match_zlib(spark, tables, data):
    checksums_by_range = defaultdict(list)
    cells_sql = f"""
        SELECT table_name, {sql.RANGE_ID}, row_key, family, qualifier, value
        FROM ({sql.CURRENT_CELLS}) JOIN target_tables USING (table_name)"""
    for table, range_id, *cell in (
        connect_duckdb(tables(data)).execute(cells_sql).fetchall()
    ):
        checksums_by_range[table, range_id].append(
            (cell[0], zlib.crc32("\x1f".join(cell).encode()))
        )
    expected = [
        (
            *range_key,
            len({key for key, _ in checksums}),
            len(checksums),
            sum(crc for _, crc in checksums) % 2**32,
        )
        for range_key, checksums in checksums_by_range.items()
    ]
    assert rows(audits.range_checksums(spark, tables(data))) == sorted(expected)


@pytest.mark.parametrize("data", ["sf0.1", "awkward", "empty"])
def test_batch_size_estimates_are_within_five_percent(spark, tables, data):
    batches_sql = f"SELECT table_name, data_date, list(row_key) FROM ({sql.KEYED_LINES}) GROUP BY ALL"
    expected_batches = sorted(
        connect_duckdb(tables(data)).execute(batches_sql).fetchall()
    )
    estimates = rows(sizing.approx_batch_size(spark, tables(data)))
    cumulative_keys = defaultdict(set)
    for (table, data_date, keys), estimate in zip(
        expected_batches, estimates, strict=True
    ):
        cumulative_keys[table].update(keys)
        assert estimate[:3] == (table, data_date, len(keys))
        assert estimate[3:] == pytest.approx(
            (len(set(keys)), len(cumulative_keys[table])), rel=0.05, abs=2
        )


@pytest.mark.parametrize("data", ["sf0.1", "awkward", "empty"])
def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, tables, data):
    conn = connect_duckdb(tables(data))
    staged_keys = set(
        conn.execute(f"SELECT table_name, row_key FROM ({sql.KEYED_LINES})").fetchall()
    )
    stored_keys = set(
        conn.execute("SELECT table_name, row_key FROM target_cells").fetchall()
    )
    results = rows(sizing.approx_key_presence(spark, tables(data)))
    assert [row[:2] for row in results] == sorted(staged_keys)
    candidate_keys = {
        (table, key) for table, key, might_exist in results if might_exist
    }
    assert staged_keys & stored_keys <= candidate_keys
    assert (
        len(candidate_keys - stored_keys) <= 0.005 * len(staged_keys - stored_keys) + 3
    )


@PARAMETRIZE_ALL_DATASETS
def test_every_complete_line_gets_a_finite_shift_score(spark, tables, data):
    expected = (
        connect_duckdb(tables(data))
        .execute(f"SELECT line_id, data_date FROM ({COMPLETE_LINES_SQL})")
        .fetchall()
    )
    scores = rows(learning.detect_shifted_lines(spark, tables(data)))
    assert [score[:2] for score in scores] == sorted(expected)
    assert all(math.isfinite(score) for _, _, score in scores)


@PARAMETRIZE_REAL_DATASETS
def test_shift_score_separates_shifted_lines(spark, tables, data):
    time_field = f"fields[{RISK_RESULTS.columns.index('TRN_TIME') + 1}]"
    labels_sql = rf"""
        SELECT line_id, NOT regexp_full_match({time_field}, '|NULL|\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
        FROM ({COMPLETE_LINES_SQL})"""
    labels = dict(connect_duckdb(tables(data)).execute(labels_sql).fetchall())
    scores = rows(
        learning.detect_shifted_lines(spark, tables(data)), "line_id", "score"
    )
    assert compute_auc([(score, labels[line_id]) for line_id, score in scores]) >= 0.98


def get_spool_columns(data_dir: str) -> dict[tuple, tuple[str, int, list[str]]]:
    """Map each column of every eligible spool to its header name, data line count and configured qualifiers."""
    spools_sql = """
        SELECT spool_id, table_name, data_date, arg_min(line, line_id), count(*) - 1, any_value(qualifiers)
        FROM spool_lines JOIN load_configs USING (table_name) SEMI JOIN target_cells USING (table_name)
        GROUP BY 1, 2, 3 HAVING count(*) > 1"""
    return {
        (*spool_key, field_no): (name.upper(), line_count, qualifiers)
        for *spool_key, header, line_count, qualifiers in connect_duckdb(data_dir)
        .execute(spools_sql)
        .fetchall()
        for field_no, name in enumerate(header.split("\t"))
    }


@PARAMETRIZE_ALL_DATASETS
def test_every_spool_column_gets_a_configured_qualifier(spark, tables, data):
    columns = get_spool_columns(tables(data))
    suggestions = rows(learning.infer_column_mapping(spark, tables(data)))
    assert [suggestion[:4] for suggestion in suggestions] == sorted(columns)
    assert all(
        suggestion[4] in columns[suggestion[:4]][2] for suggestion in suggestions
    )


@PARAMETRIZE_REAL_DATASETS
def test_most_suggested_qualifiers_match_held_out_header(spark, tables, data):
    columns = get_spool_columns(tables(data))
    suggestions = {
        row[:4]: row[4]
        for row in rows(learning.infer_column_mapping(spark, tables(data)))
    }
    matches = [
        suggestions[column] == name
        for column, (name, line_count, qualifiers) in columns.items()
        if line_count >= 30 and name in qualifiers
    ]
    assert sum(matches) >= 0.8 * len(matches) > 0


@PARAMETRIZE_ALL_DATASETS
def test_every_unlabelled_request_gets_a_risk_score(spark, tables, data):
    expected = (
        connect_duckdb(tables(data))
        .execute(f"SELECT req_id FROM ({UNLABELLED_SQL})")
        .fetchall()
    )
    scores = rows(learning.train_and_score_risk(spark, tables(data)))
    assert [score[:1] for score in scores] == sorted(expected)
    assert all(0 <= score <= 1 for _, score in scores)


@PARAMETRIZE_REAL_DATASETS
def test_risk_score_outperforms_warn_level_on_held_out_requests(spark, tables, data):
    held_out_sql = f"SELECT req_id, coalesce(warn_level, 0), is_risk = 1 FROM ({UNLABELLED_SQL}) WHERE is_risk IN (0, 1)"
    held_out_rows = connect_duckdb(tables(data)).execute(held_out_sql).fetchall()
    scores = dict(rows(learning.train_and_score_risk(spark, tables(data))))
    model_auc = compute_auc(
        [(scores[req_id], is_risk) for req_id, _, is_risk in held_out_rows]
    )
    assert model_auc > compute_auc(
        [(warn_level, is_risk) for _, warn_level, is_risk in held_out_rows]
    )


def test_held_out_labels_do_not_leak_into_risk_scores(spark, tables, tmp_path):
    flipped_labels_sql = """
        SELECT * REPLACE (if(trn_time < TIMESTAMP '2019-11-01', is_risk, 1 - is_risk) AS is_risk) FROM risk_results"""
    connect_duckdb(tables("sf0.001")).execute(
        f"COPY ({flipped_labels_sql}) TO '{tmp_path}/risk_results.parquet'"
    )
    original_scores = dict(
        rows(learning.train_and_score_risk(spark, tables("sf0.001")))
    )
    assert dict(
        rows(learning.train_and_score_risk(spark, str(tmp_path)))
    ) == pytest.approx(original_scores, abs=1e-9)


@PARAMETRIZE_ALL_DATASETS
def test_split_keys_are_exact_with_zero_error_tolerance(spark, tables, data):
    splits_df = plan_splits_by_row_count(
        read(spark, tables(data), "target_cells"), error=0
    )
    assert_matches_sql(splits_df, sizing.EVEN_ROW_SPLITS_SQL, tables(data))


@pytest.mark.parametrize(
    ("data", "files"), [("sf0.1", 1), ("sf0.1", 40), ("awkward", 3)]
)
def test_estimated_split_keys_are_within_one_percent(
    spark, tables, tmp_path, data, files
):
    read(spark, tables(data), "target_cells").repartition(files).write.parquet(
        f"{tmp_path}/target_cells.parquet"
    )
    keys_sql = "SELECT table_name, list(encode(row_key)) FROM target_cells GROUP BY 1"
    keys = {
        table: sorted(row_keys)
        for table, row_keys in connect_duckdb(tables(data)).sql(keys_sql).fetchall()
    }
    splits = rows(sizing.approx_split_keys(spark, str(tmp_path)))
    assert [row[:2] for row in splits] == [
        (table, split_no) for table in sorted(keys) for split_no in range(1, 16)
    ]
    for table, split_no, key, row_count in splits:
        lower_rank = bisect_left(keys[table], key.encode())
        upper_rank = bisect_right(keys[table], key.encode())
        assert row_count == len(keys[table]) and lower_rank < upper_rank
        assert (
            lower_rank <= (split_no / 16 + 0.01) * row_count
            and upper_rank >= (split_no / 16 - 0.01) * row_count
        )
