"""Tests for the column pattern model and the scorer on small tables with known results."""

from __future__ import annotations

import pytest

from cellferry import Layouts, LoadSpec
from cellferry.bank.learning import RISK_FEATURES
from cellferry.learning import column_looks
from cellferry.learning.column_looks import ColumnPatternModel
from cellferry.learning.scoring import train_scorer, with_score
from tests.helpers import CELLS_SCHEMA, make_df, make_lines_df, rows

LAYOUTS = Layouts([LoadSpec("t", ["ID", "CITY", "DAY", "PRICE", "NOTE"])])
SPOOLS_SCHEMA = (
    "line_id bigint, spool_id bigint, table_name string, data_date string, line string"
)


@pytest.fixture(scope="module")
def saved_looks(spark, tmp_path_factory):
    cells = [
        ("t", f"K{i:03d}", "cf", qualifier, 1, value)
        for i in range(60)
        for qualifier, value in [
            ("CITY", ["Oslo", "Bergen", "北京"][i % 3]),
            ("DAY", f"2019-10-{i % 28 + 1:02d}"),
            ("PRICE", f"{i * 7}.50"),
            *([("NOTE", "see file")] if i < 3 else []),
        ]
    ]
    model_path = str(tmp_path_factory.mktemp("model") / "looks")
    ColumnPatternModel.train(make_df(spark, CELLS_SCHEMA, cells), LAYOUTS, model_path)
    return model_path


@pytest.fixture(params=["broadcast", "shuffled"])
def looks(spark, saved_looks, request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(column_looks, "MAX_BROADCAST_ROWS", 0)
    return ColumnPatternModel(spark, saved_looks)


def test_shifted_fields_score_above_single_outlier_and_extra_fields_are_ignored(
    spark, looks
):
    valid_line = "K900,Lima,2020-01-01,3.99,"
    lines = [
        valid_line,
        valid_line + ",surplus,fields",
        "K900,Lima,soon,3.99,NULL",
        "K900,Lima, Peru,2020-01-01,3.99,",
        "K900",
    ]
    scores = rows(
        looks.score_lines(make_lines_df(spark, ("t", "20191101", lines)), LAYOUTS),
        "line_id",
        "score",
    )
    valid_score, extra_fields_score, outlier_score, shifted_score = (
        score for _, score in scores
    )
    assert 0 <= valid_score == extra_fields_score < outlier_score < shifted_score <= 1


def test_columns_are_inferred_from_values_despite_misleading_header(spark, looks):
    lines = [
        "ID\tCITY\tDAY\tPRICE\tNOTE\tX",
        "1.25\tNULL\tK777\t2021-05-05\tQuito\t??",
        "80.00\t\tK778\t2021-05-06\t上海\t??",
    ]
    spool_df = make_df(
        spark,
        SPOOLS_SCHEMA,
        [(line_id, 1, "t", "20191101", line) for line_id, line in enumerate(lines)],
    )
    suggestions = rows(
        looks.suggest_qualifiers(spool_df, LAYOUTS), "field_no", "qualifier"
    )
    assert suggestions == list(
        enumerate(["PRICE", "NOTE", "ID", "DAY", "CITY", "CITY"])
    )


def test_saved_scorer_handles_null_and_unseen_inputs(spark, tmp_path):
    train_df = make_df(
        spark,
        "level int, kind string, bad int",
        [(0, "a", 0), (1, "a", 0), (4, "b", 1)] * 20,
    )
    train_scorer(train_df, ["level", "kind"], "bad", str(tmp_path / "model"))
    test_df = make_df(
        spark,
        "id int, level int, kind string",
        [(0, 0, "a"), (1, 4, "b"), (2, None, None), (3, 2, "new")],
    )
    low_risk_score, high_risk_score, *other_scores = (
        row[-1] for row in rows(with_score(test_df, str(tmp_path / "model")))
    )
    assert low_risk_score < 0.2 and high_risk_score > 0.8
    assert all(low_risk_score < score < high_risk_score for score in other_scores)


def test_rare_pattern_has_lower_anomaly_score_than_unseen_pattern(spark, tmp_path):
    layouts = Layouts([LoadSpec("t", ["ID", "CODE"])])
    cells_df = spark.range(100_000).selectExpr(
        "'t' table_name",
        "string(id) row_key",
        "'cf' family",
        "'CODE' qualifier",
        "if(id = 0, 'a-1', '12') value",
    )
    ColumnPatternModel.train(
        cells_df, layouts, str(tmp_path / "model"), [column_looks.COLLAPSED_SHAPE]
    )
    lines_df = make_lines_df(spark, ("t", "20191101", ["1,34", "1,b-2", "1,b/2"]))
    scores_df = ColumnPatternModel(spark, str(tmp_path / "model")).score_lines(
        lines_df, layouts
    )
    common_score, rare_score, unseen_score = (
        score for _, score in rows(scores_df, "line_id", "score")
    )
    assert common_score < rare_score < unseen_score


def test_high_cardinality_columns_with_same_pattern_are_distinguished_by_stored_values(
    spark, tmp_path, monkeypatch
):
    layouts = Layouts([LoadSpec("t", ["ID", "EVEN", "ODD"])])
    value_expr = "translate(string(100000 + id), '0123456789', 'abcdefghij') value"
    cells_df = spark.range(100_000).selectExpr(
        "'t' table_name",
        "string(id DIV 2) row_key",
        "'cf' family",
        "if(id % 2 = 0, 'EVEN', 'ODD') qualifier",
        value_expr,
    )
    ColumnPatternModel.train(cells_df, layouts, str(tmp_path / "model"))
    lines = ["\t".join(["X"] * 40), "\t".join(cell.value for cell in cells_df.take(40))]
    spool_df = make_df(
        spark,
        SPOOLS_SCHEMA,
        [(line_id, 1, "t", "20191101", line) for line_id, line in enumerate(lines)],
    )
    monkeypatch.setattr(column_looks, "MAX_BROADCAST_ROWS", 0)
    suggestions_df = ColumnPatternModel(
        spark, str(tmp_path / "model")
    ).suggest_qualifiers(spool_df, layouts)
    assert rows(suggestions_df, "field_no", "qualifier") == list(
        enumerate(["EVEN", "ODD"] * 20)
    )


def test_magnitude_feature_distinguishes_large_amounts_and_null(spark):
    amounts_df = spark.sql("VALUES (NULL), (9e6), (2e7), (3e12) AS (trn_amt)")
    assert amounts_df.selectExpr(RISK_FEATURES["magnitude"]).distinct().count() == 4
