"""Machine learning jobs on the bank's data: shifted field detection, column mapping and risk scoring."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellferry.bank.tables import DATA_DATE, RISK_RESULTS, read, read_layouts
from cellferry.learning.column_looks import (
    PATTERN_LEVELS,
    COLLAPSED_SHAPE,
    ColumnPatternModel,
)
from cellferry.learning.scoring import train_scorer, with_score
from cellferry.operators.rows import get_latest_records, get_latest_rows
from cellferry.plans.batch_files import write_undated
from cellferry.runtime import cached
from cellferry.settings import Layouts, LoadSpec
from cellferry.settings.batches import parse_data_date
from cellferry.workspace import Workspace

RISK_SCORES = LoadSpec("risk_results", ["REQ_ID", "RISK_SCORE"], unique_key=True)

# Risk model features. Amounts are bucketed by order of magnitude so that outliers don't distort the fit.
RISK_FEATURES = {
    "alarm": "coalesce(warn_level, 0)",
    "magnitude": "string(floor(log10(1 + abs(trn_amt))))",
    "quarter_of_day": "string(hour(trn_time) DIV 6)",
    "country": "country",
    "auth_mode": "cur_auth_mode",
    "channel": "channel",
}


def detect_shifted_lines(
    spark: SparkSession, data_dir: str, table: str = "risk_results"
) -> DataFrame:
    """Train a column pattern model on a table's stored cells, and score its staged lines for shifted fields."""
    layouts = Layouts([read_layouts(spark, data_dir)[table]])
    model = _train_column_pattern_model(spark, data_dir, layouts, [COLLAPSED_SHAPE])
    return model.score_lines(read(spark, data_dir, "staged_lines"), layouts).select(
        "line_id", "data_date", "score"
    )


def infer_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a qualifier for each column of each spool file, based only on the column's values."""
    layouts = read_layouts(spark, data_dir)
    model = _train_column_pattern_model(spark, data_dir, layouts, PATTERN_LEVELS)
    return model.suggest_qualifiers(read(spark, data_dir, "spool_lines"), layouts)


def train_and_score_risk(
    spark: SparkSession, data_dir: str, data_date: str = DATA_DATE
) -> DataFrame:
    """Train on labelled requests from before the data date, score the rest and write the scores as cell files."""
    input_columns = [
        "is_risk",
        "warn_level",
        "trn_amt",
        "trn_time",
        "country",
        "cur_auth_mode",
        "channel",
    ]
    requests = get_latest_rows(
        read(spark, data_dir, "risk_results"), RISK_RESULTS, input_columns
    ).selectExpr(
        "req_id",
        f"if(trn_time < DATE '{parse_data_date(data_date)}' AND is_risk IN (0, 1), is_risk, NULL) AS known_risk",
        *(f"{expression} AS {name}" for name, expression in RISK_FEATURES.items()),
    )
    workspace = Workspace.scratch(spark)
    with cached(requests):
        train_df = requests.filter("known_risk IS NOT NULL")
        model = workspace.replace(
            "models/risk_score",
            partial(train_scorer, train_df, RISK_FEATURES, "known_risk"),
        )
        scores = with_score(
            requests.filter("known_risk IS NULL"), model
        ).withColumnRenamed("score", "risk_score")
        cells = write_undated(
            get_latest_records(scores, RISK_SCORES), RISK_SCORES, workspace
        )
    return cells.select(
        F.col("row_key").alias("req_id"), F.col("value").cast("double").alias("score")
    )


def _train_column_pattern_model(
    spark: SparkSession, data_dir: str, layouts: Layouts, details: Sequence[str]
) -> ColumnPatternModel:
    train = partial(
        ColumnPatternModel.train,
        read(spark, data_dir, "target_cells"),
        layouts,
        details=details,
    )
    return ColumnPatternModel(
        spark, Workspace.scratch(spark).replace("models/column_looks", train)
    )
