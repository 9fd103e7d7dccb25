"""Train a model on labelled rows and produce a score between 0 and 1 to load as an additional qualifier."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellferry.functions.literals import create_constant_df
from cellferry.runtime import materialize

HASHED_FEATURES = 4096
REGULARIZATION = 0.02


def train_scorer(
    labelled: DataFrame, features: Collection[str], label: str, path: str
) -> None:
    """Fit a logistic regression to a ``label`` of 0 or 1, and save it to a new directory.

    Numeric features are used as is and string features are hashed as categories, so null and unseen
    values need no special handling. Duplicate rows are first aggregated into one weighted row:
    with low-cardinality features, training iterates over a small table regardless of input size.
    """
    weighted = labelled.groupBy(
        *features, F.col(label).cast("double").alias("label")
    ).agg(F.count("*").cast("double").alias("weight"))
    # One row per class, with weight 0.5 and no features, keeps the fit defined when a class is absent.
    prior = create_constant_df(
        labelled.sparkSession,
        [{"label": value, "weight": 0.5} for value in (0, 1)],
        "label double, weight double",
    )
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
        ),
        LogisticRegression(weightCol="weight", regParam=REGULARIZATION, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(
        materialize(weighted.unionByName(prior, allowMissingColumns=True))
    ).save(path)


def with_score(df: DataFrame, path: str) -> DataFrame:
    """Add ``score``, the saved model's predicted probability of label 1, without a shuffle."""
    scored = PipelineModel.read().session(df.sparkSession).load(path).transform(df)
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )
