"""Value patterns for each column, learned from stored cells without any hand-written rules.

A value has four *patterns*, from exact to coarse: ``BR-031`` as is, ``BR-999`` with digits masked,
``AA-999`` with letters masked too, and ``A-9`` with runs collapsed. Their hashes go in the ``look`` column.
The model is a naive Bayes classifier built from the smoothed frequency of each pattern in each column.
It detects fields that shifted into the wrong column, and predicts which column a list of values belongs to.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellferry.functions.text import is_missing, split_fields
from cellferry.operators.lines import get_data_lines
from cellferry.operators.skew import MAX_BROADCAST_ROWS, lookup_join
from cellferry.runtime import materialize
from cellferry.settings import Layouts
from cellferry.sources.spools import (
    SPOOL_KEY_COLUMNS,
    SPOOL_DELIMITER,
    get_spool_body_lines,
    classify_spool_headers,
)

COLLAPSED_SHAPE = "outline"
PATTERN_LEVELS = ("exact", "stem", "shape", COLLAPSED_SHAPE)

# Added to every pattern's frequency, so an unseen pattern is only slightly less likely than a rare one.
SMOOTHING = 0.002

# Evidence is rounded up to integer thousandths, so that sums don't depend on aggregation order.
EVIDENCE_SCALE = 1000
MAX_EVIDENCE = math.ceil(EVIDENCE_SCALE * math.log1p(1 / SMOOTHING))

_MODEL_SCHEMA = "table_name string, qualifier string, look bigint, evidence bigint"
_ALPHANUMERIC_CHARS = string.digits + string.ascii_uppercase + string.ascii_lowercase
_MASK_CHARS = "9" * 10 + "A" * 26 + "a" * 26


def _shape(value: Column) -> Column:
    masked = F.translate(value, _ALPHANUMERIC_CHARS, _MASK_CHARS)
    is_ascii = F.octet_length(value) == F.length(value)
    return F.when(is_ascii, masked).otherwise(
        F.regexp_replace(masked, r"[^\x00-\x7F]", "x")
    )


def _hash_collapsed_shape(shape: Column) -> Column:
    return F.xxhash64(F.lit("outline"), F.regexp_replace(shape, r"([9Aax])\1++", "$1"))


def _hash_patterns(value: Column, details: Sequence[str] = PATTERN_LEVELS) -> Column:
    """Return an array with a value's pattern hash for each level in ``details``."""
    patterns = {
        "exact": value,
        "stem": F.translate(value, string.digits, "9" * 10),
        "shape": _shape(value),
    }
    hashes = {
        level: F.xxhash64(F.lit(level), pattern) for level, pattern in patterns.items()
    }
    return F.array(
        *(
            (
                _hash_collapsed_shape(_shape(value))
                if level == COLLAPSED_SHAPE
                else hashes[level]
            )
            for level in details
        )
    )


def _normalize_missing(field: Column) -> Column:
    """Normalize both representations of null to the empty string."""
    return F.when(is_missing(field), "").otherwise(field)


class ColumnPatternModel:
    """A saved model holding an ``evidence`` weight for each table, column and pattern."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._evidence = spark.read.schema(_MODEL_SCHEMA).parquet(path)
        self._is_small = self._evidence.count() <= MAX_BROADCAST_ROWS

    @staticmethod
    def train(
        cells: DataFrame,
        layouts: Layouts,
        path: str,
        details: Sequence[str] = PATTERN_LEVELS,
    ) -> None:
        """Train on the configured columns in one scan of stored cells, and save the model.

        The key column is learned from row keys. Nulls aren't stored as cells, so the difference between
        a column's count and that of its table's most populated column is treated as missing values.
        :meth:`score_lines` only needs ``COLLAPSED_SHAPE`` in ``details``.
        """
        column_keys = ["table_name", "qualifier"]
        key_name = F.get(layouts.columns, 0)
        is_value = (F.col("family") == layouts.family) & (
            F.array_position(layouts.columns, F.col("qualifier")) > 1
        )
        examples = F.array(
            F.struct(key_name.alias("qualifier"), F.col("row_key").alias("value")),
            F.when(
                is_value,
                F.struct(
                    "qualifier", _normalize_missing(F.col("value")).alias("value")
                ),
            ),
        )
        observed_counts = materialize(
            cells.filter(layouts.configured)
            .select("table_name", F.inline(examples))
            .filter("qualifier IS NOT NULL")
            .select(
                *column_keys,
                F.posexplode(_hash_patterns(F.col("value"), details)).alias(
                    "detail", "look"
                ),
            )
            .groupBy(*column_keys, "detail", "look")
            .count()
        )
        # One row per configured column.
        max_stored = F.max(
            F.when(F.col("qualifier") != key_name, F.col("stored"))
        ).over(Window.partitionBy("table_name"))
        totals = (
            observed_counts.filter("detail = 0")
            .groupBy(column_keys)
            .agg(F.sum("count").alias("stored"))
        )
        totals = totals.withColumn("total", F.greatest("stored", max_stored))
        missing_counts = totals.select(
            *column_keys,
            F.explode(_hash_patterns(F.lit(""), details)),
            F.expr("total - stored"),
        )
        pattern_counts = (
            observed_counts.drop("detail")
            .union(missing_counts)
            .groupBy(*column_keys, "look")
            .agg(F.sum("count").alias("count"))
        )
        evidence = (
            f"ceil({EVIDENCE_SCALE} * log1p(count / total / {SMOOTHING}D)) AS evidence"
        )
        pattern_counts.join(F.broadcast(totals), column_keys).selectExpr(
            *column_keys, "look", evidence
        ).write.parquet(path)

    def score_lines(self, lines: DataFrame, layouts: Layouts) -> DataFrame:
        """Score each line that has enough fields, from 0 to 1, by how poorly its fields match their columns.

        Only the coarsest pattern is used, because an unusual format suggests an error while an unusual
        value does not. A column shift affects every later field, so it scores higher than isolated outliers.
        Extra fields and their count don't affect the score.
        """
        fields = (
            get_data_lines(lines, layouts)
            .filter(layouts.field_count >= layouts.width)
            .select(
                "line_id",
                "table_name",
                "data_date",
                F.posexplode(layouts.fields).alias("field_no", "field"),
            )
            .filter(F.col("field_no") < layouts.width)
            .select(
                "line_id",
                "table_name",
                "data_date",
                F.get(layouts.columns, F.col("field_no")).alias("qualifier"),
                _hash_collapsed_shape(_shape(_normalize_missing(F.col("field")))).alias(
                    "look"
                ),
            )
        )
        scored_fields = self._join(
            fields,
            self._evidence,
            ["table_name", "qualifier", "look"],
            ["line_id"],
            "left",
        )
        match_score = F.sum(F.coalesce("evidence", F.lit(0))) / (
            F.count("*") * MAX_EVIDENCE
        )
        return scored_fields.groupBy("line_id", "table_name", "data_date").agg(
            (1 - match_score).alias("score")
        )

    def suggest_qualifiers(self, spools: DataFrame, layouts: Layouts) -> DataFrame:
        """Predict the most likely ``qualifier`` for each ``field_no`` of each spool that has data lines.

        The header is used only for the number of columns. Spools of tables that aren't in the model
        are skipped. A column whose values match nothing gets the alphabetically first qualifier.
        """
        column_keys = [*SPOOL_KEY_COLUMNS, "field_no"]
        known_tables = self._evidence.select("table_name").distinct()
        headers_with_data = (
            classify_spool_headers(spools, layouts)
            .filter("line_count > 0")
            .select(*SPOOL_KEY_COLUMNS, "header_id", "header_width")
        )
        headers = materialize(
            headers_with_data.join(F.broadcast(known_tables), "table_name")
        )
        fields = F.posexplode(split_fields(F.col("line"), SPOOL_DELIMITER)).alias(
            "field_no", "field"
        )
        pattern_counts = (
            get_spool_body_lines(spools, headers, "header_width")
            .select(*SPOOL_KEY_COLUMNS, "header_width", fields)
            .filter("field_no < header_width")
            .groupBy(*column_keys, _normalize_missing(F.col("field")).alias("value"))
            .count()
            .select(
                *column_keys,
                "count",
                F.explode(_hash_patterns(F.col("value"))).alias("look"),
            )
            .groupBy(*column_keys, "look")
            .agg(F.sum("count").alias("count"))
        )
        # The lists are bounded: a pattern has at most one entry per configured column.
        evidence_by_pattern = self._evidence.groupBy("table_name", "look").agg(
            F.collect_list(F.struct("qualifier", "evidence")).alias("columns")
        )
        votes = (
            self._join(
                pattern_counts,
                evidence_by_pattern,
                ["table_name", "look"],
                column_keys,
                "inner",
            )
            .selectExpr(*column_keys, "count", "inline(columns)")
            .selectExpr(*column_keys, "qualifier", "count * evidence AS support")
        )
        fallback = headers.select(
            *SPOOL_KEY_COLUMNS,
            F.expr("explode(sequence(0, header_width - 1))"),
            F.array_min(layouts.columns),
            F.lit(0),
        )
        return (
            votes.union(fallback)
            .groupBy(*column_keys, "qualifier")
            .agg(F.sum("support").alias("support"))
            .groupBy(column_keys)
            .agg(F.expr("max(struct(support, qualifier)).qualifier AS qualifier"))
        )

    def _join(
        self,
        facts: DataFrame,
        model: DataFrame,
        keys: list[str],
        salt_columns: list[str],
        how: str,
    ) -> DataFrame:
        if self._is_small:
            return facts.join(F.broadcast(model), keys, how)
        return lookup_join(facts, model, keys, salt_columns, how)
