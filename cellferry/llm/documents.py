"""Shared helpers for selecting, filtering, deduplicating and sampling documents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellferry.llm.scratch import broadcast_table_if_small
from cellferry.llm.shipping import prepare_workers


def utf8(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def row_key() -> Column:
    """Return a document's 64-bit hash key. Unlike ``doc_id``, it is never null and distinguishes different texts."""
    return F.xxhash64(F.col("doc_id").cast("long"), utf8())


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` as bytes and any ``extra_columns``, and prepare workers for this package's tasks."""
    prepare_workers(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        utf8().alias("text"),
        *extra_columns,
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the columns of :func:`select_texts` plus each document's ``row_key``."""
    return select_texts(docs, row_key().alias("row_key"))


def exclude_rejected(docs: DataFrame, rejected_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` isn't in the materialized table ``rejected_keys``."""
    join_key = unique_column_name()
    return docs.join(
        broadcast_table_if_small(rejected_keys).select(
            F.col("row_key").alias(join_key)
        ),
        row_key() == F.col(join_key),
        "left_anti",
    )


def deduplicate_by_row_key(docs: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Return one row per ``row_key`` in the materialized table ``duplicate_keys``, chosen by a hash of the whole row."""
    keyed_rows = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    return (
        keyed_rows.join(
            broadcast_table_if_small(duplicate_keys), "row_key", "left_semi"
        )
        .groupBy("row_key")
        .agg(min_hash_row)
        .select("row.*")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` distinct (id, label) pairs.

    Sampling is by a hash of the id, so it doesn't depend on partitioning. Pairs with a null id or label are dropped.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(label_column).alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_examples)
    )
    return select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")


def unique_column_name() -> str:
    """Generate a temporary column name that won't collide with any input column."""
    return f"_{uuid.uuid4().hex}"
