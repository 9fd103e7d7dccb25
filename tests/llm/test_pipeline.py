"""Tests for each pipeline stage and for all jobs on empty tables. Texts and labels are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellferry.llm import jobs
from cellferry.llm.fingerprints import fingerprint
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    sort_rows,
    make_random_text,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def write_tables(spark, data_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, rows_by_table.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


def test_each_stage_removes_targeted_content_and_preserves_edge_case_rows_and_columns(
    spark, tmp_path
):
    rng = random.Random(9)
    benchmark_text = make_random_text(rng, 15)
    footer = make_random_text(rng, 9)
    texts = {
        doc_id: make_random_text(rng, 60, "abcdef" if doc_id % 2 else "uvwxyz")
        for doc_id in range(40)
    }
    texts |= {
        100: f"You 1d10t, you moron. {make_random_text(rng, 20)}",
        101: f"{make_random_text(rng, 20)}\n{footer}",
        102: f"Own line\n{footer}",
        103: texts[1],
        104: texts[2][:200] + texts[2][200:].replace(" ", "\n", 1),
        105: f"{make_random_text(rng, 30)} {benchmark_text.upper()}",
    }
    doc_rows = [
        (doc_id, text, ["de", "en"][doc_id % 2], "web", len(text))
        for doc_id, text in texts.items()
    ]
    doc_rows += [
        (doc_id, text, None, None, None) for doc_id, text in make_edge_case_rows()
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(30)] + [
        (9001, None, None),
        (None, 0, 1),
        (0, 1, 0),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=doc_rows,
        labels=labels,
        benchmark=[(1, benchmark_text), (None, None)],
    )

    docs_df = jobs.read_table(spark, data_dir, "documents").withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )
    for (name, stage), removed_id in zip(corpus_pipeline.STAGES, [100, 103, 104, 105]):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        previous_df = docs_df
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        doc_rows = [row for row in doc_rows if row[0] != removed_id]
        if name == "line_dedup":
            doc_rows = [
                (102, "Own line", "de", "web", 8) if row[0] == 102 else row
                for row in doc_rows
            ]
        if name == "near_dedup":
            doc_rows = list(dict.fromkeys(doc_rows))
        assert docs_df.dtypes == previous_df.dtypes
        assert rows(docs_df.drop(*CONFLICTING_COLUMNS)) == sort_rows(doc_rows), name

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert mixed_df.columns == [*docs_df.columns, "copy_no"]
    assert (
        set()
        < set(rows(mixed_df.drop("copy_no", *CONFLICTING_COLUMNS)))
        <= set(doc_rows)
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, data_dir: fingerprint(
            jobs.read_table(spark, data_dir, "documents")
        ),
        jobs.detect_licenses,
        jobs.compute_sampling_rates,
        jobs.count_document_tokens,
        jobs.deduplicated_lines,
        jobs.toxicity_scores,
        jobs.language_model_scores,
        jobs.archived_pages,
        jobs.benchmark_overlap,
        jobs.near_duplicate_groups,
        corpus_pipeline.run_pipeline,
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
