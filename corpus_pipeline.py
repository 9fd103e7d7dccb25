"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes a Spark session, the previous stage's output, and the directory of the corpus
tables. All but the last return the columns of ``documents``. Null and empty texts pass the
filters, extra columns are preserved, and an empty input produces an empty mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellferry.llm.decontamination import decontaminate
from cellferry.llm.documents import unique_column_name
from cellferry.llm.jobs import fit_domain_mixture, read_table
from cellferry.llm.line_dedup import dedup_lines
from cellferry.llm.mixing import resample_documents
from cellferry.llm.near_dedup import drop_near_duplicates
from cellferry.llm.scratch import ScratchSpace
from cellferry.llm.toxicity import drop_toxic, learn_lexicon


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon learned from the labels."""
    return drop_toxic(docs, learn_lexicon(docs, read_table(spark, sf_dir, "labels")))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left blank as a result."""
    removed_col = unique_column_name()
    is_unchanged = F.col(removed_col) == 0
    deduped_df = dedup_lines(docs, removed=removed_col).filter(
        is_unchanged | F.col("text").rlike(r"[^ \t\r\n]")
    )
    return deduped_df.withColumn(
        "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    ).drop(removed_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target domain weights; ``copy_no`` identifies each copy."""
    return resample_documents(
        docs, fit_domain_mixture(docs, read_table(spark, sf_dir, "labels"))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlap),
    ("mixing", mix_domains),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for index, (_, stage) in enumerate(filter_stages):
            previous_docs, docs = docs, scratch.table(stage(spark, docs, sf_dir))
            if index:
                scratch.discard(previous_docs)
        return scratch.result(final_stage(spark, docs, sf_dir))
