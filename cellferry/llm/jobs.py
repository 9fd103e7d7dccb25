"""Ready-made jobs for the corpus operators. Each takes a SparkSession and a folder with these Parquet tables:

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
* ``labels``: ``doc_id``, ``quality``, ``toxic``, for a subset of the documents
* ``benchmark``: ``item_id``, ``text``
* ``pages``: ``page_id``, ``url``, ``html``
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellferry.llm.decontamination import find_contamination
from cellferry.llm.domains import fit_domains
from cellferry.llm.language_model import fit_language_model, score_documents
from cellferry.llm.licenses import scan_licenses
from cellferry.llm.line_dedup import dedup_lines
from cellferry.llm.mixing import Mixture, fit_mixture, compute_mixing_rates
from cellferry.llm.near_dedup import SimilarityConfig, find_near_duplicates
from cellferry.llm.token_counts import Vocabulary, count_tokens
from cellferry.llm.toxicity import learn_lexicon, score_toxicity
from cellferry.llm.warc import read_records, write_archives
from cellferry.workspace import Workspace

LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.45, "de": 0.18, "fr": 0.18, "es": 0.14, LOW_QUALITY: 0.05}
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def detect_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses and license notices in each document, with coverage and spans."""
    return scan_licenses(read_table(spark, folder, "documents"))


def fit_domain_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates to ``DOMAIN_WEIGHTS``. A labelled document's domain is its language or ``LOW_QUALITY``."""
    # Deduplicate both sides first, or an id repeated in both would cause a many-to-many join.
    labelled = (
        labels.select("doc_id", "quality")
        .distinct()
        .join(docs.select("doc_id", "lang").distinct(), "doc_id")
    )
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    return fit_mixture(
        docs,
        fit_domains(docs, labelled.select("doc_id", domain.alias("domain"))),
        DOMAIN_WEIGHTS,
    )


def compute_sampling_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-document sampling rates that match ``DOMAIN_WEIGHTS`` and preserve the corpus size."""
    docs = read_table(spark, folder, "documents")
    return compute_mixing_rates(
        docs, fit_domain_mixture(docs, read_table(spark, folder, "labels"))
    )


def count_document_tokens(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's tokens with a SentencePiece vocabulary, loaded from ``TOKENIZER_DIR`` by default."""
    vocabulary = Vocabulary.from_sentencepiece(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with one of five label folds held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold_id(5) == 0
    scores = score_toxicity(
        docs, learn_lexicon(docs, read_table(spark, folder, "labels").filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_matches",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained with one of seven folds held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold_id(7) == 2
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages to a scratch folder with deduplicated payloads, then read back the record metadata."""
    archive_dir = Workspace.scratch(spark).path("archives")
    records = read_records(
        write_archives(read_table(spark, folder, "pages"), archive_dir), archive_dir
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85 percent similarity of five-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(min_percent=85)
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _fold_id(n_folds: int) -> Column:
    """Return a document's fold, determined only by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
