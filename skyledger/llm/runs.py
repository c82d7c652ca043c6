"""The corpus jobs over one extract: each takes (spark, folder) and returns its full result.

The folder holds ``documents.parquet`` and, where a job needs them,
``benchmark.parquet``, ``labels.parquet`` and ``pages.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import byte_bpe, decontaminate, jaccard_join, language_id, quality_classifier, quality_rules, repeats, resampling, secret_scan, token_counts, warc
from skyledger.llm.scratch import Scratch


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def rank_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_file(folder: str | None = None) -> str:
    """The sentencepiece BPE model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document, and how many look live or are widely copied examples."""
    return secret_scan.secret_report(table(spark, root, "documents"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of word shingles and the smallest doc_id of its group of near-duplicates."""
    return jaccard_join.near_duplicates(table(spark, root, "documents"))


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that belong to passages of benchmark items."""
    return decontaminate.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Main language of each document and its share, learned from four fifths of the labelled documents."""
    documents = table(spark, root, "documents")
    labelled = documents.where(~language_id.held_out())
    found = language_id.predict_languages(documents, labelled, ["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score", "languages").select(
        "doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score", "languages"
    )


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words that an earlier document's passages cover, and a digest of what stays."""
    return repeats.without_repeats(table(spark, root, "documents"), with_text=False)


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics, base rules and likelihood-ratio verdict of each document."""
    trusted = table(spark, root, "labels").where("quality = 1")
    return quality_rules.quality_rules(table(spark, root, "documents"), trusted)


def run_quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learned from good and unlabelled documents."""
    return quality_classifier.quality_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def run_warc_captures(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to WARC archives and assembled from them again."""
    path = Scratch(spark, "warc").path("archives")
    warc.write_archives(table(spark, root, "pages"), path)
    return warc.captured_pages(spark, path)


def run_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of what they decode to."""
    return byte_bpe.encode_documents(table(spark, root, "documents"), rank_file(), with_ids=False)


def run_resampling(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn in favour of those whose words are like the benchmark's."""
    return resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and sentencepiece tokens of each document."""
    return token_counts.token_counts(table(spark, root, "documents"), piece_file())
