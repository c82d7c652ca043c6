"""The corpus pipeline: from raw documents to token ids, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps; all but the
last return the columns of ``documents``.  ``run`` stores the result of every
stage in the shared folder and reads it back, so a stopped run or a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import byte_bpe, decontaminate, jaccard_join, language_id, runs, secret_scan
from skyledger.llm.scratch import Scratch


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language and set the language of the others."""
    return language_id.in_known_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return jaccard_join.keep_one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    return decontaminate.without_benchmark(docs, runs.table(spark, sf_dir, "benchmark"))


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets that look live; the texts' lengths follow."""
    return secret_scan.mask_live_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document with the byte-level BPE vocabulary."""
    return byte_bpe.encode_documents(docs, runs.rank_file())


STAGES = [
    ("language ID", known_languages),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("secret scans", masked_secrets),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of one extract."""
    scratch = Scratch(spark, "pipeline")
    docs = runs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        kept = scratch.store(stage(spark, docs, sf_dir), "stage")
        if number:
            scratch.drop(docs)
        docs = kept
    return docs
