"""Pipeline that converts raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. Its output is written
to Parquet and read back, so losing an executor only requires recomputing part of one stage.

Every stage processes texts in full, without truncation, and returns an empty result for empty input. All stages but
the last pass extra columns through unchanged, regardless of their names; the last ignores them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from brewledger.llm.decontamination import decontaminate
from brewledger.llm.jobs import MIN_QUALITY, TRAINING_END_ID, TRAINING_TOKENIZER
from brewledger.llm.labels import training_labels
from brewledger.llm.near_duplicates import drop_near_duplicates
from brewledger.llm.packing import pack_documents
from brewledger.llm.quality import fit_quality, filter_by_quality
from brewledger.llm.secret_scan import redact_secrets
from brewledger.llm.tables import read_corpus
from brewledger.llm.tokenizing import resolve_tokenizer_path
from brewledger.sources.parquet import write_table
from brewledger.sources.scratch import create_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below the threshold.

    Null text is scored as an empty string, and a score equal to the threshold passes. Rows with duplicate or null IDs
    are scored independently. If there are no labels, all documents are kept.
    """
    model = fit_quality(
        docs, training_labels(read_corpus(spark, sf_dir, "labels"), "quality")
    )
    return filter_by_quality(docs, model, MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates.

    The document with the smallest ID is kept (nulls last), and identical rows collapse to one. Null and empty texts
    form a single cluster.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept, and a similarity equal to the threshold counts as a match. Rows with duplicate or
    null IDs are checked independently.
    """
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each document and recompute `n_chars`.

    Null text stays null and gets a null length. Overlapping secrets share one mask. All rows are kept, even duplicates.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the token IDs into numbered training sequences.

    Null or empty text produces a sequence containing only the end token. Rows with duplicate or null IDs are all
    packed, and chunks of equal length are numbered in arbitrary order.
    """
    return pack_documents(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER), TRAINING_END_ID
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmark_items),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each writes a new `<output_dir>/<stage>` (default: scratch dir)."""
    output_dir = output_dir or create_scratch_dir(spark)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
