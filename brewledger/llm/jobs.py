"""Jobs that run each operator with its production settings on the full corpus in `data_dir`."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    bool_and,
    broadcast,
    col,
    concat_ws,
    crc32,
    get,
    isnotnull,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    try_sum,
    when,
)

from brewledger.functions.columns import alias_columns, global_window
from brewledger.llm.clustering import cluster_embeddings
from brewledger.llm.decontamination import find_contamination
from brewledger.llm.embedding_duplicates import find_embedding_duplicates
from brewledger.llm.importance import importance_ranks
from brewledger.llm.labels import is_held_out, training_labels
from brewledger.llm.near_duplicates import near_duplicate_classes
from brewledger.llm.packing import pack_documents
from brewledger.llm.quality import fit_quality, score_quality
from brewledger.llm.secret_scan import FIXED_RULES, scan_secrets
from brewledger.llm.sharding import (
    equal_shard_weights,
    read_shards,
    assign_shard,
    write_shards,
)
from brewledger.llm.tables import read_corpus
from brewledger.llm.tasks import text_or_empty
from brewledger.llm.token_archive import read_token_archive, write_token_archive
from brewledger.llm.tokenizing import resolve_tokenizer_path
from brewledger.llm.toxicity import fit_toxicity, score_toxicity
from brewledger.sources.scratch import create_scratch_dir

TRAINING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_END_ID = 0
ARCHIVE_TOKENIZER = "word_bpe_49k.json"
ARCHIVE_END_ID = 1
# Dropping a good document costs more than keeping a borderline one, so the quality threshold is below 0.5.
MIN_QUALITY, MIN_TOXICITY = 0.3, 0.5
NUM_SHARDS = 16


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item it matches best."""
    return find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document, without including their values in the output."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scan_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in FIXED_RULES
        ),
        sha2(format_spans(filter_by_kind(*FIXED_RULES)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        size(filter_by_kind("credential")).cast("long").alias("n_credential"),
        array_max("findings.bits").alias("max_guess_bits"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training split and score every document."""
    docs = read_corpus(spark, data_dir, "documents")
    labels_df = read_corpus(spark, data_dir, "labels")
    return _to_predictions(
        score_toxicity(docs, fit_toxicity(docs, training_labels(labels_df, "toxic"))),
        MIN_TOXICITY,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the training split and score every document."""
    docs = read_corpus(spark, data_dir, "documents")
    labels_df = read_corpus(spark, data_dir, "labels")
    return _to_predictions(
        score_quality(docs, fit_quality(docs, training_labels(labels_df, "quality"))),
        MIN_QUALITY,
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group with its exact and near duplicates."""
    return near_duplicate_classes(read_corpus(spark, data_dir, "documents"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of near duplicates with the same label, and its duplicate group."""
    return find_embedding_duplicates(read_corpus(spark, data_dir, "embeddings"))


def archived_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the token ids of all documents, then read the files back to report each one's offset and checksum."""
    path = f"{output_dir or create_scratch_dir(spark)}/token_archive"
    docs = read_corpus(spark, data_dir, "documents")
    write_token_archive(
        docs, path, resolve_tokenizer_path(ARCHIVE_TOKENIZER), ARCHIVE_END_ID
    )
    return read_token_archive(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split all documents into training sequences of up to 1,024 tokens, and report each chunk with its checksum."""
    path = f"{output_dir or create_scratch_dir(spark)}/sequences"
    docs = read_corpus(spark, data_dir, "documents")
    return pack_documents(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER), TRAINING_END_ID, path=path
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to 16 shards, then read back each one's location and report its shard if there were 17."""
    path = f"{output_dir or create_scratch_dir(spark)}/shards"
    write_shards(
        read_corpus(spark, data_dir, "documents"), path, equal_shard_weights(NUM_SHARDS)
    )
    return read_shards(spark, path).select(
        "doc_id",
        *alias_columns(
            size=octet_length(text_or_empty()).cast("long") + 1,
            text_crc32=crc32(text_or_empty()),
            law=lit("key"),
        ),
        "shard",
        "slot",
        assign_shard(col("doc_id"), equal_shard_weights(NUM_SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid vector to one of 40 clusters, and report the inertia and a checksum of its centroid."""
    clustering = cluster_embeddings(read_corpus(spark, data_dir, "embeddings"))
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    all_inertias_non_null = bool_and(isnotnull("cluster_inertia")).over(global_window())
    clusters_df = clustering.summary().select(
        "cluster",
        "cluster_inertia",
        when(
            all_inertias_non_null, try_sum("cluster_inertia").over(global_window())
        ).alias("inertia"),
        get(lit(digests).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )
    # Safe to broadcast: one row per cluster, and at most 40 clusters.
    joined_df = clustering.assignments.join(broadcast(clusters_df), "cluster")
    return joined_df.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, and rank the 5% that are sampled."""
    docs = read_corpus(spark, data_dir, "documents")
    target_df = read_corpus(spark, data_dir, "benchmark")
    return importance_ranks(docs, target_df).drop("text_hash")


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
