"""Train/holdout split and label preparation for document classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, crc32, lit

from brewledger.sources.scratch import broadcast_if_small

NUM_FOLDS = 5
MAX_BROADCAST_LABELS = 2_000_000


def is_held_out() -> Column:
    """Return true for a deterministic 20% of `doc_id`s reserved for evaluation. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def training_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and a 0/1 `label` for the documents that are not held out.

    Null ids and labels are dropped. Multiple labels for a document are resolved by majority vote, with ties set to 1.
    """
    non_null_df = labels_df.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    ).dropna()
    return (
        non_null_df.filter(~is_held_out())
        .groupBy("doc_id")
        .agg((avg("label") >= 0.5).cast("int").alias("label"))
    )


def join_labels(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Inner join `df` to its non-null labels on `doc_id`, broadcasting them when small enough to avoid a shuffle."""
    return df.join(
        broadcast_if_small(
            labels_df.select("doc_id", "label").dropna(), MAX_BROADCAST_LABELS
        ),
        "doc_id",
    )
