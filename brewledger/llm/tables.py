"""Schemas and a reader for the text corpus tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` and check that it has the required columns. Extra columns are allowed."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    missing_columns = {
        column.split()[0] for column in SCHEMAS[table].split(", ")
    } - set(df.columns)
    if missing_columns:
        raise ValueError(
            f"{table} lacks {sorted(missing_columns)}; it should have {SCHEMAS[table]}"
        )
    return df
