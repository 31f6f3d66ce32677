"""Synthetic text generators and DataFrame helpers for tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from types import ModuleType

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from brewledger.llm.graph import in_tiles
from brewledger.llm.tables import SCHEMAS
from brewledger.llm.tokenizing import resolve_tokenizer_path

SYLLABLES = "ka lo mi ren tu sha vel or in es dra pu é zan".split()
STOP_WORDS = "the of and to a in is it".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row node root bucket digest size start length score label ids words shard block tokens before".split()
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        stem = (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        return stem + rng.choices(["", ",", ".", ".\n"], [85, 6, 7, 2])[0]

    return " ".join(generate_word() for _ in range(num_words)).replace("\n ", "\n")


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40):x}"
    return " ".join(words)


def make_edge_case_documents(
    first_id: int = 9000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, wordless, short and very long texts, plus a null ID, a duplicate row and an ID with two texts."""
    texts = [
        None,
        "",
        " \n ",
        "?!",
        "word",
        "日本語 🙂 naïve\x00",
        generate_text(9001, 40_000),
        generate_text(9002, 30),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(9003, 30)),
        (None, generate_text(9004, 30)),
    ]


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns that may collide with an operator's internal columns."""
    spark_schema = StructType.fromDDL(schema)
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in spark_schema.names
    }
    return (
        spark.createDataFrame(_to_arrow_table(rows, spark_schema), spark_schema)
        .coalesce(3)
        .withColumns(extra_columns)
    )


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each corpus table as three Parquet files. Trailing columns omitted from a row are null."""
    for name, rows in tables.items():
        spark_schema = StructType.fromDDL(SCHEMAS[name])
        rows = list(rows)
        (corpus_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                _to_arrow_table(rows[part::3], spark_schema),
                corpus_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(corpus_dir)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def capture_tile_inputs(
    monkeypatch: pytest.MonkeyPatch, operator: ModuleType
) -> list[DataFrame]:
    """Return a list that captures the DataFrames the operator sends to its tiles, so a test can measure its workload."""
    captured_dfs = []

    def assign_tiles_spy(members_df: DataFrame, block_size: int) -> DataFrame:
        captured_dfs.append(in_tiles(members_df, block_size))
        return captured_dfs[-1]

    monkeypatch.setattr(operator, "in_tiles", assign_tiles_spy)
    return captured_dfs


def get_reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None], plain_text: bool = False
) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = plain_text
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def _to_arrow_table(rows: Iterable[Sequence], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
