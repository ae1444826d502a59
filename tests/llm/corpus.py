"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "ba ke li mo nu ra se ti vo wu an en or ul th".split()

# Names that the operators use for internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "key",
    "KEY_RANGE",
    "range_start",
    "identity",
    "copy",
    "origin",
    "order",
    "_salt",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0] for word in words
    ).strip()


def make_edge_case_rows(long_text_words: int = 40_000) -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, unusual whitespace and duplicate rows and ids."""
    return [
        (901, None, "odd"),
        (902, "", None),
        (903, " \t\r\n\x0b\x0c", "odd"),
        (None, "No Id at all here", "odd"),
        (904, "ÉCOLE İ x\x1fy z 😀 é \x00 it's <|endoftext|>", None),
        (905, generate_text(905, long_text_words), "odd"),
        (906, "said twice, word for word", "odd"),
        (906, "said twice, word for word", "odd"),
        (906, "the same id on another text", "Odd"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to test for name collisions."""
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_small_dataframe(spark, rows, ddl)
        .repartition(3)
        .select("*", *extra_columns)
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "labels", "conversations"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{Path(data_dir) / table}.parquet'"
            )
        return pa.table(connection.sql(sql))
