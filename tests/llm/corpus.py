"""Small test corpora. All texts, pages and credentials are synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from shelfledger.llm.tables import resolve_tokenizer_path

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "kept n_words ids start spans labels node pivot count first fingerprint n_tokens component_id".split()


def generate_prose(seed: int, num_words: int, per_line: int = 25) -> str:
    """Generate lines of synthetic words mixed with stop words, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(
            rng.choices(
                ["ka", "lo", "mi", "ren", "sto", "ué", "tion", "bar", "ing"], k=4
            )
        )
        return (
            rng.choice(["the", "of", "and"]) if rng.random() < 0.2 else synthetic_word
        )

    words = [generate_word() for _ in range(num_words)]
    return "\n".join(
        " ".join(words[start : start + per_line]) + "."
        for start in range(0, num_words, per_line)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n "),
    (4, "one"),
    (5, "naïve 😀 日本語 ▁ \x00 a b c  <|endoftext|> it's \U000e0041"),
    (6, generate_prose(1, 30_000)),
    (7, generate_prose(2, 90)),
    (7, generate_prose(2, 90)),
    (None, generate_prose(3, 70)),
    (-(2**63), "x" * 3000),
    (2**63 - 1, generate_prose(2, 90)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to test for name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return docs_df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "CAST(NULL AS string) AS `a.b`",
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a ``documents`` DataFrame with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column, nulls first."""
    return sorted(df.collect(), key=id_order)


def id_order(row: tuple) -> tuple:
    """Return the sort key used by ``collect_sorted_by_id``."""
    return row[0] is not None, row[0] or 0


def get_reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the expected token IDs by encoding each full text with the tokenizers library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Run ``sql`` in DuckDB on the documents in ``data_dir`` and assert that ``df`` matches on the result's columns."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(sql)
    assert [
        tuple(row) for row in collect_sorted_by_id(df.select(*expected.columns))
    ] == sorted(expected.fetchall())
