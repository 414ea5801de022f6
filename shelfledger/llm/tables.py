"""Corpus table definitions and helpers for selecting the ``doc_id`` and ``text`` columns that operators read."""

import os

from pyspark.sql import DataFrame

from shelfledger.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)


def sanitize_text(column: str = "text") -> str:
    """Return a SQL expression that replaces null with an empty string and invalid UTF-8 with U+FFFD."""
    return f"make_valid_utf8(coalesce(CAST({column} AS string), ''))"


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text``."""
    return docs_df.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", f"{sanitize_text()} AS text"
    )


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default ``$TOKENIZER_DIR``). Executors open the same path."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
