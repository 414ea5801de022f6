"""Token count statistics from an exact length histogram, whose suffix sums give totals for any context limit.

The corpus is tokenized once. ``k`` distinct lengths require at least ``k * (k - 1) / 2`` tokens, so the histogram
grows at most with the square root of the corpus size. All statistics are computed from the histogram alone.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from shelfledger.functions.columns import aliased_columns
from shelfledger.llm.frames import Stored, with_prefix_sums
from shelfledger.llm.runtime import Columns, map_batches
from shelfledger.llm.tables import select_texts
from shelfledger.llm.tokenizing import BATCH_BYTES, encoder_for

_LENGTHS_PER_BLOCK = 256


def compute_token_lengths(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``, excluding special tokens. Null and empty texts count as 0."""

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": encoder_for(tokenizer_path).count(batch["text"]),
        }

    return map_batches(
        select_texts(docs_df),
        count_tokens,
        "doc_id bigint, n_tokens bigint",
        size=BATCH_BYTES,
    )


def length_histogram(lengths_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``. A null length counts as 0, and input rows are not deduplicated.

    ``n_documents`` counts documents of exactly this length. ``documents_at_least`` and ``tokens_at_least`` cover
    documents of this length or more. With this length as the context limit, ``truncated_tokens`` is the number of
    tokens left after truncation and ``share_within`` is the fraction of documents that fit. Every row also includes
    the corpus totals.
    """
    counts_df = lengths_df.groupBy(coalesce("n_tokens", lit(0)).alias("n_tokens")).agg(
        count("*").alias("n_documents")
    )
    bins_df = Stored.of(counts_df, "length-histogram").rows
    total_documents, total_tokens = bins_df.selectExpr(
        "sum(n_documents)", "sum(n_documents * n_tokens)"
    ).first()
    cumulative_df = with_prefix_sums(
        bins_df.withColumn("rank", -col("n_tokens")),
        "rank",
        _LENGTHS_PER_BLOCK,
        documents_above="n_documents",
        tokens_above="n_documents * n_tokens",
    )
    totals = {
        "total_documents": lit(total_documents).cast("bigint"),
        "total_tokens": lit(total_tokens).cast("bigint"),
    }
    suffix_sums = aliased_columns(
        documents_at_least="documents_above + n_documents",
        tokens_at_least="tokens_above + n_documents * n_tokens",
        truncated_tokens="total_tokens - tokens_above + n_tokens * documents_above",
        share_within="(total_documents - documents_above) / total_documents",
    )
    return cumulative_df.withColumns(totals).select(
        "n_tokens", "n_documents", *suffix_sums, *totals
    )


def compute_truncation_totals(
    histogram_df: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Compute ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` for truncation at each ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    documents_cut = "max(IF(n_tokens > context_limit, documents_at_least, 0))"
    tokens_lost = f"max(IF(n_tokens > context_limit, tokens_at_least, 0)) - context_limit * {documents_cut}"
    exploded_df = histogram_df.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
    )
    aggs = aliased_columns(
        documents_cut=documents_cut,
        tokens_kept=f"max(total_tokens) - ({tokens_lost})",
        tokens_lost=tokens_lost,
    )
    return exploded_df.groupBy("context_limit").agg(*aggs)


def compute_length_quantiles(
    histogram_df: DataFrame, shares: Sequence[float]
) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` that covers at least that fraction of the documents."""
    if not all(0 <= share <= 1 for share in shares):
        raise ValueError("a share lies between 0 and 1")
    decimal_shares = lit([Decimal(str(share)) for share in shares]).cast(
        "array<decimal(13, 12)>"
    )
    covers_share = (
        "total_documents - documents_at_least + n_documents >= share * total_documents"
    )
    candidates_df = histogram_df.withColumn("share", explode(decimal_shares)).filter(
        covers_share
    )
    return candidates_df.groupBy(col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )
