"""Predefined queries that run each operator with production settings on a full table in a data directory.

Vocabulary files are loaded from ``$TOKENIZER_DIR``, and materialized results are written under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.llm import (
    fingerprints,
    html_extraction,
    license_scan,
    near_duplicates,
    packing,
    quality,
    segmentation,
    token_counts,
    token_store,
)
from shelfledger.llm.tables import DOCUMENTS, PAGES, resolve_tokenizer_path
from shelfledger.session import make_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
STORED_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
PACKED_END_ID = 2
PIECE_MODEL = "piece_bpe_32k.model"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, ratios and failed quality rules, and whether it is kept."""
    return quality.assess_quality(DOCUMENTS.load(spark, data_dir))


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best subword segmentations, and whether the best decodes back to its text."""
    return segmentation.encode_n_best(
        DOCUMENTS.load(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and findings, with the count and first/last position of base notices."""
    phrases = ", ".join(f"'{notice.phrase}'" for notice in license_scan.BASE_NOTICES)
    scanned = license_scan.scan_licenses(DOCUMENTS.load(spark, data_dir))
    summary_columns = aliased_columns(
        n_base="CAST(size(base) AS bigint)",
        first_word="array_min(base.word)",
        last_word="array_max(base.word)",
        base_labels="array_join(sort_array(array_distinct(flatten(base.labels))), ',')",
        labels="array_join(labels, ',')",
    )
    with_base_findings = with_columns(
        scanned, base=f"filter(findings, found -> found.phrase IN ({phrases}))"
    )
    return with_base_findings.select(
        "doc_id", "n_words", *summary_columns, "score", "freedom", "findings"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token lengths, with how much of the corpus each retains as a context limit."""
    lengths = token_counts.compute_token_lengths(
        DOCUMENTS.load(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return token_counts.length_histogram(lengths)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, length and checksum."""
    path = make_scratch_path(spark, "token-store")
    settings = token_store.StoreSettings(
        resolve_tokenizer_path(BYTE_TOKENIZER), STORED_END_ID
    )
    token_store.write_token_store(DOCUMENTS.load(spark, data_dir), path, settings)
    stored = token_store.read_token_store(spark, path, packed=True)
    return stored.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32", "stored_bytes"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a block classifier trained on the same pages."""
    pages = PAGES.load(spark, data_dir)
    return html_extraction.extract_main_text(
        pages, html_extraction.train_block_classifier(pages)
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for all documents."""
    return packing_plan(DOCUMENTS.load(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each piece of ``docs`` to a 4096-token sequence, replacing its token ids with a checksum."""
    pieces = packing.split_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), PACKED_END_ID
    )
    assigned_pieces = packing.assign_pieces_to_sequences(
        with_columns(pieces, ids_crc32="crc32(ids)").drop("ids", "loss_mask")
    )
    return assigned_pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, which can be stored and subtracted from a later version's to diff them."""
    return fingerprints.fingerprint_documents(DOCUMENTS.load(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicates.find_near_duplicates(DOCUMENTS.load(spark, data_dir))
