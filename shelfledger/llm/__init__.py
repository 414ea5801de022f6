"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and sequence packing.

Operators take a DataFrame with ``doc_id`` (bigint) and ``text`` (string). Unless documented otherwise:

* null text is treated as an empty string, and text of any length is processed without truncation;
* every input row gets its own result, including duplicate rows and rows with a null id;
* extra columns are ignored regardless of their names, and filters pass them through unchanged;
* empty input yields an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
