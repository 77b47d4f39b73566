"""Prepare a text corpus for language model training: filtering, deduplication, mixing, tokenization and packing.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every row is treated as a document, even if its ``doc_id`` is null or duplicated.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Operators that return documents pass them through unchanged; the rest ignore them.
"""
