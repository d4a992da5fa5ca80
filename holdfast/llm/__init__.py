"""Training data preparation for document corpora: filtering, deduplication, tokenization and packing.

Every operator takes a table with an integer ``doc_id`` and a ``text`` column, and applies the same *corpus rules*:

- Null text is treated as empty, and text is never truncated. Invalid UTF-8 bytes are replaced with U+FFFD.
- Rows with a null ``doc_id`` are dropped, since no result could reference them.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
- Other columns are ignored, regardless of name, unless the operator requires them.
- Empty input produces an empty result.
"""
