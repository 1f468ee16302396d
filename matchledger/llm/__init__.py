"""Text corpus preparation for language-model training: filtering, deduplication and tokenisation.

The operators take and return DataFrames, and follow these conventions:

- Documents have ``doc_id`` and ``text`` columns. Texts are processed without truncation.
- Null text is treated as an empty string, and invalid UTF-8 bytes are read as U+FFFD.
- An output column overwrites an input column of the same name. Other columns pass through
  unchanged, regardless of name, unless an operator lists its output columns.
- Empty input produces an empty result with the usual schema.
"""
