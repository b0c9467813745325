"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and:

- null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
- documents are processed whole, so task memory scales with the longest document rather than the partition size;
- reports have one row per input row, even for null ids or duplicate rows, and no rows for empty input;
- other columns, regardless of name, are ignored by reports and passed through unchanged by filters.

Nothing else in ``orderlens`` depends on this package.
"""
