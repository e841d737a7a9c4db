"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Null text is treated as empty, and an
empty input produces an empty result. Operators that annotate documents return `doc_id` and their computed
columns, one row per input row, and ignore all other columns. Operators that filter or rewrite documents
preserve all input columns, regardless of their names.
"""
