"""Text preprocessing for language-model training: filtering, deduplication, scoring, formatting and tokenization.

Operators accept any DataFrame with `doc_id` and `text` and ignore its other columns, regardless of their names.
Filters return all input columns unchanged. Nothing else in the library depends on this package.
"""
