"""Text corpus preparation for language model training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame with a ``text`` column and, where rows refer to each other, a bigint ``doc_id``.
Nothing else in the library depends on this package.
"""
