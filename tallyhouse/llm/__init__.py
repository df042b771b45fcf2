"""Text preprocessing for language model training: filtering, deduplication, tokenization and storage.

A corpus is a DataFrame with at least ``doc_id`` (an integer) and ``text``. All operators treat null text as
empty and return an empty result for an empty corpus. Ids may be null or duplicated; each operator documents
how it handles them. Other columns are ignored or passed through, and replaced if a result column has the same name.
"""
