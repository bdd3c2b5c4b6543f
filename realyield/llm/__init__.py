"""Text corpus preparation for language model training: filtering, deduplication, scoring and tokenisation.

The operators take a DataFrame of documents with ``doc_id`` (long) and ``text`` (string) columns. Null text is
treated as empty, empty input produces empty output, and extra columns have no effect regardless of their names.
Each operator documents how it handles null and duplicate ids.

Nothing else in the library depends on this package.
"""
