"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenisation.

The operators take DataFrames with the columns ``doc_id`` and ``text``. ``queries`` applies them to
the tables in a source directory. Nothing else in the library depends on this package.
"""
