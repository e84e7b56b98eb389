"""Corpus operators for language-model training data.

Each module holds one operator on text tables (documents, web pages, chats):
scoring, filtering, near-duplicate search, packing and formatting.  Nothing
outside this package depends on it.
"""
