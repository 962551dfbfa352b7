"""Transformations that prepare a text corpus for language model training.

Each takes a DataFrame of documents with at least ``doc_id`` and ``text``. Unless documented otherwise, all
other columns are passed through, and added columns overwrite input columns of the same name. Empty input
produces empty output. The rest of the library does not depend on this package.
"""
