"""Operators that turn crawled documents into language-model training data.

Each module holds one operator and the job that applies it to a folder's
``documents`` table (columns ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``).
Nothing else in the library imports this package.
"""
