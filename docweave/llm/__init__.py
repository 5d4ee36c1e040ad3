"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and metadata); ``queries`` applies them to whole tables.
"""
