"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``lang``, ``source``) and the query that applies it to a folder of tables.
Operators add, filter or pair rows; none needs more of a table on one machine
than the bounds that its parameters state.
"""
