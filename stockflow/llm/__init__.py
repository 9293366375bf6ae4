"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a documents DataFrame (by default the
columns ``doc_id`` and ``text``) and, next to it, the report built from it
over a folder of tables. Nothing outside this package imports it.
"""
