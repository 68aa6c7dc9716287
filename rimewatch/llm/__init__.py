"""Operators that prepare a text corpus for training language models.

Inputs are DataFrames with a ``text`` column and, where a row identifier is needed, an integer
``doc_id``. Added columns overwrite input columns of the same name; all others are preserved.
"""
