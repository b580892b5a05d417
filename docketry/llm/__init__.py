"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames with its documented columns, usually `doc_id` and `text`, and ignores or passes
through any others. Nothing else in the library depends on this package.
"""
