"""Operators that turn a raw text corpus into training data for language models.

Document DataFrames have ``doc_id`` (bigint) and ``text`` columns; other columns are ignored or passed through,
regardless of name. Ids are expected to be unique, but every operator documents how it handles null or duplicate ids.
Nothing else in the library depends on this package.
"""
