"""Operators that turn raw text into training data for language models.

Each operator is a module whose functions take and return DataFrames. ``queries`` applies them to
the tables of a corpus folder. Nothing else in the library depends on this package.
"""
