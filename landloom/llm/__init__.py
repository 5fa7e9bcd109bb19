"""Operators that turn a text corpus into training data for language models.

They build on the library's general helpers. Nothing else in the library depends on them.
"""
