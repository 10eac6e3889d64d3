"""Operators that turn a table of raw documents into training data for language models.

Each takes a DataFrame with a ``text`` column and, where a row identifier is needed, an integer ``doc_id``.
Null text is treated as empty. The rest of pixelmill does not depend on this package.
"""
