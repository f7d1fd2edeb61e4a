"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame with ``doc_id`` and ``text``. It never truncates text, returns no
rows for empty input, and reads only its documented columns, so extra columns may have any name. Its
docstring describes how nulls, ties and duplicate rows are handled. ``queries`` applies the
operators to the ``documents`` table. Nothing outside this subpackage depends on it.
"""
