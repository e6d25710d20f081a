"""Operators that turn raw documents, web pages and conversations into training data for language models.

A *documents* table has an integer ``doc_id`` and a string ``text``. Unless documented otherwise, operators return one
row per input row, including duplicates and null ids, with their output columns added. These overwrite input columns
of the same name; all other columns pass through. Null text is treated as empty, and empty input produces empty output.

Nothing else in the library depends on this package.
"""
