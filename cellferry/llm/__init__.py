"""Operators that prepare a text corpus for training language models.

Operators read the columns ``doc_id`` and ``text``. Unless documented otherwise, they handle edge cases the same way:

* Null text is treated as empty, and a null ``doc_id`` is passed through like any other id.
* A report has one row per input row, and ignores extra input columns regardless of their names.
* A filter preserves all input columns.
* Rows with the same ``doc_id`` and ``text`` are one document: they get identical results, and are kept or dropped together.
* Empty input produces an empty result with the usual schema.
"""
