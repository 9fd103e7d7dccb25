"""Lazy DataFrame transformations used to build every load.

The operators work with four schemas:

* **lines**: ``line``, usually with ``table_name``, ``data_date`` and ``line_id`` (the file order).
* **rows**: ``row_key`` and one string column per qualifier.
* **records**: ``row_key`` and ``fields``, an array of formatted values with the key first. Tables with
  different column counts can share one DataFrame, and source columns cannot collide with internal ones.
* **cells**: ``row_key``, ``family``, ``qualifier`` and ``value``, usually with ``table_name`` and
  ``version``.
"""

from cellferry.operators.cells import to_cells
from cellferry.operators.dedup import dedup_last
from cellferry.operators.lines import extract_row_key, parse_fields, redelimit
from cellferry.operators.merge import bulk_merge, current_cells
from cellferry.operators.ordering import assign_key_ranges, sort_by_row_key
from cellferry.operators.rows import date_window, project_key_first

__all__ = [
    "assign_key_ranges",
    "bulk_merge",
    "current_cells",
    "date_window",
    "dedup_last",
    "extract_row_key",
    "parse_fields",
    "project_key_first",
    "redelimit",
    "sort_by_row_key",
    "to_cells",
]
