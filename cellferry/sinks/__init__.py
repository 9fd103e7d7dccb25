"""Writers for staged text, sorted cell files, code-page-encoded dumps and quarantined records."""

from cellferry.sinks.cell_files import write_cell_files, write_record_files
from cellferry.sinks.dumps import export_encoded
from cellferry.sinks.staging import (
    replace_batch,
    stage_delimited,
    stage_lines,
    stage_records,
)

__all__ = [
    "export_encoded",
    "replace_batch",
    "stage_delimited",
    "stage_lines",
    "stage_records",
    "write_cell_files",
    "write_record_files",
]
