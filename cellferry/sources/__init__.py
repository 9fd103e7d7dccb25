"""Readers for databases, export statements, staged text, database client output, dumps and cell files."""

from cellferry.sources.cell_files import read_cell_files
from cellferry.sources.dumps import parse_dump_records, read_dump
from cellferry.sources.staging import scan_batches, scan_lines

__all__ = [
    "parse_dump_records",
    "read_cell_files",
    "read_dump",
    "scan_batches",
    "scan_lines",
]
