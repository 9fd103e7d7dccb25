"""Bulk loading of relational tables and delimited text into a wide-column format with Spark."""

from cellferry.errors import LoadError
from cellferry.plans import export_and_load, export_stage_and_load, load_staged
from cellferry.runtime import build_session
from cellferry.settings import (
    Batch,
    Catalog,
    DateWindow,
    Layouts,
    LoadSpec,
    TargetTable,
)
from cellferry.store import Target
from cellferry.workspace import Workspace

__all__ = [
    "Batch",
    "Catalog",
    "DateWindow",
    "Layouts",
    "LoadError",
    "LoadSpec",
    "Target",
    "TargetTable",
    "Workspace",
    "build_session",
    "export_and_load",
    "export_stage_and_load",
    "load_staged",
]
