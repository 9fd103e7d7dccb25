"""End-to-end jobs that publish cells from a source or staged text. Errors propagate to the caller."""

from cellferry.plans.source_loads import export_and_load, export_stage_and_load
from cellferry.plans.staged_loads import load_staged

__all__ = ["export_and_load", "export_stage_and_load", "load_staged"]
