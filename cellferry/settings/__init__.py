"""Load configuration: batches, per-table load settings and the target catalog."""

from cellferry.settings.batches import Batch, DateWindow
from cellferry.settings.catalog import Catalog, TargetTable
from cellferry.settings.layouts import Layouts, LoadSpec

__all__ = ["Batch", "Catalog", "DateWindow", "Layouts", "LoadSpec", "TargetTable"]
