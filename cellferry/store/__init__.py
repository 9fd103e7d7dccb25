"""Publish to, read from and maintain the wide-column target store."""

from cellferry.store.target import LedgerEntry, Part, Snapshot, Target

__all__ = ["LedgerEntry", "Part", "Snapshot", "Target"]
