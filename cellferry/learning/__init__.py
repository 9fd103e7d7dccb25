"""Models trained on loaded data: per-column value profiles and a score that can be loaded into the store."""
