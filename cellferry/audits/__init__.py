"""Pre- and post-load data quality checks for source tables, staged text, cell files and the target."""
