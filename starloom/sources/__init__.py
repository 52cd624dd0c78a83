"""Data sources: source tables, the CSV export, the state list and the change feed."""
