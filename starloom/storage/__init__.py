"""Storage layer: Parquet tables, target schemas and the shared scratch folder."""
