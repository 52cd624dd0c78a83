"""Warehouse models: staging, cleaned order lines, five dimensions and the sales fact table."""
