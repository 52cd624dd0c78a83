"""Audits that show how loading, cleaning and modelling affect the data."""
