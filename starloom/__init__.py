"""Starloom transforms a shop's raw sales export into a tested star schema using Spark."""

__version__ = "0.1.0"
