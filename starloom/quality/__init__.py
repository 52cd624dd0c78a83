"""Data quality tests: rule definitions, suite execution and failure reporting."""
