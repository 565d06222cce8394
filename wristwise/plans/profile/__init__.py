"""Descriptive statistics and data quality metrics for the raw series."""
