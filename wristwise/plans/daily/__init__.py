"""Scores, anomalies, behaviours and reports on daily summaries."""
