"""Threshold-, residual- and cluster-based anomaly detection on readings."""
