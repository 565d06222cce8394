"""Readers for input tables and uploaded files, and writers for job results."""
