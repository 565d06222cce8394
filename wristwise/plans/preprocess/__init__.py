"""Cleaning readings and aligning them to regular grids."""
