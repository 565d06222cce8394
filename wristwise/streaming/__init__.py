"""Structured Streaming jobs that incrementally update stored tables.

Each job processes the files that have arrived since its last run, then returns its table. Run it on
a schedule with the same ``output``, or pass a trigger ``interval`` to keep it running.
"""
