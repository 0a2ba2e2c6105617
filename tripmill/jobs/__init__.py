"""Batch jobs that load trips from published files into the lake, and from there into databases and the warehouse.

Each job processes all its months in one batch, returns a report DataFrame, and is safe to rerun if interrupted.
"""
