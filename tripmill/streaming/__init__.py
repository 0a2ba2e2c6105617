"""Structured Streaming versions of the loads and reports.

No job uses a watermark: trips arrive months late and some timestamps are off by years, so one bad timestamp would
cause all subsequent rows to be dropped. All writes are idempotent, so a batch replayed after a restart counts only once.
"""
