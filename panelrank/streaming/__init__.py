"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Corrections arrive months late and must still be applied, so there are no watermarks. Every micro-batch is written with
idempotent upserts, so restarting from the checkpoint neither loses nor duplicates rows.
"""
