"""Readers and writers: landed vendor tables, per-symbol CSV folders, stored tables and saved models."""
