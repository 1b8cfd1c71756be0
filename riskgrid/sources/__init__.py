"""Readers and writers: raw tables, CSV, warehouse snapshots and saved objects."""
