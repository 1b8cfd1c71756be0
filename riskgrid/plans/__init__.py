"""End-to-end jobs: ingest, warehouse writes and the named queries."""
