"""Incremental and streaming versions of the ingest, cleaning and scoring jobs."""
