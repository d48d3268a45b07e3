"""Streaming jobs: incremental ingest, running reports, merges and checks."""

__all__ = [
]
