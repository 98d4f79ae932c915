"""Composed jobs: ingest, store, report, segment, predict and merge."""
