"""Structured Streaming jobs: ingest uploads and scores, keep reports current."""
