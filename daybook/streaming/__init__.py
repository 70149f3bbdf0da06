"""Structured Streaming forms of ingest, conversion and submission reports."""
