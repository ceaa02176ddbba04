"""Batch jobs that write tables and publish files: ingestion, build, extracts, bundle and review."""
