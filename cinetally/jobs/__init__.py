"""Batch jobs that ingest source files and keep stored tables up to date."""
