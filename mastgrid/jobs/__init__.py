"""Idempotent batch jobs that load, merge and export data."""
