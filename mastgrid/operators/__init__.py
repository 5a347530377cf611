"""Reusable DataFrame operators: spatial joins, searches, ordered operations and table preparation."""
