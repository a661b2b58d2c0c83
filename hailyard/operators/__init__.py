"""Operators: ingest, cleaning, star building, reports and integrity checks."""
