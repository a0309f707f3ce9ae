"""Ingest, parse and merge JSON delivery records."""
