"""Ingest downloaded archives into the raw layer."""
