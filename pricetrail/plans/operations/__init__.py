"""Ingestion monitoring: the run log, request volumes, source freshness and late-arriving data."""
