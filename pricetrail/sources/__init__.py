"""Data sources and storage: input tables, API payloads, landing files and stored tables."""
