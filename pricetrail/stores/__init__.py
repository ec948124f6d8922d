"""Stored tables and their update logic. All updates are idempotent."""
