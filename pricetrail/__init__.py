"""Marketplace price history on Apache Spark: from raw API responses to versioned prices and reports."""
