"""Datasets for the dashboard pages. Every report reads gold models, either materialized or computed on demand.

Reports take ``today``, the latest date with listings, as a literal so that their date filters are pushed down
to the scan and prune partitions.
"""
