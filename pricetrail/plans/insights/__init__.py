"""Analyses beyond the dashboard: bargains, competition between sellers, price levels and catalogue overlap."""
