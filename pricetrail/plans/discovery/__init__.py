"""Select products to track based on watchlist pins and searches."""
