"""Historical analysis: point-in-time prices and change history for listings, products and rankings."""
