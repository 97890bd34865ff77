"""The in-house product catalog, which provides SKU names and prices for both order systems."""
