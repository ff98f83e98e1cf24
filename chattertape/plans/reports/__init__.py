"""Analytics reports: dashboards, digests, trends, prices and the symbol network."""
