"""Statistical models of demand, customers and fees."""
