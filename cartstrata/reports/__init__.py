"""Business reports on customers, sales, baskets and logistics."""
