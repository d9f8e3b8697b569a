"""Machine learning models trained on the curated tables."""
