"""Graph analyses: duplicate movie detection and the co-star network."""
