"""Approximate nearest neighbour search over embeddings using collision-counting LSH."""
