"""Near-duplicate document detection using SimHash fingerprints and a Gray-order index."""
