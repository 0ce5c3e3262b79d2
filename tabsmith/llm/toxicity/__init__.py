"""Toxicity scoring with gradient-boosted trees on a small set of dense features."""
