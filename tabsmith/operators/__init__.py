"""Preprocessing steps. Each ``fit_*`` function fits on training data and returns a reusable transformation step."""
