"""SQL expressions on numeric arrays, for models whose weights vary by row."""

from __future__ import annotations


def array_argmax(scores: str) -> str:
    """Return the 0-based index of an array's maximum, taking the first on ties."""
    return f"CAST(array_position({scores}, array_max({scores})) - 1 AS INT)"


def linear_predictor(weights: str, features: str) -> str:
    """Compute a linear predictor; ``weights`` holds one coefficient per feature, then the intercept."""
    products = f"zip_with({weights}, {features}, (w, x) -> w * coalesce(x, 1.0D))"
    return f"aggregate({products}, 0.0D, (sum, product) -> sum + product)"


def linear_predictors(weight_matrix: str, features: str) -> str:
    """Compute :func:`linear_predictor` for each row of ``weight_matrix``."""
    return f"transform({weight_matrix}, own -> {linear_predictor('own', features)})"


def softmax_probability(margin: str, margins: str) -> str:
    """Compute a class's softmax probability from its ``margin`` and the ``margins`` of all classes."""
    return (
        f"1 / aggregate({margins}, 0.0D, (sum, other) -> sum + exp(other - {margin}))"
    )
