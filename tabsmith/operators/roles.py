"""Column role inference: categorical, continuous or free text."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql.types import StructField

from tabsmith.functions.values import is_numeric
from tabsmith.stats.profile import Profile

CATEGORICAL = "categorical"
CONTINUOUS = "continuous"
# A single bit of a binary or one-hot encoding.
DIGIT = "digit"
# Multiple one-hot or TF-IDF features stored in one column.
SPARSE = "sparse"

# Minimum distinct count and distinct-to-row ratio for a numeric column to be continuous.
MIN_CONTINUOUS_VALUES = 5
MIN_CONTINUOUS_RATIO = Fraction(2, 1000)
# String columns above this distinct-to-row ratio are treated as free text rather than labels.
FREE_TEXT_RATIO = Fraction(1, 10)


def is_continuous(profile: Profile) -> bool:
    """Return whether a numeric column's cardinality is high enough to treat it as continuous."""
    return profile.distinct >= max(
        MIN_CONTINUOUS_VALUES, MIN_CONTINUOUS_RATIO * profile.rows
    )


def infer_role(field: StructField, profile: Profile) -> str:
    return CONTINUOUS if is_numeric(field) and is_continuous(profile) else CATEGORICAL


def is_free_text(profile: Profile) -> bool:
    """Return whether a string column's cardinality is high enough to treat it as free text."""
    return profile.distinct > FREE_TEXT_RATIO * profile.rows
