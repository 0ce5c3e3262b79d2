"""Type checks, missing-value handling and comparison keys for columns of any type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tabsmith.functions.sql import quoted, update_columns

# All values are cast to one of these three slot types for grouping, sorting and storage.
SLOT_TYPES = {"whole": "bigint", "real": "double", "text": "string"}


def is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def is_integer(field: StructField) -> bool:
    return isinstance(field.dataType, IntegralType)


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (FloatType, DoubleType))


def is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def is_boolean(field: StructField) -> bool:
    return isinstance(field.dataType, BooleanType)


def is_temporal(field: StructField) -> bool:
    return isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType))


def is_scalar(field: StructField) -> bool:
    """Check whether the column has a scalar type supported by preprocessing recipes."""
    return (
        is_numeric(field) or is_text(field) or is_boolean(field) or is_temporal(field)
    )


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite floating-point values with null."""
    return f"IF(abs({value}) < CAST('inf' AS DOUBLE), {value}, NULL)"


def to_finite_double(name: str) -> str:
    """Cast a numeric column to double, replacing non-finite values with null."""
    return finite_or_null(f"CAST({quoted(name)} AS DOUBLE)")


def present(field: StructField) -> str:
    """Normalize missing values to null for a column of any type. Empty strings are not considered missing."""
    return (
        finite_or_null(quoted(field.name)) if is_floating(field) else quoted(field.name)
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    return update_columns(
        df, {field.name: present(field) for field in df.schema if is_floating(field)}
    )


def get_value_slot(field: StructField) -> str:
    """Return the column's key in :data:`SLOT_TYPES`. Dates and booleans sort correctly as strings."""
    return "whole" if is_integer(field) else "real" if is_numeric(field) else "text"


def category_key(field: StructField) -> str:
    """Cast the column to its slot type as a grouping key: equal keys mean equal values, null means missing."""
    slot = get_value_slot(field)
    if slot == "real":
        # Adding zero turns -0.0 into 0.0.
        return f"({to_finite_double(field.name)} + 0.0D)"
    return f"CAST({quoted(field.name)} AS {SLOT_TYPES[slot]})"


def fingerprint(field: StructField) -> str:
    """Compute a 64-bit hash of the column's value, or null if the value is missing."""
    return f"IF({present(field)} IS NULL, NULL, xxhash64({quoted(field.name)}))"
