"""Type inference and conversion for dates and numbers stored in integer and string columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tabsmith.errors import SchemaMismatchError
from tabsmith.functions import parsing
from tabsmith.functions.sql import quoted, update_columns
from tabsmith.functions.values import is_boolean, is_integer, is_text
from tabsmith.operators.step import Step

# A conversion is accepted if the fraction of non-null values that fail to parse is below this.
MAX_FAILURE_RATIO = Fraction(1, 20)

_RESULT_TYPES = {
    "boolean": "int",
    "date": "date",
    "loose_date": "date",
    "timestamp": "date",
    "compact_date": "date",
    "number": "double",
    "comma_number": "double",
    "cleaned_number": "double",
    "integer": "bigint",
    "text": "string",
}


@dataclass(frozen=True)
class Conversion:
    """A column's type conversion, with its non-null and parse failure counts from training."""

    kind: str
    date_format: str | None = None
    present_count: int = 0
    failed_count: int = 0

    @property
    def data_type(self) -> str:
        return _RESULT_TYPES[self.kind]

    def of(self, value_expr: str) -> str:
        string_expr = f"CAST({value_expr} AS STRING)"
        match self.kind:
            case "boolean":
                return parsing.bool_to_int(value_expr)
            case "date":
                return parsing.parse_separated_date(string_expr)
            case "loose_date" | "timestamp":
                return parsing.parse_loose_date(
                    string_expr, any_time=self.kind == "timestamp"
                )
            case "compact_date":
                return parsing.parse_date(string_expr, self.date_format)
            case "number":
                return parsing.parse_number(string_expr)
            case "comma_number":
                return parsing.parse_comma_number(string_expr)
            case "cleaned_number":
                return parsing.parse_cleaned_number(string_expr)
            case "integer":
                return f"try_cast({value_expr} AS BIGINT)"
        return value_expr


# Conversions to try, in priority order. Integer columns are only tried as compact dates.
CANDIDATE_CONVERSIONS = (
    Conversion("date"),
    *(
        Conversion("compact_date", date_format)
        for date_format in parsing.COMPACT_DATE_FORMATS
    ),
    Conversion("number"),
    Conversion("comma_number"),
)
# Additional conversions for human-readable formats.
LOOSE_DATE = Conversion("loose_date")
TIMESTAMP = Conversion("timestamp")
CLEANED_NUMBER = Conversion("cleaned_number")


@dataclass(frozen=True)
class ConvertTypes(Step):
    """Applies fitted conversions. Unparseable values become null, regardless of the failure rate."""

    conversions: Mapping[str, Conversion]

    def apply(self, df: DataFrame) -> DataFrame:
        converted_df = update_columns(
            df,
            {
                name: conversion.of(quoted(name))
                for name, conversion in self.conversions.items()
            },
        )
        dtypes = dict(converted_df.dtypes)
        for name, conversion in self.conversions.items():
            if dtypes.get(name) != conversion.data_type:
                raise SchemaMismatchError(
                    f"{name} should be {conversion.data_type} but is {dtypes.get(name, 'absent')}"
                )
        return converted_df


def fit_conversions(
    df: DataFrame,
    columns: Sequence[str],
    candidates: Sequence[Conversion] = CANDIDATE_CONVERSIONS,
) -> ConvertTypes:
    """Infer conversions for boolean, integer and string columns, testing all candidates in one full scan."""
    fields = [df.schema[name] for name in columns]
    fields = [
        field
        for field in fields
        if is_boolean(field) or is_integer(field) or is_text(field)
    ]
    if not fields:
        return ConvertTypes({})
    string_exprs = ", ".join(
        f"CAST({quoted(field.name)} AS STRING)" for field in fields
    )
    unpivoted_df = df.selectExpr(
        f"posexplode(array({string_exprs})) AS (position, text)"
    )
    count_exprs = (expr(f"count({candidate.of('text')})") for candidate in candidates)
    counts = {
        row[0]: row[1:]
        for row in unpivoted_df.groupBy("position")
        .agg(count("text"), *count_exprs)
        .collect()
    }

    conversions = {}
    for position, field in enumerate(fields):
        non_null_count, *parsed_counts = counts.get(position, [0])
        accepted = (
            replace(
                candidate,
                present_count=non_null_count,
                failed_count=non_null_count - parsed_count,
            )
            for candidate, parsed_count in zip(candidates, parsed_counts)
            if (is_text(field) or candidate.kind == "compact_date")
            and non_null_count - parsed_count < MAX_FAILURE_RATIO * non_null_count
        )
        default_kind = (
            "boolean"
            if is_boolean(field)
            else "integer" if is_integer(field) else "text"
        )
        conversions[field.name] = next(
            accepted, Conversion(default_kind, present_count=non_null_count)
        )
    return ConvertTypes(conversions)
