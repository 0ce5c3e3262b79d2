"""Target column validation, task inference and label encoding."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabsmith.errors import InvalidRequestError, InvalidTargetError, UnknownClassesError
from tabsmith.functions.parsing import parse_number
from tabsmith.functions.sql import add_columns, quoted
from tabsmith.functions.values import to_finite_double, is_numeric, is_text
from tabsmith.operators.conversion import MAX_FAILURE_RATIO
from tabsmith.operators.roles import is_continuous
from tabsmith.stats.categories import Codebook, fit_codebooks, with_codes, with_values
from tabsmith.stats.profile import compute_adaptive_profiles

CLASSIFICATION = "classification"
REGRESSION = "regression"
LABEL = "_label"


@dataclass(frozen=True)
class Target:
    """A target column and, for classification, its ``classes`` in ascending order."""

    column: str
    data_type: str = "double"
    classes: Codebook | None = None

    @property
    def task(self) -> str:
        return CLASSIFICATION if self.classes else REGRESSION

    @property
    def class_count(self) -> int:
        """The number of classes; 0 for regression."""
        if self.classes and not self.classes.size:
            raise InvalidTargetError(f"{self.column} has no class to learn")
        return self.classes.size if self.classes else 0

    def with_label(self, df: DataFrame) -> DataFrame:
        """Add ``_label``: the numeric target or class code, or null for a missing or unknown value."""
        if self.classes:
            return with_codes(df, {self.column: self.classes}, {self.column: LABEL})
        return add_columns(df, {LABEL: _as_number(df, self.column)})

    def with_decoded(
        self, df: DataFrame, label_expr: str, output_column: str
    ) -> DataFrame:
        """Decode ``label_expr`` to the original target value and add it as ``output_column``."""
        if not self.classes:
            return add_columns(df, {output_column: label_expr})
        decoded_df = with_values(
            add_columns(df, {"_code": label_expr}),
            {"_code": self.classes},
            {"_code": "_class"},
        )
        typed_df = add_columns(
            decoded_df, {output_column: f"CAST(_class AS {self.data_type})"}
        )
        return typed_df.drop("_code", "_class")

    def split_known(
        self, df: DataFrame, strict: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split labelled rows from those with a missing or unknown target, which raise if ``strict``."""
        labelled_df = self.with_label(df)
        unknown_df = labelled_df.filter(f"{LABEL} IS NULL").drop(LABEL)
        if strict and (unknown_count := unknown_df.count()):
            raise UnknownClassesError(
                f"{unknown_count} rows have a missing or unknown {self.column}"
            )
        return labelled_df.filter(f"{LABEL} IS NOT NULL"), unknown_df


def fit_class_target(df: DataFrame, name: str) -> Target:
    """Fit a classification target without validating the column."""
    return Target(name, dict(df.dtypes)[name], fit_codebooks(df, [name])[name])


def fit_target(df: DataFrame, name: str, task: str | None = None) -> Target:
    """Validate the target column and infer the task if it is not given.

    High-cardinality numeric targets imply regression, including numeric strings with a few parse
    failures. Anything else implies classification.
    """
    if task not in (None, CLASSIFICATION, REGRESSION):
        raise InvalidRequestError(f"unknown task {task!r}")
    if name not in df.columns:
        raise InvalidTargetError(f"there is no column {name}")
    target_df = df.selectExpr(
        f"{quoted(name)} AS value", f"{_as_number(df, name)} AS number"
    )
    profiles = compute_adaptive_profiles(
        target_df,
        target_df.columns,
        lambda column, profile: column == "number" and is_continuous(profile),
    )
    raw_profile = profiles["value"]
    numeric_profile = profiles["number"]
    if raw_profile.missing:
        raise InvalidTargetError(f"{name} is missing in {raw_profile.missing} rows")
    is_numeric_target = (
        numeric_profile.missing < MAX_FAILURE_RATIO * numeric_profile.rows
    )
    if task == REGRESSION and not is_numeric_target:
        raise InvalidTargetError(f"{name} must hold numbers for regression")
    if (
        task == REGRESSION
        or task is None
        and is_numeric_target
        and is_continuous(numeric_profile)
    ):
        return Target(name)
    return fit_class_target(df, name)


def _as_number(df: DataFrame, name: str) -> str:
    if is_text(df.schema[name]):
        return parse_number(quoted(name))
    return (
        to_finite_double(name)
        if is_numeric(df.schema[name])
        else "CAST(NULL AS DOUBLE)"
    )
