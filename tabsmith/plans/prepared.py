"""Fitted preprocessing pipelines that track the lineage of each output feature."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import takewhile

from pyspark.sql import DataFrame

from tabsmith.cluster import map_concurrently
from tabsmith.errors import SchemaMismatchError
from tabsmith.functions.sql import quoted, select_columns, update_columns
from tabsmith.models.examples import Examples
from tabsmith.operators.splits import FOLD, default_fold_count, with_folds
from tabsmith.operators.step import Step
from tabsmith.operators.target import LABEL
from tabsmith.sources.tables import stage_to_parquet


@dataclass(frozen=True)
class Feature:
    """Metadata for a feature column: its data type, role (if known) and source input columns."""

    data_type: str
    role: str | None
    sources: Sequence[str]


@dataclass(frozen=True)
class Preparation(Step):
    """A fitted pipeline that transforms ``inputs`` (column names and types) into the training ``features``."""

    inputs: Mapping[str, str]
    steps: Sequence[Step]
    features: Mapping[str, Feature]

    @property
    def needs_batch(self) -> bool:
        return any(step.needs_batch for step in self.steps)

    def check_inputs(self, df: DataFrame) -> None:
        """Validate that all training columns are present and in order. Extra columns are allowed."""
        if missing_columns := [name for name in self.inputs if name not in df.columns]:
            raise SchemaMismatchError(
                f"the training columns {missing_columns} are absent"
            )
        if [name for name in df.columns if name in self.inputs] != list(self.inputs):
            raise SchemaMismatchError(
                f"the columns are not in their training order {list(self.inputs)}"
            )

    def apply(self, df: DataFrame) -> DataFrame:
        return self._checked(_apply_steps(self.steps, self._typed(df)))

    def _typed(self, df: DataFrame) -> DataFrame:
        """Cast inputs to their training types, as a reader may infer different ones (e.g. for empty columns)."""
        self.check_inputs(df)
        actual_types = dict(df.dtypes)
        casts = {
            name: dtype
            for name, dtype in self.inputs.items()
            if actual_types[name] != dtype
        }
        return update_columns(
            df,
            {
                name: f"try_cast({quoted(name)} AS {dtype})"
                for name, dtype in casts.items()
            },
        )

    def _checked(self, prepared_df: DataFrame) -> DataFrame:
        expected = [
            (name, feature.data_type) for name, feature in self.features.items()
        ]
        actual = [
            (name, dtype) for name, dtype in prepared_df.dtypes if name in self.features
        ]
        if actual != expected:
            raise SchemaMismatchError(
                f"the prepared columns {actual} differ from those of training, {expected}"
            )
        return prepared_df


def apply_preparations(
    preparations: Sequence[Preparation], df: DataFrame
) -> list[DataFrame]:
    """Apply pipelines fitted on the same table, computing their shared leading steps only once."""
    aligned_steps = zip(*(preparation.steps for preparation in preparations))
    shared_steps = [
        steps[0]
        for steps in takewhile(
            lambda steps: len(set(map(id, steps))) == 1, aligned_steps
        )
    ]
    df = stage_to_parquet(
        _apply_steps(shared_steps, preparations[0]._typed(df)), "stage"
    )
    return map_concurrently(
        lambda prep: prep._checked(_apply_steps(prep.steps[len(shared_steps) :], df)),
        preparations,
    )


def _apply_steps(steps: Sequence[Step], df: DataFrame) -> DataFrame:
    for step in steps:
        df = step.apply(df)
    return df


@dataclass(frozen=True)
class PreparedTable:
    """A training DataFrame and the preprocessing pipeline applied to it so far.

    ``rows`` contains the features, the ID column and, if present, ``_label`` and ``_fold``.
    """

    rows: DataFrame
    id_column: str
    preparation: Preparation
    class_count: int = 0

    @classmethod
    def start(
        cls,
        df: DataFrame,
        id_column: str,
        roles: Mapping[str, str | None],
        class_count: int = 0,
    ) -> PreparedTable:
        """Start an empty pipeline over the columns in ``roles``; a recipe infers any role set to ``None``."""
        inputs = {name: dtype for name, dtype in df.dtypes if name in roles}
        passthrough_columns = [
            name for name in (id_column, LABEL, FOLD) if name in df.columns
        ]
        features = {
            name: Feature(dtype, roles[name], [name]) for name, dtype in inputs.items()
        }
        return cls(
            select_columns(df, [*passthrough_columns, *inputs]),
            id_column,
            Preparation(inputs, [], features),
            class_count,
        )

    def names(self, *roles: str | None) -> list[str]:
        """Return the names of features with any of ``roles``, or of all features if none are given."""
        return [
            name
            for name, feature in self.preparation.features.items()
            if not roles or feature.role in roles
        ]

    def input_names(self, role: str) -> list[str]:
        """Return the names of input features with the given role, excluding derived features."""
        return [name for name in self.names(role) if name in self.preparation.inputs]

    def then(self, *steps: Step, role: str | None = None) -> PreparedTable:
        """Append and apply ``steps``. New columns get ``role``, defaulting to their first parent's role."""
        df, lineage = self.rows, dict(self.preparation.features)
        for step in steps:
            df = step.apply(df)
            for name, parents in step.parents().items():
                sources = dict.fromkeys(
                    source for parent in parents for source in lineage[parent].sources
                )
                lineage[name] = Feature(
                    "", role or lineage[parents[0]].role, list(sources)
                )
        features = {
            name: replace(lineage[name], data_type=dtype)
            for name, dtype in df.dtypes
            if name in lineage
        }
        preparation = Preparation(
            self.preparation.inputs, [*self.preparation.steps, *steps], features
        )
        return replace(self, rows=df, preparation=preparation)

    def with_roles(self, roles: Mapping[str, str]) -> PreparedTable:
        current_features = self.preparation.features
        features = {
            name: replace(feature, role=roles.get(name, feature.role))
            for name, feature in current_features.items()
        }
        return replace(self, preparation=replace(self.preparation, features=features))

    def in_folds(
        self, fold_count: int | None = None, row_count: int | None = None
    ) -> PreparedTable:
        """Assign rows to folds, stratified for classification. The default fold count depends on the row count."""
        fold_count = fold_count or default_fold_count(
            self.rows.count() if row_count is None else row_count
        )
        return replace(
            self,
            rows=with_folds(
                self.rows,
                self.id_column,
                fold_count,
                LABEL if self.class_count else None,
            ),
        )

    def materialized(self) -> PreparedTable:
        """Return a copy staged to Parquet, so later scans read only the columns they need."""
        return replace(self, rows=stage_to_parquet(self.rows, "stage"))

    def examples(self) -> Examples:
        return Examples.of_columns(
            self.rows, self.id_column, self.names(), self.class_count
        )
