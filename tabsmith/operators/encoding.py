"""Binary, one-hot and ordinal encoding of categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabsmith.errors import InvalidRequestError
from tabsmith.functions.sql import literal, quoted, replace_columns
from tabsmith.functions.values import is_numeric
from tabsmith.operators.roles import is_free_text
from tabsmith.operators.step import Step
from tabsmith.stats.categories import Codebook, fit_codebooks, with_codes
from tabsmith.stats.profile import compute_adaptive_profiles

BINARY = "binary"
ONE_HOT = "one_hot"
ORDINAL = "ordinal"

_CODE_PREFIX = "_code_"


@dataclass(frozen=True)
class Encoder:
    """Builds the SQL expressions that encode one column from its category codes.

    Binary encodes the 1-based index in order of first appearance, most significant bit first. One-hot
    has one position per category in sorted order. Both encode missing and unseen values as all zeros.
    Ordinal uses the sorted rank, and maps missing and unseen values to the rank of the training mode.
    """

    kind: str
    codebook: Codebook

    @property
    def width(self) -> int:
        """The number of output features."""
        if self.kind == BINARY:
            return self.codebook.size.bit_length()
        return self.codebook.size if self.kind == ONE_HOT else 1

    def features(self, name: str, code_expr: str) -> dict[str, str]:
        """Return the SQL expression for each output feature, keyed by feature name."""
        if self.kind == ORDINAL:
            return {f"{name}_enc": self.packed(code_expr)}
        return {
            f"{name}_enc_{index}": self._digit(code_expr, index)
            for index in range(self.width)
        }

    def packed(self, code_expr: str) -> str:
        """Return a single SQL expression: the ordinal rank, or an array of all encoded bits."""
        if self.kind == ORDINAL:
            return f"coalesce({code_expr}, {literal(self.codebook.mode_code)})"
        if self.kind == BINARY:
            return f"CAST(array({', '.join(self.features('', code_expr).values())}) AS ARRAY<INT>)"
        left_pad = f"array_repeat(0, CAST({code_expr} AS INT))"
        right_pad = f"array_repeat(0, {self.width - 1} - CAST({code_expr} AS INT))"
        return f"IF({code_expr} IS NULL, array_repeat(0, {self.width}), concat({left_pad}, array(1), {right_pad}))"

    def entries(self, name: str, code_expr: str) -> list[tuple[str, str]]:
        """Return (name, value) SQL expressions for each feature that can be non-zero in a row."""
        if self.kind == ONE_HOT:
            return [
                (
                    f"concat({literal(f'{name}_enc_')}, {code_expr})",
                    f"IF({code_expr} IS NULL, 0, 1)",
                )
            ]
        return [
            (literal(feature), expr)
            for feature, expr in self.features(name, code_expr).items()
        ]

    def _digit(self, code_expr: str, index: int) -> str:
        if self.kind == ONE_HOT:
            return f"IF({code_expr} = {index}, 1, 0)"
        return f"IF(bit_get({code_expr} + 1, {self.width - 1 - index}) = 1, 1, 0)"


@dataclass(frozen=True)
class EncodeCategories(Step):
    """Replaces each column with ``<column>_enc`` (ordinal) or one ``<column>_enc_<i>`` per bit."""

    encoders: Mapping[str, Encoder]

    @property
    def needs_batch(self) -> bool:
        return any(encoder.codebook.needs_shuffle for encoder in self.encoders.values())

    def apply(self, df: DataFrame) -> DataFrame:
        return self._replaced(df, self._features())

    def parents(self) -> Mapping[str, Sequence[str]]:
        return {
            feature: [name]
            for name, features in self._features().items()
            for feature in features
        }

    def packed(self, df: DataFrame) -> DataFrame:
        """Replace each column with a single ``<column>_enc`` column, an array unless it is ordinal."""
        packed_exprs = {
            name: {f"{name}_enc": encoder.packed(_code(name))}
            for name, encoder in self.encoders.items()
        }
        return self._replaced(df, packed_exprs)

    def sparse(
        self, df: DataFrame, id_column: str, unchanged: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per id and non-zero ``feature``, which stays cheap at high cardinality."""
        entries = [(literal(name), quoted(name)) for name in unchanged]
        for name, encoder in self.encoders.items():
            entries += encoder.entries(name, _code(name))
        structs = ", ".join(
            f"struct({name} AS feature, {value} AS value)" for name, value in entries
        )
        unpivoted_df = self._coded(df).selectExpr(
            quoted(id_column), f"inline(array({structs}))"
        )
        return unpivoted_df.filter("value != 0")

    def _features(self) -> dict[str, dict[str, str]]:
        return {
            name: encoder.features(name, _code(name))
            for name, encoder in self.encoders.items()
        }

    def _coded(self, df: DataFrame) -> DataFrame:
        codebooks = {name: encoder.codebook for name, encoder in self.encoders.items()}
        return with_codes(
            df, codebooks, {name: _CODE_PREFIX + name for name in codebooks}
        )

    def _replaced(
        self, df: DataFrame, features: dict[str, dict[str, str]]
    ) -> DataFrame:
        code_columns_to_drop = {_CODE_PREFIX + name: {} for name in self.encoders}
        return replace_columns(self._coded(df), features | code_columns_to_drop)


def fit_encoders(
    df: DataFrame, kinds: Mapping[str, str], id_column: str
) -> EncodeCategories:
    """Fit an encoder for each column in ``kinds``; ``id_column`` defines the order of first appearance."""
    if unknown_kinds := set(kinds.values()) - {BINARY, ONE_HOT, ORDINAL}:
        raise InvalidRequestError(f"unknown encoders {sorted(unknown_kinds)}")
    binary_columns = [name for name, kind in kinds.items() if kind == BINARY]
    codebooks = fit_codebooks(
        df, list(kinds), binary_columns, id_column if binary_columns else None
    )
    return EncodeCategories(
        {name: Encoder(kind, codebooks[name]) for name, kind in kinds.items()}
    )


def choose_encoders(
    df: DataFrame,
    columns: Sequence[str],
    numbers: str | None,
    labels: str,
    free_text: str,
) -> dict[str, str]:
    """Select each categorical column's encoder based on whether it holds numbers, labels or free text.

    If ``numbers`` is None, numeric columns are omitted and pass through unchanged.
    """
    non_numeric_columns = [name for name in columns if not is_numeric(df.schema[name])]
    profiles = compute_adaptive_profiles(
        df, non_numeric_columns, lambda _, profile: is_free_text(profile)
    )
    kinds = dict.fromkeys(columns, numbers)
    kinds |= {
        name: free_text if is_free_text(profile) else labels
        for name, profile in profiles.items()
    }
    return {name: kind for name, kind in kinds.items() if kind}


def _code(name: str) -> str:
    return quoted(_CODE_PREFIX + name)
