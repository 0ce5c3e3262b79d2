"""A recipe that encodes categorical and text columns as a single sparse vector of unbounded width."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from tabsmith.cluster import run_concurrently
from tabsmith.errors import InvalidRequestError
from tabsmith.functions.sparse import concat_sparse_blocks
from tabsmith.functions.sql import add_columns, literal, quoted, select_columns
from tabsmith.operators.encoding import ONE_HOT
from tabsmith.operators.imputation import ImputeCategorical, fit_mode_imputer
from tabsmith.operators.sparse import OneHotBlock, TermBlock
from tabsmith.operators.vocabulary import fit_vocabulary
from tabsmith.plans.recipe import TFIDF
from tabsmith.stats.categories import fit_codebooks


@dataclass(frozen=True)
class WideLayout:
    """A fitted :class:`WideRecipe` whose blocks are concatenated in order, starting at position 0."""

    fill: ImputeCategorical
    blocks: Sequence[OneHotBlock | TermBlock]

    def apply(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each row's ``keys``, vector ``width``, and the ``positions`` and ``weights`` of non-zero entries."""
        df = self.fill.apply(
            select_columns(df, [*keys, *(block.column for block in self.blocks)])
        )
        for block in self.blocks:
            df = block.apply(df)
        block_columns = [name for block in self.blocks for name in block.parents()]
        return add_columns(
            df, {"_entries": concat_sparse_blocks(df, block_columns)}
        ).selectExpr(
            *map(quoted, keys),
            f"{literal(sum(block.width for block in self.blocks))} AS width",
            "_entries.position AS positions",
            "_entries.weight AS weights",
        )

    def positions(self, spark: SparkSession) -> DataFrame:
        """Map each vector ``position`` to its ``source`` column and its category or term (``meaning``)."""
        offsets = accumulate((block.width for block in self.blocks), initial=0)
        block_dfs = (
            block.meanings(spark).selectExpr(
                f"position + {offset} AS position",
                f"{literal(block.column)} AS source",
                "meaning",
            )
            for block, offset in zip(self.blocks, offsets)
        )
        return reduce(DataFrame.union, block_dfs)


@dataclass(frozen=True)
class WideRecipe:
    """Per-column encoders and the minimum and maximum document frequency of terms, as fractions of rows."""

    encoders: Mapping[str, str]
    min_term_share: float = 0.001
    max_term_share: float = 0.999

    def __post_init__(self) -> None:
        if not self.encoders or set(self.encoders.values()) - {ONE_HOT, TFIDF}:
            raise InvalidRequestError(
                f"give each column one of the encoders {ONE_HOT} and {TFIDF}"
            )

    def fit(self, df: DataFrame) -> WideLayout:
        """Fit a mode imputer and codebooks for categorical columns, and a vocabulary for text columns."""
        text_columns = [
            name for name, encoder in self.encoders.items() if encoder == TFIDF
        ]
        categorical_columns = [
            name for name in self.encoders if name not in text_columns
        ]
        imputer, codebooks, blocks = run_concurrently(
            lambda: fit_mode_imputer(df, categorical_columns),
            lambda: fit_codebooks(df, categorical_columns),
            lambda: self._term_blocks(df, text_columns),
        )
        blocks |= {
            name: OneHotBlock(name, codebook) for name, codebook in codebooks.items()
        }
        return WideLayout(imputer, [blocks[name] for name in self.encoders])

    def _term_blocks(
        self, df: DataFrame, text_columns: Sequence[str]
    ) -> dict[str, TermBlock]:
        if not text_columns:
            return {}
        vocabulary = fit_vocabulary(
            df, text_columns, [(self.min_term_share, self.max_term_share)]
        )
        return {name: TermBlock.of(vocabulary, name) for name in text_columns}
