"""Co-locate the features of adjacent lines so they can be aggregated without another shuffle.

A block is a bounded range of lines from one file, so large files are still distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabsmith.functions.sql import add_columns, aggregate

BLOCK_LINES = 2_048

# Spark map lookups are linear scans, so hash each block's weights into many small maps.
_BUCKET = "pmod(hash(key), 64)"


def aggregate_by_line(
    df: DataFrame, file_keys: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Aggregate to one row per file and ``line_no``, adding its ``block``. Each block is in one partition."""
    block_keys = [*file_keys, "block"]
    partitioned_df = add_columns(
        df, {"block": f"line_no DIV {BLOCK_LINES}"}
    ).repartition(*block_keys)
    return aggregate(partitioned_df, [*block_keys, "line_no"], **agg_exprs)


def predictions(
    examples_df: DataFrame,
    weights_df: DataFrame,
    file_keys: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the ``highest`` score and its ``output`` per line, and per ``model`` if the weights have one.

    ``examples_df`` holds materialized lines with ``inputs`` of ``key`` and ``value``. Weights are joined on
    ``key`` and any ``file_keys`` present in ``weights_df``. Each block receives only the weights it needs,
    so the input-weight products, which outnumber both inputs and weights, are summed locally.
    """
    block_keys = [*file_keys, "block"]
    weight_keys = [name for name in (*file_keys, "key") if name in weights_df.columns]
    model_keys = ["model"] if "model" in weights_df.columns else []

    weights_expr = (
        f"collect_list(struct({', '.join([*model_keys, 'output', 'weight'])}))"
    )
    input_keys_df = examples_df.selectExpr(
        *block_keys, "explode(inputs.key) AS key"
    ).distinct()
    matched_df = input_keys_df.join(
        aggregate(weights_df, weight_keys, own=weights_expr), weight_keys
    )
    matched_df = add_columns(matched_df.repartition(*block_keys), {"bucket": _BUCKET})
    buckets_df = aggregate(
        matched_df,
        [*block_keys, "bucket"],
        own="map_from_entries(collect_list(struct(key, own)))",
    )
    block_weights_df = aggregate(
        buckets_df,
        block_keys,
        weights="map_from_entries(collect_list(struct(bucket, own)))",
    )

    line_cols = [*block_keys, "line_no", *carried]
    # Force a sort-merge join: weight maps compress too well for Spark to estimate their broadcast size.
    joined_df = examples_df.join(block_weights_df.hint("merge"), block_keys).selectExpr(
        *line_cols, "weights", "inline(inputs)"
    )
    products_df = joined_df.selectExpr(
        *line_cols, "value", f"inline(weights[{_BUCKET}][key])"
    )
    scores_df = aggregate(
        products_df, [*line_cols, *model_keys, "output"], score="sum(weight * value)"
    )
    argmax_expr = "min_by(output, struct(-score, output))"
    return aggregate(
        scores_df, [*line_cols, *model_keys], highest="max(score)", output=argmax_expr
    ).drop("block")
