"""Tests for distributed statistics, with limits lowered so small inputs exercise large-data code paths."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id
from pytest import approx

from tabsmith.stats import moments, profile
from tabsmith.stats.categories import (
    MAX_INLINE_CATEGORIES,
    fit_codebooks,
    with_codes,
    with_values,
)
from tabsmith.stats.lookup import Lookup
from tabsmith.stats.profile import (
    Profile,
    compute_adaptive_profiles,
    exact_profiles,
    sketched_profiles,
)
from tabsmith.stats.quantiles import exact_quantiles, histograms
from tabsmith.stats.ranking import with_row_number, with_running_aggregates
from tabsmith.stats.summary import summarize
from tests.brute_force import local, get_physical_plan, values


@pytest.fixture
def random():
    return np.random.default_rng(7)


def test_quantiles_are_exact_for_edge_case_distributions(spark, random):
    pdf = pd.DataFrame(
        {
            "far_from_zero": 1e9 + random.random(9001),
            "hot_value": np.where(
                random.random(9001) < 0.4, 2.5, random.normal(2.5, 1e-6, 9001)
            ),
            "all_magnitudes": random.choice([-1, 0, 1], 9001)
            * 10.0 ** random.uniform(-300, 300, 9001),
            "gaps": np.where(
                random.random(9001) < 0.5, np.nan, random.normal(size=9001)
            ),
            "valueless": np.inf,
        }
    )
    probabilities = [0.0, 0.25, 0.5, 0.75, 1.0]
    result = exact_quantiles(
        spark.createDataFrame(pdf).repartition(3), list(pdf), probabilities
    )
    assert result == {
        name: approx(np.nanquantile(pdf[name], probabilities).tolist(), rel=1e-15)
        for name in list(pdf)[:-1]
    }


def test_histograms_refine_until_target_rank_is_isolated(spark, random):
    samples = 5 + random.random(3000) / 1000
    df = spark.createDataFrame(pd.DataFrame({"x": samples}))
    histogram = histograms(df, ["x"], lambda count: ([1234], 0), max_parts=16)["x"]
    assert histogram.count == 3000
    assert len(histogram.counts) < 70
    assert histogram.lows[histogram.buckets_of([1234])] == np.sort(samples)[1234]


def test_mean_of_constant_column_is_exact(frame):
    summary = summarize(
        frame("x double", [(0.1,)] * 7 + [(None,), (float("nan"),)]), ["x"]
    )["x"]
    assert (summary.rows, summary.count, summary.mean, summary.varies) == (
        9,
        7,
        0.1,
        False,
    )


@pytest.mark.parametrize("profiles", [exact_profiles, sketched_profiles])
def test_profiles_compare_numbers_by_value_and_strings_exactly(frame, profiles):
    df = frame(
        "x double, n bigint, t string",
        [(0.0, 2**60, ""), (-0.0, 2**60 + 1, " "), (float("inf"), None, None)],
    )
    assert profiles(df, df.columns) == {
        "x": Profile(3, 1, 1),
        "n": Profile(3, 1, 2),
        "t": Profile(3, 1, 2),
    }
    assert profiles(df.limit(0), ["x"]) == {"x": Profile()}


def test_adaptive_profiles_use_exact_counts_near_threshold(spark):
    df = spark.range(100_000).selectExpr("id AS unique", "greatest(id, 1) AS nearly")
    result = compute_adaptive_profiles(
        df, df.columns, lambda _, profile: profile.distinct == profile.rows
    )
    assert [profile.distinct for profile in result.values()] == [100_000, 99_999]


def test_row_numbers_are_consecutive_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = with_row_number(spark.range(500), [desc("id")], "number")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert values(numbered_df, "number") == list(range(499, -1, -1))


def test_running_aggregates_accumulate_across_blocks(spark, random):
    pdf = pd.DataFrame(
        {
            "id": range(200),
            "key": random.choice(["hot", "hot", "cold", None], 200),
            "x": random.integers(0, 99, 200),
        }
    )
    aggregates = {"total": (F.sum, col("x")), "peak": (F.max, col("x"))}
    result = local(
        with_running_aggregates(
            spark.createDataFrame(pdf), ["key"], "id", aggregates, block_rows=7
        ),
        "id",
    )
    by_key = pdf.groupby("key", dropna=False).x
    assert result.total.tolist() == by_key.cumsum().tolist()
    assert result.peak.tolist() == by_key.cummax().tolist()


def test_small_lookup_uses_broadcast_join(spark):
    lookup = Lookup.of(spark.range(5).selectExpr("id AS key", "-id AS value"), ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup.join(spark.range(10**9).selectExpr("id AS key"))
    )


def test_large_lookup_salts_skewed_and_null_keys(spark, without_broadcasts):
    df = spark.range(3000).selectExpr(
        "id", "CAST(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS INT) AS key"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lookup_df = spark.range(1500).selectExpr("id AS key", "-id AS value")
        joined_df = Lookup.of(lookup_df, ["key"]).join(df)
        result = local(joined_df.withColumn("task", spark_partition_id()), "id")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(result) == 3000
    assert result.value.equals(-result.key.where(result.key < 1500))
    assert result.task[result.key == 7].nunique() > 1
    assert result.task[result.key.isna()].nunique() > 1


def test_large_lookup_salts_duplicate_rows_and_supports_map_columns(
    spark, without_broadcasts
):
    df = spark.range(0, 3000, 1, 30).selectExpr("7L AS key", "map(1, 2) AS extra")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = Lookup.of(spark.range(10).selectExpr("id AS key"), ["key"]).join(
            df, "inner"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) <= 1500


@pytest.mark.parametrize("size", [5, MAX_INLINE_CATEGORIES + 5])
def test_codebooks_encode_and_decode_categories(frame, size):
    train_df = frame(
        "id int, sorted bigint, seen string",
        [(n, -n, f"v{-n}") for n in [*range(size), 3]],
    )
    codebooks = fit_codebooks(
        train_df, ["sorted", "seen"], by_appearance=["seen"], id_column="id"
    )
    assert (codebooks["sorted"].table is None) == (size <= MAX_INLINE_CATEGORIES)
    assert [codebook.mode_code for codebook in codebooks.values()] == [size - 4, 3]

    test_df = frame(
        "id int, sorted bigint, seen string",
        [(0, 0, "v-2"), (1, 99, "V-2"), (2, None, None)],
    )
    encoded_df = with_codes(test_df, codebooks, {"sorted": "a", "seen": "b"})
    decoded_df = with_values(
        encoded_df, {"b": codebooks["seen"]}, {"b": "back"}
    ).selectExpr("id", "struct(a, b, back) AS all")
    assert values(decoded_df, "all") == [
        (size - 1, 2, "v-2"),
        (None, None, None),
        (None, None, None),
    ]


def test_moments_merge_exactly_in_two_stages(spark, random, monkeypatch):
    monkeypatch.setattr(moments, "_DIRECT_MERGE_SLOTS", 0)
    pdf = pd.DataFrame(
        {
            "a": 1e9 + random.normal(size=300),
            "b": random.normal(size=300),
            "c": 0.1,
            "fold": np.arange(300) % 3,
        }
    )
    df = spark.createDataFrame(pdf).repartition(5)
    fold_moments = moments.moments_by_fold(
        df, moments.vector_of(["a", "b", "c"]), col("fold")
    )
    train_moments = moments.merged(fold_moments, without=1)
    expected = pdf[pdf.fold != 1]
    assert train_moments.count == 200
    assert not train_moments.scatter[2].any()
    assert train_moments.scatter[:2, :2] == approx(
        np.cov(expected.a, expected.b) * 199, abs=1e-4
    )
    assert moments.moments(df.where("fold < 0"), moments.vector_of(["a"])) is None


def test_wide_table_is_profiled_in_column_batches(spark, monkeypatch):
    batch_sizes = []
    original_typed_cells = profile.typed_cells

    def spy_typed_cells(df, columns):
        batch_sizes.append(len(columns))
        return original_typed_cells(df, columns)

    monkeypatch.setattr(profile, "typed_cells", spy_typed_cells)
    df = spark.range(0, 60, 1, 1).selectExpr(
        *(f"id % {n} AS c{n}" for n in range(1, 11))
    )
    result = exact_profiles(df, df.columns)
    assert list(result.items()) == [(f"c{n}", Profile(60, 0, n)) for n in range(1, 11)]
    assert sum(batch_sizes) == 10 and max(batch_sizes) <= 4
