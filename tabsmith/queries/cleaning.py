"""Data profiling and cleaning jobs."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tabsmith.cluster import (
    map_concurrently,
    get_output_dir,
    create_small_df,
    run_concurrently,
)
from tabsmith.functions.sql import constant, literal, quoted, replace_columns
from tabsmith.operators.cleaning import (
    DUPLICATE_COUNT,
    DropColumns,
    MissingIndicators,
    classify_column,
    constant_columns,
    distinct_rows,
    sparse_columns,
)
from tabsmith.operators.conversion import (
    CLEANED_NUMBER,
    LOOSE_DATE,
    Conversion,
    ConvertTypes,
    fit_conversions,
)
from tabsmith.operators.dates import fit_date_features
from tabsmith.operators.imputation import fit_median_fill, fit_mode_imputer
from tabsmith.operators.roles import infer_role
from tabsmith.operators.target import LABEL, fit_class_target
from tabsmith.plans.prepared import PreparedTable
from tabsmith.queries.inputs import (
    CLAIM_TARGETS,
    ID,
    SENSORS,
    save_and_reload,
    score_claims,
    sensor_runs,
    table,
    train_claims,
    get_train_split,
)
from tabsmith.sources.state import save_state
from tabsmith.sources.tables import write_report, write_table
from tabsmith.stats.cells import unpivot_features
from tabsmith.stats.profile import exact_profiles, sketched_profiles

CLAIM_CONVERSIONS = {
    "police_report": Conversion("boolean"),
    "policy_start": Conversion("compact_date", "yyyyMMdd"),
    "renewal_day": Conversion("compact_date", "ddMMyyyy"),
    "incident_date": Conversion("date"),
    "premium": Conversion("number"),
    "deductible": Conversion("comma_number"),
}


def drop_useless_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each claims column and write the claims without constant, identifier or sparse columns."""
    claims_df = train_claims(spark, data_dir, spread=True)
    output_dir = get_output_dir(spark, "useful-columns")
    profiles = exact_profiles(claims_df, claims_df.columns)
    decisions = {
        name: (
            "target"
            if name in CLAIM_TARGETS
            else classify_column(claims_df.schema[name], profile)
        )
        for name, profile in profiles.items()
    }
    step = DropColumns(
        [
            name
            for name, decision in decisions.items()
            if decision not in ("target", "keep")
        ]
    )
    save_state(spark, step, f"{output_dir}/state")
    write_table(step.apply(claims_df), f"{output_dir}/claims")
    records = (
        (name, position, profile.distinct, profile.missing, decisions[name])
        for position, (name, profile) in enumerate(profiles.items(), start=1)
    )
    return create_small_df(
        spark,
        records,
        "column_name string, column_no int, distinct_count bigint, missing_count bigint, verdict string",
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate claims, ignoring the ID and constant columns and keeping the first row of each group."""
    claims_df = train_claims(spark, data_dir)
    output_dir = get_output_dir(spark, "distinct-rows")
    non_constant_df = DropColumns(
        constant_columns(claims_df, claims_df.drop(ID).columns)
    ).apply(claims_df)
    deduplicated_df = write_table(
        distinct_rows(non_constant_df, ID), f"{output_dir}/claims"
    )
    counts_df = deduplicated_df.selectExpr(ID, f"{DUPLICATE_COUNT} AS copies")
    rows_removed_expr = "coalesce(sum(copies - 1), 0) AS rows_removed"
    write_report(
        counts_df.selectExpr("count(*) AS rows_kept", rows_removed_expr),
        f"{output_dir}/report",
    )
    return counts_df


def sparse_column_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace columns that were sparse in training with missing-value indicators in the scoring claims."""
    claims_df = train_claims(spark, data_dir)
    step = MissingIndicators(sparse_columns(claims_df, claims_df.columns))
    indicators_df = step.apply(score_claims(spark, data_dir))
    written_df = write_table(indicators_df, get_output_dir(spark, "indicators"))
    positions = {
        name: claims_df.columns.index(source) + 1
        for name, (source,) in step.parents().items()
    }
    column_no_expr = f"{constant(positions, 'map<string,int>')}[feature] AS column_no"
    unpivoted_df = unpivot_features(written_df, ID, list(positions))
    return unpivoted_df.selectExpr(ID, "feature", column_no_expr, "CAST(value AS INT)")


def drop_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute sensor readings, extract date parts, and drop features that are constant in the training split."""
    runs_df = sensor_runs(spark, data_dir, spread=True)
    train_df = get_train_split(runs_df)
    median_imputer, mode_imputer = run_concurrently(
        lambda: fit_median_fill(train_df, SENSORS),
        lambda: fit_mode_imputer(train_df, ["started_at"]),
    )
    date_parts = {
        f"started_at_{part}": f"{part}(started_at)" for part in ("year", "month", "day")
    }
    features_df = replace_columns(
        mode_imputer.apply(median_imputer.apply(runs_df)), {"started_at": date_parts}
    )
    profiles = exact_profiles(get_train_split(features_df), [*SENSORS, *date_parts])
    step = DropColumns(
        [name for name, profile in profiles.items() if profile.distinct == 1]
    )
    write_table(step.apply(features_df), get_output_dir(spark, "varying-features"))
    records = (
        (name, profile.distinct, name in step.columns)
        for name, profile in profiles.items()
    )
    return create_small_df(
        spark, records, "feature string, distinct_count bigint, dropped boolean"
    )


def filter_unknown_classes(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Label-encode the scoring claims' outcomes, quarantining rows with classes unseen in training."""
    target = fit_class_target(train_claims(spark, data_dir), "outcome")
    output_dir = get_output_dir(spark, "unknown-classes")
    known_df, unknown_df = target.split_known(score_claims(spark, data_dir), strict)
    quarantined_df = write_table(unknown_df.select(ID, "outcome"), f"{output_dir}/rows")
    write_report(
        quarantined_df.selectExpr("count(*) AS unknown_rows"), f"{output_dir}/report"
    )
    return known_df.selectExpr(
        ID, "batch_no", "outcome", f"CAST({LABEL} AS INT) AS outcome_enc_target"
    )


def detect_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer date and numeric types for integer and string columns, and write the converted claims."""
    claims_df = train_claims(spark, data_dir, spread=True)
    output_dir = get_output_dir(spark, "column-types")
    step = fit_conversions(
        claims_df,
        [name for name in claims_df.columns if name not in (ID, *CLAIM_TARGETS)],
    )
    save_state(spark, step, f"{output_dir}/state")
    write_table(step.apply(claims_df), f"{output_dir}/claims")
    records = (
        (
            name,
            conversion.kind,
            conversion.date_format,
            conversion.present_count,
            conversion.failed_count,
        )
        for name, conversion in step.conversions.items()
    )
    schema = (
        "column_name string, conversion string, date_format string, present_count bigint,"
        " failed_count bigint"
    )
    return create_small_df(spark, records, schema)


def convert_scoring_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved type conversions to the scoring claims; values that fail to convert become null."""
    step = save_and_reload(
        spark, ConvertTypes(CLAIM_CONVERSIONS), get_output_dir(spark, "conversions")
    )
    return step.apply(score_claims(spark, data_dir).select(ID, *CLAIM_CONVERSIONS))


def formatted_text_features(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit conversions for human-formatted dates and amounts, and apply them to the scoring data.

    Return one row per scoring row and feature, with the ``conversion`` used. Other columns are omitted.
    """
    spark = train_df.sparkSession
    text_columns = [name for name in train_df.columns if name != ID]
    step = fit_conversions(
        train_df, text_columns, (LOOSE_DATE, Conversion("number"), CLEANED_NUMBER)
    )
    conversions = {
        name: conversion
        for name, conversion in step.conversions.items()
        if conversion.kind != "text"
    }
    date_columns = [
        name
        for name, conversion in conversions.items()
        if conversion.data_type == "date"
    ]
    typed_table = PreparedTable.start(train_df, ID, dict.fromkeys(conversions)).then(
        ConvertTypes(conversions)
    )
    fitted = typed_table.then(
        fit_date_features(typed_table.rows, date_columns)
    ).preparation
    preparation = save_and_reload(
        spark, fitted, get_output_dir(spark, "formatted-text")
    )

    def build_struct(name: str, source: str) -> str:
        kind = "date" if source in date_columns else conversions[source].kind
        return (
            f"struct({literal(name)}, {literal(kind)}, CAST({quoted(name)} AS DOUBLE))"
        )

    structs = ", ".join(
        build_struct(name, *feature.sources)
        for name, feature in preparation.features.items()
    )
    array_expr = f"CAST(array({structs}) AS array<struct<feature:string,conversion:string,value:double>>)"
    return preparation.apply(scoring_df).selectExpr(ID, f"inline({array_expr})")


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which columns of three tables are categorical, using exact distinct counts."""
    partition_keys = {"train_claims": ID, "sensor_runs": ID, "lineitem": "l_orderkey"}

    def profile_table(table_name: str) -> list[tuple]:
        df = table(spark, data_dir, table_name, spread_by=[partition_keys[table_name]])
        return [
            (
                table_name,
                name,
                profile.distinct,
                profile.unique_ratio,
                infer_role(df.schema[name], profile),
            )
            for name, profile in exact_profiles(df, df.columns).items()
        ]

    schema = (
        "table_name string, column_name string, distinct_count bigint, unique_ratio double,"
        " role string"
    )
    return create_small_df(
        spark, chain(*map_concurrently(profile_table, partition_keys)), schema
    )


def approx_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column roles from cardinality sketches, in one scan per table and without shuffling values."""

    def profile_table(table_name: str) -> list[tuple]:
        df = table(spark, data_dir, table_name)
        return [
            (
                table_name,
                name,
                profile.rows,
                profile.missing,
                profile.distinct,
                infer_role(df.schema[name], profile),
            )
            for name, profile in sketched_profiles(df, df.columns).items()
        ]

    schema = (
        "table_name string, column_name string, row_count bigint, missing_count bigint,"
        " distinct_estimate bigint, role string"
    )
    return create_small_df(
        spark,
        chain(*map_concurrently(profile_table, ["train_claims", "sensor_runs"])),
        schema,
    )
