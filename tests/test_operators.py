"""Test individual operators at their threshold boundaries."""

from datetime import date, datetime

import pytest
from pytest import approx

from tabsmith.errors import (
    InvalidRequestError,
    InvalidTargetError,
    SchemaMismatchError,
    UnknownClassesError,
)
from tabsmith.operators.cleaning import (
    distinct_rows,
    sparse_columns,
    find_uninformative_columns,
)
from tabsmith.operators.conversion import Conversion, ConvertTypes, fit_conversions
from tabsmith.operators.encoding import BINARY, ONE_HOT, ORDINAL, fit_encoders
from tabsmith.operators.imputation import fit_mode_imputer
from tabsmith.operators.outliers import OutlierStats, fit_outliers
from tabsmith.operators.scaling import fit_scaler
from tabsmith.operators.splits import with_folds, with_hashed_folds, with_test_flag
from tabsmith.operators.target import CLASSIFICATION, REGRESSION, fit_target
from tabsmith.operators.vocabulary import fit_vocabulary, build_relaxation_schedule
from tests.brute_force import get_physical_plan, values


def test_finds_identifier_and_constant_columns(spark):
    df = spark.range(10).selectExpr(
        "id",
        "nullif(id, 3) AS gappy_id",
        "CAST(id AS DOUBLE) AS real",
        "IF(id < 5, 'x', NULL) AS one",
        "CAST(NULL AS INT) AS none",
    )
    expected = {"id": "identifier", "one": "constant", "none": "constant"}
    assert find_uninformative_columns(df, df.columns) == expected


def test_exactly_thirty_percent_missing_is_not_sparse(spark):
    df = spark.range(10).selectExpr(
        "IF(id < 3, NULL, id) AS three", "IF(id < 4, double('nan'), id) AS four"
    )
    assert sparse_columns(df, df.columns) == ["four"]


def test_deduplication_keeps_lowest_id(frame):
    df = frame(
        "id int, x double, t string",
        [(3, float("nan"), "a"), (2, None, "a"), (5, None, "A"), (4, None, None)],
    )
    expected = [(2, None, "a", 2), (4, None, None, 1), (5, None, "A", 1)]
    assert sorted(distinct_rows(df, "id").collect()) == expected


def test_type_inference_requires_under_five_percent_parse_failures(spark):
    df = spark.range(40).selectExpr(
        "IF(id < 1, 'junk', '1.5') AS one_bad",
        "IF(id < 2, 'junk', '1.5') AS two_bad",
        "19970101 AS ambiguous",
        "'31121999' AS day_first",
        "CAST(NULL AS STRING) AS valueless",
    )
    actual = [
        (conversion.kind, conversion.date_format)
        for conversion in fit_conversions(df, df.columns).conversions.values()
    ]
    assert actual == [
        ("number", None),
        ("text", None),
        ("compact_date", "yyyyddMM"),
        ("compact_date", "ddMMyyyy"),
        ("text", None),
    ]


@pytest.mark.parametrize("name", ["id", "absent"])
def test_conversion_rejects_missing_column_or_type_mismatch(spark, name):
    with pytest.raises(SchemaMismatchError, match=name):
        ConvertTypes({name: Conversion("text")}).apply(spark.range(1))


def test_outliers_must_be_under_thirty_percent_of_distinct_values(spark):
    df = spark.range(500).selectExpr(
        "IF(id < 3, 1000 + id, id % 7) AS three_of_ten",
        "IF(id < 3, 1000 + id, id % 8) AS of_eleven",
    )
    step = fit_outliers(df, df.columns)
    assert step.found == {
        "three_of_ten": OutlierStats(500),
        "of_eleven": OutlierStats(500, 0, 3, None, 1000.0),
    }
    assert "Exchange" not in get_physical_plan(step.apply(df))


def test_mode_imputer_ignores_empty_strings_and_preserves_types(frame):
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 5)
    df = frame(
        "t string, at timestamp_ntz, none int",
        [
            ("", timestamp, None),
            ("", None, None),
            ("b", None, None),
            ("B", None, None),
            (None,) * 3,
        ],
    )
    actual = fit_mode_imputer(df, df.columns).apply(df.filter("t IS NULL")).first()
    assert actual == ("B", timestamp, None)


@pytest.mark.parametrize(
    "method, expected",
    [
        ("max_abs", (1.25, 1.5)),
        ("min_max", (1.125, 1.0)),
        ("standard", (5 / (32 / 3) ** 0.5, 1.0)),
        ("robust", (1.25, 1.0)),
    ],
)
def test_scalers_treat_zero_scale_as_one(frame, method, expected):
    schema = "x double, constant int, none double"
    scaler = fit_scaler(
        frame(schema, [(-4.0, 2, None), (0.0, 2, None), (4.0, 2, None)]),
        ["x", "constant", "none"],
        method,
    )
    assert tuple(scaler.apply(frame(schema, [(5.0, 3, 1.0)])).first()) == approx(
        (*expected, None)
    )


def test_encoded_features_replace_source_columns_in_order(frame):
    schema = "id int, b string, h string, o int"
    encoder = fit_encoders(
        frame(schema, [(1, "z", "z", 10), (2, "a", "a", 9), (3, "a", "a", 10)]),
        {"b": BINARY, "h": ONE_HOT, "o": ORDINAL},
        "id",
    )
    encoded_df = encoder.apply(frame(schema, [(1, "a", "a", 9), (2, "new", None, 4)]))
    assert encoded_df.columns == [
        "id",
        "b_enc_0",
        "b_enc_1",
        "h_enc_0",
        "h_enc_1",
        "o_enc",
    ]
    assert sorted(encoded_df.collect()) == [(1, 1, 0, 1, 0, 0), (2, 0, 0, 0, 0, 1)]


def test_relaxation_schedule_has_nine_steps_per_upper_bound():
    lower_bounds = [0.045, 0.04, 0.034, 0.029, 0.023, 0.018, 0.012, 0.006, 0.001]
    expected = [
        (0.05, 0.99),
        *((low, high) for high in (0.99, 0.999) for low in lower_bounds),
        (0, 1),
    ]
    assert build_relaxation_schedule(0.05, 0.99) == expected


def test_splits_depend_on_seed_not_partitioning(spark):
    df = spark.range(200).selectExpr("id", "id % 7 = 0 AS label")
    folds = values(with_folds(df, "id", 5, "label"), "_fold")
    assert values(with_folds(df.repartition(7), "id", 5, "label"), "_fold") == folds
    assert values(with_folds(df, "id", 5, "label", seed=1), "_fold") != folds
    assert sum(values(with_test_flag(df, "id", 0.35), "is_test")) == 70
    assert "Exchange" not in get_physical_plan(with_hashed_folds(df, "id", 5))
    with pytest.raises(InvalidRequestError):
        with_test_flag(df, "id", 1.0)


def test_stratified_split_is_exact_for_skewed_and_null_labels_without_shuffle(spark):
    label_expr = "CASE WHEN id = 0 THEN 'one' WHEN id < 11 THEN 'ten' WHEN id >= 1011 THEN 'hot' END"
    df = spark.range(101_011).selectExpr("id", f"{label_expr} AS label")
    flagged_df = with_test_flag(df, "id", 0.3, "label")
    test_counts = dict(flagged_df.filter("is_test").groupBy("label").count().collect())
    assert test_counts == {"ten": 3, None: 300, "hot": 30_000}
    assert flagged_df.count() == 101_011
    assert "partitioning(" not in get_physical_plan(flagged_df)


@pytest.mark.parametrize(
    "target, task",
    [
        ("id % 5", REGRESSION),
        ("id % 4", CLASSIFICATION),
        ("IF(id = 0, 'x', string(id))", REGRESSION),
        ("id || 'x'", CLASSIFICATION),
    ],
)
def test_task_detection(spark, target, task):
    assert fit_target(spark.range(50).selectExpr(f"{target} AS y"), "y").task == task


@pytest.mark.parametrize(
    "name, task", [("absent", None), ("gappy", None), ("word", REGRESSION)]
)
def test_invalid_targets_are_rejected(spark, name, task):
    with pytest.raises(InvalidTargetError):
        fit_target(
            spark.range(9).selectExpr("nullif(id, 3) AS gappy", "'w' || id AS word"),
            name,
            task,
        )


def test_unknown_classes_are_split_out_or_rejected_in_strict_mode(frame):
    target = fit_target(frame("y string", [("paid",), ("denied",)]), "y")
    new_df = frame("id int, y string", enumerate(["paid", "Paid", None]))
    known_df, unknown_df = target.split_known(new_df)
    assert target.with_decoded(known_df, "_label", "back").collect() == [
        (0, "paid", 1, "paid")
    ]
    assert values(unknown_df, "id") == [1, 2]
    with pytest.raises(UnknownClassesError, match="2 rows"):
        target.split_known(new_df, strict=True)
