"""End-to-end job tests on small synthetic tables with hand-calculated expected results."""

from datetime import datetime
from math import inf, nan, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabsmith.queries import encoding, ensembles, features, imputation, outliers, text

CLAIM_COLUMNS = (
    "row_id broker_id vehicle_model channel district garage cover_level prior_claims"
    " claim_amount odometer_km balance form_version police_report reported_at"
)
# Maps each table name to its columns and rows. Omitted values are null.
INPUT_TABLES = {
    "train_claims": (
        CLAIM_COLUMNS,
        [
            (
                1,
                30,
                "b",
                "web",
                "north",
                "",
                1,
                0,
                100,
                10,
                -10,
                3,
                True,
                datetime(2023, 1, 1),
            ),
            (
                2,
                10,
                "a",
                "Web",
                "south",
                "",
                2,
                0,
                200,
                10,
                0,
                3,
                True,
                datetime(2023, 5, 9),
            ),
            (
                3,
                10,
                "b",
                "web",
                "south",
                "",
                2,
                2,
                300,
                10,
                10,
                3,
                True,
                datetime(2023, 3, 5),
            ),
            (4, 20, None, "phone", "north", "Ring", 4, 4, 500, 10, 30, 3),
            (5, None, "b", None, None, None, None, None, nan, 70),
        ],
    ),
    "score_claims": (
        CLAIM_COLUMNS,
        [
            (
                1,
                20,
                "a",
                "Web",
                "south",
                "",
                4,
                2,
                700,
                0,
                0,
                3,
                True,
                datetime(2025, 2, 5, 23, 59),
            ),
            (
                2,
                99,
                "z",
                "fax",
                "east",
                "Other",
                10,
                1,
                0,
                0,
                -10,
                5,
                False,
                datetime(2025, 3, 7),
            ),
            (3,),
            (3,),
        ],
    ),
    "sensor_runs": (
        "row_id is_test s01 s02 s03",
        [
            (1, False, -8, 5),
            (2, False, 0, 5),
            (3, False, 2, 5),
            (4, False, 6, 5),
            (5, False, nan, None),
            (6, True, 16, 7, 1),
            (7, True, inf),
        ],
    ),
    "fold_classes": (
        "row_id run_id fold actual log_reg rfc gbc mlpc",
        [
            (1, 1, 0, 0, 0, 0, 0, 0),
            (2, 1, 0, 0, 0, 0, 1, 0),
            (3, 1, 1, 0, 0, 0, 0, None),
            (4, 1, 1, 1, 0, 1, 1, 1),
            (4, 1, 1, 1, 0, 1, 1, 1),
        ],
    ),
    "fold_values": (
        "row_id run_id fold actual ridge_reg rfr gbr",
        [
            (1, 1, 0, 0, 1, 3, 0),
            (2, 1, 0, 2, 3, 3, 2),
            (3, 1, 1, 4, 5, 3, 4),
            (4, 1, 1, 6, 7, 3, nan),
            (5, 1, 1, nan, 9, 9, 9),
        ],
    ),
    "help_tickets": (
        "row_id body",
        [(1, "-1,5"), (2, "The café ISN'T open!"), (3, "The"), (4, "the a"), (5,)],
    ),
    "stop_words": ("word", [("the",), ("a",)]),
}

EXPECTED_RESULTS = {
    # Brokers 30, 10 and 20 get codes 1 to 3; vehicle models b and a get codes 1 and 2.
    encoding.encode_binary: [
        (1, [1, 1], [1, 0]),
        (2, [0, 0], [0, 0]),
        (3, [0, 0], [0, 0]),
    ],
    # The channels sort as Web, phone, web.
    encoding.encode_one_hot: [
        (1, [1, 0, 0], [0, 1], [0, 0, 1]),
        (2, [0, 0, 0], [0, 0], [0, 0, 0]),
        (3, [0, 0, 0], [0, 0], [0, 0, 0]),
    ],
    encoding.encode_ordinal: [(1, 1, 2, 1), (2, 0, 1, 0), (3, 0, 1, 0)],
    # The training maxima are month 5 and day 9, so the cyclical periods are four months and eight days.
    encoding.date_features: [
        (1, 2025, 1, 0, 0, -1),
        (2, 2025, 0, -1, -1, 0),
        (3, *[None] * 5),
    ],
    # The districts tie for the mode, and the most frequent garage is the empty string.
    imputation.impute_mode: [
        (1, 20, "south", "Web", "", 4),
        (2, 99, "east", "fax", "Other", 10),
        (3, 10, "north", "web", "Ring", 2),
    ],
    features.scale_min_max: [
        (1, 1.5, 0.25, 1, 0.5, 0, 1),
        (2, -0.25, 0, 3, 0.25, 2, 0),
        (3, *[None] * 5, 0),
    ],
    # Median and MAD: 250 and 100 for claim_amount, 5 and 10 for balance, 10 and 0 for odometer_km.
    outliers.robust_z_scores: [
        *(
            (row_id, 0.6475 * mads, None, 0.6475 * mads)
            for row_id, mads in enumerate([-1.5, -0.5, 0.5, 2.5], 1)
        ),
        (5, None, None, None),
    ],
    ensembles.classification_metrics: [
        (1, "gbc", 4, 4, 5 / 6, 7 / 8, 3 / 4, 23 / 30),
        (1, "log_reg", 4, 4, 1 / 2, 9 / 16, 3 / 4, 9 / 14),
        (1, "mlpc", 4, 3, None, None, None, None),
        (1, "rfc", 4, 4, 1, 1, 1, 1),
    ],
    # Per-fold scores are 2/3 and 1 for gbc, and 1 and 1/3 for log_reg.
    ensembles.rank_models: [
        (1, "gbc", 5 / 6, 2, True, True),
        (1, "log_reg", 2 / 3, 3, True, False),
        (1, "rfc", 1, 1, True, True),
    ],
    # The actual values have a range of 6 and a total sum of squares of 20.
    ensembles.regression_metrics: [
        (1, "gbr", 4, 3, None, None),
        (1, "rfr", 4, 4, 0, sqrt(5) / 6),
        (1, "ridge_reg", 4, 4, 0.8, 1 / 6),
    ],
    text.normalize_text: [
        (1, "-1.5"),
        (2, "caf is open"),
        (3, "the"),
        (4, ""),
        (5, None),
    ],
}

# Expected s01 to s03 for the two test runs. In the training data, s01 has mean 0, variance 26 and
# quartiles -2, 1 and 3; s02 is constant, and s03 is all null.
TEST_READINGS = {
    imputation.impute_mean: [(16, 7, 1), (0, 5, None)],
    imputation.impute_median: [(16, 7, 1), (1, 5, None)],
    features.scale_max_abs: [(2, 1.4, None), (None, None, None)],
    features.scale_standard: [(16 / sqrt(26), 2, None), (None, None, None)],
    features.scale_robust: [(3, 2, None), (None, None, None)],
}


@pytest.fixture(scope="module")
def worked_dir(tiny_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    for name, (columns, rows) in INPUT_TABLES.items():
        schema = pq.read_schema(f"{tiny_dir}/{name}.parquet")
        records = [dict(zip(columns.split(), row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def approx_rows(rows: list[tuple]) -> list[tuple]:
    return [tuple(pytest.approx(value, abs=1e-9) for value in row) for row in rows]


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, worked_dir, job):
    assert sorted(map(tuple, job(spark, worked_dir).collect())) == approx_rows(
        EXPECTED_RESULTS[job]
    )


@pytest.mark.parametrize("job", TEST_READINGS, ids=lambda job: job.__name__)
def test_imputers_and_scalers_fit_on_training_data_only(spark, worked_dir, job):
    runs = sorted(job(spark, worked_dir).collect())
    assert [(run.s01, run.s02, run.s03) for run in runs[5:]] == approx_rows(
        TEST_READINGS[job]
    )
