"""Tests for the upload and request processing jobs, using synthetic data."""

from datetime import datetime
from random import Random

from pyspark.sql import DataFrameReader
from pytest import approx

from tabsmith.cluster import materialize
from tabsmith.queries import uploads_sql
from tabsmith.queries.inputs import save_and_reload, table
from tabsmith.sources.tables import read_table
from tabsmith.uploads.blocks import BLOCK_LINES, aggregate_by_line, predictions
from tabsmith.uploads.ingest import ParsedUploads
from tabsmith.uploads.parsing import Uploads
from tabsmith.uploads.preparation import prepare_files
from tabsmith.uploads.profiling import clean_rows
from tabsmith.uploads.requests import scoring_runs
from tabsmith.uploads.scoring import get_required_models, predict_runs
from tabsmith.uploads.store import DatasetStore
from tabsmith.uploads.training import train_datasets
from tabsmith.uploads.weights import MAX_JOINT_FEATURES
from tests.brute_force import local, get_physical_plan, values, weighted_f1
from tests.expected import diff_results, run_sql

REQUESTS_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, run_type string, file_id bigint, file_name string,"
    " train_file_name string, dataset_name string, target_column string"
)


def make_uploads(frame, files):
    records = [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    lines_df = frame("file_id bigint, line_no bigint, line_text string", records)
    return Uploads.of(lines_df, missing_tokens=["", "?"])


def make_request(request_id, run_type, file_id=None, dataset="shop", target="y"):
    train_file_name = f"{dataset}.csv"
    return (
        request_id,
        datetime(2025, 1, request_id),
        run_type,
        file_id,
        train_file_name if run_type == "train" else "new.csv",
        train_file_name,
        dataset,
        target,
    )


def test_reloading_file_overwrites_its_rows(spark, frame, tmp_path):
    uploads = ParsedUploads(spark, str(tmp_path))
    initial_files = {
        1: ["a,b", "1,2", "3,4"],
        2: ["a,b", "5,?"],
        3: ["a,b", "7,8"],
        4: ["a|b"],
    }
    uploads.load(make_uploads(frame, initial_files))
    uploads.load(
        make_uploads(frame, {1: ["a;b", "9;9"], 3: ["a|b", "7|8"], 4: ["a,b"]})
    )
    actual = sorted(uploads.rows().select("file_id", "cells").collect())
    assert actual == [(1, ["9", "9"]), (2, ["5", None])]
    assert uploads.unreadable_files().collect() == [(3,)]


def test_store_merge_handles_late_deletes_and_duplicate_requests(
    spark, frame, tmp_path
):
    upload_requests = [
        make_request(1, "train", 10),
        make_request(2, "test", 11),
        make_request(4, "train", 12),
        make_request(5, "train", 13),
    ]
    for batch in (upload_requests[1:], [make_request(3, "delete")], upload_requests):
        DatasetStore(spark, str(tmp_path)).merge(frame(REQUESTS_SCHEMA, batch))
    assert DatasetStore(spark, str(tmp_path)).files().collect() == [
        ("shop", "shop.csv", 5, 13, 2)
    ]


def test_run_numbers_match_reference_sql_when_dataset_spans_many_blocks(
    spark, hostile_dir
):
    expected = run_sql(uploads_sql.NUMBERED_RUNS, hostile_dir)
    actual_df = scoring_runs(table(spark, hostile_dir, "upload_requests"), block_rows=3)
    assert (
        diff_results(actual_df.select(expected.column_names).toArrow(), expected) == []
    )


def test_preprocessing_is_fitted_and_applied_per_file_column(frame):
    lines = [
        f"{n};x;{n % 2 * 4},5;2024-0{n % 3 + 1}-01;Shop {n % 24};{n % 5 == 0}"
        for n in range(400)
    ]
    lines = [
        f"{line};{'red fox' if n % 4 else 'red hen'} {n // 2 * '.'}{n}"
        for n, line in enumerate(lines)
    ]
    uploads = make_uploads(frame, {1: ["id;same;price;day;shop;new;note", *lines]})
    preparations, features_df = prepare_files(clean_rows(uploads.rows()))
    assert features_df.filter("position = 4").select("feature").distinct().count() == 24

    cells = ["7", "y", "6.5", None, "SHOP-23", "TRUE", "Hen, hen and unseen"]
    actual_df = preparations.apply(
        frame("file_id bigint, line_no bigint, cells array<string>", [(1, 2, cells)])
    )
    assert {
        (row.position, row.feature): row.value for row in actual_df.collect()
    } == approx(
        {
            (2, "number"): 2.0,
            (3, "year"): 2024,
            (3, "month_sin"): 0.0,
            (3, "month_cos"): 1.0,
            (3, "day_sin"): None,
            (3, "day_cos"): None,
            (4, "enc_shop 23"): 1.0,
            (5, "flag"): 1.0,
            (6, "term_hen"): 1.0,
        }
    )


def make_stress_test_files():
    """Build four files: 100 classes, a target determined by one term, a high-cardinality column, and a wide schema."""
    rng = Random(0)
    num_shops = 2 * MAX_JOINT_FEATURES
    num_features = 700

    def make_random_cells(count):
        return ",".join(f"{rng.random():.2f}" for _ in range(count))

    return {
        1: [
            "y,x",
            *(f"class {n % 100},{n % 100 + rng.random() / 10}" for n in range(1_500)),
        ],
        2: [
            "y,note",
            *(
                f"{'abc'[n % 3]},case {n} is {('red', 'tan', 'sky')[n % 3]}"
                for n in range(300)
            ),
        ],
        3: [
            "y,shop,x",
            *(
                f"{n % num_shops % 9},shop{n % num_shops},{make_random_cells(1)}"
                for n in range(12 * num_shops)
            ),
        ],
        4: [
            ",".join(["y", *map(str, range(num_features))]),
            *(f"{n}.5,{make_random_cells(num_features)}" for n in range(30)),
        ],
    }


def test_training_retains_all_classes_terms_and_categories(
    spark, frame, tmp_path, without_broadcasts
):
    uploads = make_uploads(frame, make_stress_test_files())
    targets_df = frame(
        "file_id bigint, target_column string",
        [(file_id, "y") for file_id in range(1, 5)],
    )
    trained = save_and_reload(
        spark, train_datasets(targets_df, uploads), str(tmp_path / "models")
    )
    scores = local(trained.models, "file_id").score
    assert scores.index.tolist() == [1, 2, 3, 4]
    assert scores[[1, 2, 3]].min() > 0.95

    runs_df = materialize(
        scoring_runs(
            frame(
                REQUESTS_SCHEMA,
                [make_request(1, "train", 1), make_request(2, "test", 1)],
            )
        )
    )
    [run_result] = predict_runs(
        runs_df, trained, uploads, str(tmp_path / "predictions")
    ).collect()
    predictions_pdf = local(read_table(spark, str(tmp_path / "predictions")), "line_no")
    assert predictions_pdf.prediction.nunique() == 100
    assert run_result.score == approx(
        weighted_f1(predictions_pdf.cells.str[0], predictions_pdf.prediction)
    )


def test_requests_are_scored_with_saved_models(spark, frame, tmp_path):
    training_lines = [
        f"{n},{3 * (n % 17) + 40 * (n % 2)},{n % 17},{'ab'[n % 2]},{'high' if n % 17 > 8 else 'low'}"
        for n in range(80)
    ]
    uploads = make_uploads(
        frame,
        {
            1: ["id,y,x,kind,level", *training_lines],
            2: ["id;x;kind;level", "1;10;b;high", "2;2;a;low"],
            3: ["id,y,x,kind", "1,6,2,a", "2,85,15,unseen"],
            4: ["x,y", "1,2"],
        },
    )
    requests = [
        make_request(1, "train", 1),
        make_request(2, "train", 1, target="level"),
        make_request(3, "train", 4, dataset="tiny"),
        make_request(4, "test", 2),
        make_request(5, "test", 2),
        make_request(6, "test", 3, target="level"),
        make_request(7, "test", 1),
        make_request(8, "test", 4),
        make_request(9, "test", 4, dataset="tiny"),
        make_request(10, "test", 2, dataset="unknown"),
    ]
    runs_df = materialize(scoring_runs(frame(REQUESTS_SCHEMA, requests)))
    trained = train_datasets(get_required_models(runs_df), uploads)
    assert trained.refused.collect() == [(4, "y", "too_few_rows")]

    reloaded = save_and_reload(spark, trained, str(tmp_path / "models"))
    results_pdf = local(
        predict_runs(runs_df, reloaded, uploads, str(tmp_path / "predictions")),
        "request_id",
    )
    assert results_pdf.status.tolist() == [
        *["scored"] * 4,
        "absent_columns",
        "no_model",
        "no_dataset",
    ]
    assert results_pdf.row_count.tolist() == [2, 2, 2, 80, 0, 0, 0]
    assert results_pdf.score[7] > 0.98
    partition_dirs = {path.name for path in tmp_path.glob("predictions/*/request_id=*")}
    assert partition_dirs == {f"request_id={request_id}" for request_id in (4, 5, 6, 7)}
    assert results_pdf.run_no[[4, 5]].tolist() == [0, 1]

    def read_predictions(request_id):
        predictions_df = read_table(spark, str(tmp_path / "predictions")).filter(
            f"request_id = {request_id}"
        )
        return values(predictions_df, "prediction", "line_no")

    assert list(map(float, read_predictions(4))) == approx([70, 6], abs=3)
    assert read_predictions(5) == read_predictions(4)
    assert read_predictions(6) == ["low", "high"]


def test_scoring_does_not_list_its_output_partitions(
    spark, frame, tmp_path, monkeypatch
):
    uploads = make_uploads(
        frame, {1: ["y,x", *(f"{3 * n}.5,{n % 17}" for n in range(30))]}
    )
    runs_df = materialize(
        scoring_runs(
            frame(
                REQUESTS_SCHEMA,
                [make_request(1, "train", 1), make_request(2, "test", 1)],
            )
        )
    )
    trained = train_datasets(get_required_models(runs_df), uploads)
    read_paths = []
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths):
        read_paths.extend(paths)
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    predict_runs(runs_df, trained, uploads, str(tmp_path))
    assert not [path for path in read_paths if path.startswith(str(tmp_path))]
    assert read_table(spark, str(tmp_path)).filter("request_id = 2").count() == 30


def test_dot_products_are_aggregated_without_a_shuffle(frame, without_broadcasts):
    later_block_line = 3 * BLOCK_LINES
    input_rows = [
        (2, "", 1.0),
        (2, "x", 3.0),
        (3, "", 1.0),
        (3, "x", 0.5),
        (later_block_line, "", 1.0),
        (later_block_line, "unseen", 9.0),
    ]
    inputs_df = frame(
        "dataset_no bigint, line_no bigint, key string, value double",
        [(7, *row) for row in input_rows],
    )
    weights_df = frame(
        "dataset_no bigint, key string, output string, weight double",
        [(7, "", "a", 0.0), (7, "", "b", 1.0), (7, "x", "a", 2.0), (8, "x", "c", 50.0)],
    )
    examples_df = materialize(
        aggregate_by_line(
            inputs_df, ["dataset_no"], inputs="collect_list(struct(key, value))"
        )
    )
    predictions_df = predictions(examples_df, weights_df, ["dataset_no"])
    shuffles = [
        line
        for line in get_physical_plan(predictions_df).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any(
        "line_no" in line or "output" in line for line in shuffles
    )
    assert sorted(predictions_df.collect()) == [
        (7, 2, 6.0, "a"),
        (7, 3, 1.0, "a"),
        (7, later_block_line, 1.0, "b"),
    ]
