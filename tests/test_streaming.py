"""Tests for exactly-once stream processing across redeliveries, restarts and replayed batches."""

import pytest
from pytest import approx
from tabsmith.operators.outliers import NullifyOutliers, OutlierStats
from tabsmith.streaming.inbox import Inbox
from tabsmith.streaming.monitoring import track_fold_scores, track_quality

READINGS_SCHEMA = "id int, week int, x double"
FILES = [
    [(1, 1, 1.0), (2, 1, None)],
    [(2, 1, None), (3, 2, 50.0)],
    [(1, 1, 1.0), (4, 1, 9.0)],
]


@pytest.fixture
def deliver(frame, tmp_path):
    """Stream all but the last file, simulate a crash before the final commit, then restart with all files."""

    def run_with_restart(run_stream, schema, files):
        parsed_schema = frame(schema, []).schema
        inbox = Inbox(
            str(tmp_path / "inbox"),
            parsed_schema,
            "id",
            files_per_batch=1,
            state_partitions=2,
        )
        for records in files[:-1]:
            frame(schema, records).coalesce(1).write.parquet(
                inbox.folder, mode="append"
            )
        run_stream(inbox, str(tmp_path))
        assert any((tmp_path / "progress" / "state").rglob("*.changelog"))
        for commit_file in (tmp_path / "progress" / "commits").glob(
            f"*{len(files) - 2}*"
        ):
            commit_file.unlink()
        frame(schema, files[-1]).coalesce(1).write.parquet(inbox.folder, mode="append")
        return sorted(run_stream(inbox, str(tmp_path)).collect())

    return run_with_restart


def test_each_row_is_counted_once(spark, deliver):
    outlier_operator = NullifyOutliers({"x": OutlierStats(high=9.0)})
    result = deliver(
        lambda inbox, path: track_quality(spark, inbox, outlier_operator, "week", path),
        READINGS_SCHEMA,
        FILES,
    )
    assert result == [(1, "x", 3, 1, 1), (2, "x", 1, 0, 1)]


def test_fold_scores_aggregate_counts_across_batches(spark, deliver):
    files = [[(1, 7, 0, 0, 0), (2, 7, 1, 1, None)], [(1, 7, 0, 0, 0), (3, 7, 0, 1, 0)]]
    schema = "id int, run_id bigint, fold int, actual int, rfc int"
    result = deliver(
        lambda inbox, path: track_fold_scores(spark, inbox, ["rfc"], path),
        schema,
        files,
    )
    expected_score = approx(1 / 3)
    assert result == [
        (7, "rfc", "fold", 0, 2, expected_score),
        (7, "rfc", "fold", 1, 0, None),
        (7, "rfc", "total", -1, 2, expected_score),
    ]
