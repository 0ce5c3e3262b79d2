"""Tests for resuming a multi-stage run after a failure."""

from pathlib import Path

import pytest

from tabsmith.errors import InvalidRequestError
from tabsmith.llm.stages import list_finished_stages, run_stages


def make_drop_stage(doc_id: int):
    return lambda spark, docs, data_dir: docs.filter(f"doc_id != {doc_id}")


def broken(spark, docs, data_dir):
    raise ConnectionError


def test_failed_run_resumes_after_last_finished_stage(spark, corpus, tmp_path):
    docs, run_dir = corpus("abcd"), str(tmp_path)
    with pytest.raises(ConnectionError):
        run_stages(
            docs,
            [
                ("first", make_drop_stage(0)),
                ("second", make_drop_stage(1)),
                ("third", broken),
            ],
            "tables",
            run_dir,
        )

    retry_stages = [
        ("first", broken),
        ("second", broken),
        ("third", make_drop_stage(2)),
    ]
    assert run_stages(docs, retry_stages, "tables", run_dir, resume=True).collect() == [
        (3, "d")
    ]
    finished = [
        (stage.name, stage.rows, Path(stage.folder).exists())
        for stage in list_finished_stages(spark, run_dir)
    ]
    assert finished == [("first", 3, False), ("second", 2, True), ("third", 1, True)]


def test_resume_requires_matching_stages_and_data_dir(corpus, tmp_path):
    docs, run_dir = corpus("ab"), str(tmp_path)
    run_stages(docs, [("first", make_drop_stage(0))], "tables", run_dir)
    for stage_name, data_dir in [("other", "tables"), ("first", "other tables")]:
        with pytest.raises(InvalidRequestError):
            run_stages(docs, [(stage_name, broken)], data_dir, run_dir, resume=True)

    with pytest.raises(ConnectionError):
        run_stages(docs, [("first", broken)], "tables", run_dir)
    assert run_stages(
        docs, [("first", make_drop_stage(1))], "tables", run_dir, resume=True
    ).collect() == [(0, "a")]
