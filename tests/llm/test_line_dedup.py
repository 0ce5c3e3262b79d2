"""Tests for line deduplication: handwritten cases, parity with reference SQL, and incremental loads."""

import pytest

from tabsmith.errors import InvalidRequestError
from tabsmith.llm import queries, queries_sql
from tabsmith.llm.lines.dedup import dedup_lines
from tabsmith.llm.lines.runs import HASH_COLUMNS, LineRunStore
from tests.expected import diff_results, run_sql
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_SCHEMA,
    bag,
    get_physical_plan,
)

DOCS_SCHEMA = "doc_id bigint, text string"


def test_duplicate_line_is_kept_only_in_lowest_doc_id(spark, frame, tmp_path, capsys):
    docs = [
        (30, "\x0b A SHARED line\r\nnine char\nÉcole du soir\n a shared line\n"),
        (10, "a shared line\nnine char\na shared line\nécole du soir\n" + "🙂" * 9),
        (20, "a shared line\na shared line"),
        (40, "🙂" * 9 + "\nÉCOLE DU SOIR"),
    ]
    report_df = dedup_lines(
        frame(DOCS_SCHEMA, docs),
        LineRunStore(spark, str(tmp_path), 2),
        "all",
        batches=2,
    ).report()
    assert sorted(report_df.collect()) == [
        (10, 5, 0, docs[1][1]),
        (20, 2, 2, ""),
        (30, 5, 1, "nine char\nÉcole du soir\n a shared line\n"),
        (40, 2, 1, "🙂" * 9),
    ]
    plan = get_physical_plan(report_df, capsys)
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_incremental_loads_dedup_against_compacted_runs_and_are_idempotent(
    spark, frame, tmp_path
):
    def ingest_day(day: int) -> str:
        text = "\n".join(f"line of day {line_day}" for line_day in range(day + 1))
        store = LineRunStore(spark, str(tmp_path), buckets=2 + day, fan_in=2)
        return (
            dedup_lines(frame(DOCS_SCHEMA, [(-day, text)]), store, f"day {day}")
            .documents()
            .first()
            .text
        )

    for day, expected_levels in enumerate([[0], [1], [1, 0], [2], [2, 0]]):
        assert ingest_day(day) == f"line of day {day}"
        assert [
            run.level for run in LineRunStore(spark, str(tmp_path)).runs()
        ] == expected_levels
    assert ingest_day(1) == "line of day 1"
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]
    with pytest.raises(InvalidRequestError):
        queries.dedup_corpus_lines(frame(DOCS_SCHEMA, []), str(tmp_path))


def test_runs_are_sorted_and_merge_without_shuffle(spark, tmp_path, capsys):
    store = LineRunStore(spark, str(tmp_path), buckets=4)
    lines_df = spark.range(200).selectExpr(
        "xxhash64(id) AS high", "id AS low", "id AS doc_id"
    )
    first_run = store.add("a", lines_df.where("low < 120"))
    second_run = store.add("b", lines_df)
    assert sorted(row.owner for row in second_run.collect()) == list(range(120, 200))
    for path in first_run.inputFiles():
        rows = spark.read.parquet(path).collect()
        assert rows == sorted(rows)
    plan = get_physical_plan(
        first_run.join(second_run.hint("merge"), HASH_COLUMNS, "left_anti"), capsys
    )
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_preserves_columns_of_edge_case_rows(spark, frame, tmp_path):
    extra_values = EDGE_CASE_ROWS[0][2:]
    duplicates = [
        (8, LONG_TEXT + "\nnew", *extra_values),
        (None, EDGE_CASE_ROWS[3][1], *extra_values),
    ]
    docs = frame(EDGE_CASE_SCHEMA, EDGE_CASE_ROWS + duplicates)
    deduped_df = dedup_lines(
        docs, LineRunStore(spark, str(tmp_path), 2), "odd"
    ).documents()
    assert deduped_df.columns == docs.columns
    assert bag(deduped_df) == bag(
        [*EDGE_CASE_ROWS, (8, "word0\nnew", *extra_values), duplicates[1]]
    )


def test_handles_empty_table_and_null_text(spark, no_docs, corpus, tmp_path):
    store = LineRunStore(spark, str(tmp_path), 2)
    assert dedup_lines(no_docs, store, "none", batches=3).report().count() == 0
    assert dedup_lines(corpus([None]), store, "null").report().collect() == [
        (0, 1, 0, "")
    ]


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql(queries_sql.KEPT_LINES_SQL, small_dir)
    assert (
        diff_results(queries.repeated_lines(spark, small_dir).toArrow(), expected) == []
    )
