"""Tests for delimited files, versioned tables and saved state. All file contents are synthetic."""

import numpy as np
import pytest

from tabsmith.cluster import (
    collect_at_most,
    map_concurrently,
    get_shared_root,
    temporary_work,
    new_work_dir,
)
from tabsmith.errors import (
    ArtifactNotFoundError,
    SchemaMismatchError,
    TooLarge,
    UnreadableInputError,
)
from tabsmith.sources.delimited import load_delimited, read_delimited
from tabsmith.sources.files import FolderAllocator, exists
from tabsmith.sources.state import load_state
from tabsmith.sources.tables import (
    UpsertTable,
    read_report,
    read_table,
    stage_to_parquet,
    write_report,
    write_table,
)
from tabsmith.sources.versions import VersionStore


@pytest.mark.parametrize("mark", [",", ";", "\t"])
def test_delimiter_and_types_are_detected(spark, tmp_path, mark):
    lines = [
        "",
        "no. of stops|price|new|note",
        "1|1e3|TRUE| x ",
        "",
        "N/A|?||null",
        '+2| 7|-|"say ""a|b"""',
    ]
    (tmp_path / "data.csv").write_text("\n".join(lines).replace("|", mark))
    df = read_delimited(spark, str(tmp_path))
    assert df.dtypes == [
        ("no. of stops", "bigint"),
        ("price", "double"),
        ("new", "boolean"),
        ("note", "string"),
    ]
    assert sorted(df.collect()) == [
        (1, 1000.0, True, " x "),
        (2, 7.0, None, f'say "a{mark}b"'),
    ]


def test_only_files_with_multiline_records_are_read_unsplit(spark, tmp_path):
    (tmp_path / "plain [1].csv").write_text("size,part\n" + "5,a pipe\n" * 100)
    (tmp_path / "two lines.csv").write_text('size,part\n6,"a long,\nbent, old, pipe"\n')
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    df = read_delimited(session, str(tmp_path))
    assert sorted(df.collect()) == [(5, "a pipe")] * 100 + [
        (6, "a long,\nbent, old, pipe")
    ]
    assert (
        df.filter("size = 5").selectExpr("spark_partition_id()").distinct().count() > 5
    )


def test_unmatched_quote_does_not_prevent_file_splitting(spark, tmp_path):
    (tmp_path / "parts.csv").write_text("size,part\n" + '5,a 5" pipe\n' * 100)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    df = read_delimited(session, str(tmp_path))
    assert df.rdd.getNumPartitions() > 1
    assert df.collect() == [(5, 'a 5" pipe')] * 100


def test_loads_multiline_records(spark, tmp_path):
    (tmp_path / "data.csv").write_text('id;text\n1;"one\n\ntwo; ünï"\n2;#3\n')
    df = load_delimited(spark, str(tmp_path / "data.csv"), str(tmp_path / "table"))
    assert sorted(df.collect()) == [(1, "one\n\ntwo; ünï"), (2, "#3")]


def test_falls_back_to_longer_delimiter_on_too_many_fields(spark, tmp_path):
    (tmp_path / "data.csv").write_text('a, b\n1, "x, y"\n2, z\n')
    result = sorted(read_delimited(spark, str(tmp_path)).select("a", "b").collect())
    assert result == [(1, "x, y"), (2, "z")]


@pytest.mark.parametrize("content", ["a|b\n1|2\n", "a,b\n1,2,3\n", ""])
def test_raises_when_no_delimiter_matches(spark, tmp_path, content):
    (tmp_path / "data.csv").write_text(content)
    with pytest.raises(UnreadableInputError):
        read_delimited(spark, str(tmp_path))


def test_table_is_overwritten_only_by_successful_writes(spark, tmp_path):
    with pytest.raises(ArtifactNotFoundError):
        read_table(spark, str(tmp_path))
    write_table(spark.range(5), str(tmp_path))
    write_table(spark.range(2), str(tmp_path))
    with pytest.raises(RuntimeError), VersionStore(
        spark, str(tmp_path)
    ).publish() as version_dir:
        spark.range(9).write.parquet(version_dir)
        raise RuntimeError("stopped half-way")
    assert read_table(spark, str(tmp_path)).count() == 2


def test_report_is_single_csv_with_header(spark, frame, tmp_path):
    write_report(
        frame("name string, members array<string>", [('a "b", c', ["x", "y"])]),
        str(tmp_path),
    )
    assert len(list(tmp_path.glob("*/*.csv"))) == 1
    result = read_report(spark, str(tmp_path)).first().asDict()
    assert result == {"name": 'a "b", c', "members": "x|y"}


def test_upsert_keeps_latest_row_per_key_after_compaction(spark, frame, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, value string", ["key"], compact_every=2
    )
    assert table.read().collect() == []
    for batch_id, changes in enumerate(
        [[(1, "a"), (2, "a")], [(2, "b")], [(3, "c")], [(1, "d")]]
    ):
        table.upsert(frame("key int, value string", changes), batch_id)
    assert sorted(table.read().collect()) == [(1, "d"), (2, "b"), (3, "c")]


def test_load_state_rejects_external_classes(spark, tmp_path):
    with VersionStore(spark, str(tmp_path)).publish() as version_dir:
        (tmp_path / version_dir).mkdir()
        (tmp_path / version_dir / "state.json").write_text(
            '{"__saved_as__": "pathlib.Path", "__number__": 0}'
        )
    with pytest.raises(SchemaMismatchError):
        load_state(spark, str(tmp_path))


def test_allocator_deletes_only_directories_it_allocated(spark, tmp_path):
    allocator = FolderAllocator(spark, str(tmp_path))
    allocated_dir = tmp_path / allocator.new("own")
    external_dir = tmp_path / "foreign"
    for directory in (allocated_dir, external_dir):
        directory.mkdir()
        allocator.discard(str(directory))
    assert external_dir.exists()
    assert not allocated_dir.exists()


def test_temporary_work_deletes_only_tables_staged_in_scope(spark):
    def stage(label):
        return stage_to_parquet(spark.range(1, numPartitions=1), label).inputFiles()[0]

    existing_path = stage("before")
    with temporary_work(spark):
        scoped_paths = map_concurrently(stage, ["first", "second"])
    result = [
        exists(spark, path) for path in (existing_path, *scoped_paths, stage("after"))
    ]
    assert result == [True, False, False, True]


def test_work_dirs_are_unique_and_under_shared_root(spark):
    assert new_work_dir(spark, "x").startswith(get_shared_root(spark))
    assert new_work_dir(spark, "x") != new_work_dir(spark, "x")


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(TooLarge):
        collect_at_most(spark.range(4), 3, "numbers")
