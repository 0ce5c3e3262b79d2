"""Test WARC archives with round trips and an independent parser, and the merged index against an in-memory sort."""

import gzip
import io
from datetime import UTC, datetime, timedelta
from email.parser import BytesHeaderParser

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabsmith.errors import SchemaMismatchError, UnreadableInputError
from tabsmith.llm import queries, queries_sql
from tabsmith.llm.warc.collection import WarcCollection
from tabsmith.llm.warc.loser_tree import merge_sorted
from tabsmith.llm.warc.records import Capture, Record, url_key
from tabsmith.llm.warc.sorted_runs import RunLayout
from tabsmith.llm.warc.writer import write_archives
from tests.expected import diff_results, run_sql
from tests.llm.corpora import LONG_TEXT, bag

PAGES_SCHEMA = "page_id bigint, url string, html string, fetched timestamp"
START = datetime(2024, 2, 28, 23, tzinfo=UTC)
HOT_URL = "https://hot.example/"

# Skewed data: a third of the captures share one URL, and a quarter share one payload.
CRAWL = [
    (
        page_id,
        (
            HOT_URL
            if page_id % 3 == 0
            else f"https://site{page_id % 7}.example/{page_id % 20}"
        ),
        "<p>Not found</p>" if page_id % 4 == 1 else f"<p>Page {page_id}</p>",
        START + timedelta(seconds=page_id * 7_919 % 50 * 3_601),
    )
    for page_id in range(240)
]


def parse_warc_records(path):
    """Yield each record's headers and content block, parsed according to the WARC specification."""
    stream = io.BytesIO(gzip.decompress(path.read_bytes()))
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        headers = BytesHeaderParser().parsebytes(
            b"".join(iter(stream.readline, b"\r\n"))
        )
        yield headers, stream.read(int(headers["Content-Length"]))
        assert stream.read(4) == b"\r\n\r\n"


@pytest.fixture(scope="module")
def crawl_root(frame, tmp_path_factory):
    root = tmp_path_factory.mktemp("crawl")
    layout = RunLayout(block_lines=4, fan_in=4, part_blocks=5)
    write_archives(
        frame(PAGES_SCHEMA, CRAWL),
        str(root),
        archive_records=21,
        layout=layout,
        time_column="fetched",
    )
    return root


@given(st.lists(st.lists(st.binary(max_size=2)).map(sorted)))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_sorted(runs)) == sorted(line for run in runs for line in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTP://user@www.Example.com:80/A?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("https://m.example.org:8443", "org,example,m:8443)/"),
        ("example.net/é x\n", "net,example)/%c3%a9%20x%0a"),
        ("http://[broken", "[broken)/"),
        ("", ")/"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_parse_rejects_corrupted_payload():
    gzip_member = Record.of(
        Capture("1", HOT_URL, "2024-01-01T00:00:00Z"), b"payload", None
    ).to_bytes()
    # Deliberately corrupt one byte of the payload.
    corrupted_member = gzip.compress(
        gzip.decompress(gzip_member).replace(b"\npayload", b"\npayloaf")
    )
    with pytest.raises(UnreadableInputError):
        Record.parse(corrupted_member)


def test_multi_pass_merge_produces_globally_sorted_index(spark, crawl_root):
    collection = WarcCollection.open(spark, str(crawl_root))
    entries = sorted(
        collection.captures().collect(), key=lambda entry: (entry.block, entry.line)
    )
    expected = sorted(
        (url_key(url), f"{fetched_at:%Y%m%d%H%M%S}") for _, url, _, fetched_at in CRAWL
    )
    assert [(entry.url_key, entry.timestamp) for entry in entries] == expected
    assert sorted(entry.page_id for entry in entries) == list(range(240))

    [final_pass_dir] = (crawl_root / "index").iterdir()
    parts = [gzip.decompress(part.read_bytes()) for part in final_pass_dir.iterdir()]
    assert max(part.count(b"\n") for part in parts) < 50


def test_history_entries_resolve_to_records(spark, crawl_root):
    collection = WarcCollection.open(spark, str(crawl_root))
    history_df = collection.history("http://www.hot.example")
    expected = sorted(
        (fetched_at, page_id) for page_id, url, _, fetched_at in CRAWL if url == HOT_URL
    )
    assert [entry.timestamp for entry in history_df.collect()] == [
        f"{fetched_at:%Y%m%d%H%M%S}" for fetched_at, _ in expected
    ]
    records_df = collection.records(history_df).selectExpr(
        "unix_seconds(captured_at)", "page_id"
    )
    assert sorted(records_df.collect()) == [
        (fetched_at.timestamp(), page_id) for fetched_at, page_id in expected
    ]
    assert collection.history("https://hot.example/absent").count() == 0


def test_history_spans_appended_crawls(frame, tmp_path):
    def append_pages(pages_df):
        layout = RunLayout(block_lines=4, part_blocks=5)
        return write_archives(
            pages_df.coalesce(1),
            str(tmp_path),
            append=True,
            layout=layout,
            time_column="fetched",
        )

    initial_collection = append_pages(frame(PAGES_SCHEMA, CRAWL[:100]))
    append_pages(frame(PAGES_SCHEMA, CRAWL[100:]))
    full_collection = append_pages(frame(PAGES_SCHEMA, []))
    history_df = full_collection.history(HOT_URL)
    expected = sorted(
        f"{fetched_at:%Y%m%d%H%M%S}"
        for _, url, _, fetched_at in CRAWL
        if url == HOT_URL
    )
    assert [entry.timestamp for entry in history_df.collect()] == expected
    assert bag(full_collection.records().select("page_id", "url")) == bag(
        page[:2] for page in CRAWL
    )
    assert initial_collection.captures().count() == 100
    with pytest.raises(SchemaMismatchError):
        append_pages(frame(PAGES_SCHEMA.replace("bigint", "string"), []))


def test_independent_parser_resolves_revisit_records(crawl_root):
    records = [
        record
        for path in (crawl_root / "archives").iterdir()
        for record in parse_warc_records(path)
    ]
    blocks_by_id = {headers["WARC-Record-ID"]: block for headers, block in records}
    referenced_blocks = [
        blocks_by_id[headers["WARC-Refers-To"]]
        for headers, _ in records
        if headers["WARC-Type"] == "revisit"
    ]
    assert len(blocks_by_id) == len(records) == 240 + 12
    assert len(referenced_blocks) == 59
    assert all(
        block.endswith(b"\r\n\r\n<p>Not found</p>") for block in referenced_blocks
    )


def test_edge_case_rows_round_trip(frame, tmp_path, without_broadcasts):
    warc_like_text = "é\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a\r\nb: c", warc_like_text),
        (3, "a\r\nb: c", warc_like_text),
    ]
    rows += [
        (None, "x", warc_like_text),
        (10, "x", warc_like_text),
        (None, "x", "alone"),
        (6, "x", LONG_TEXT),
    ]
    pages_df = frame(
        "page_id bigint, url string, html string, payload int",
        [(*row, 0) for row in rows],
    )
    records_df = write_archives(pages_df, str(tmp_path), min_revisit_bytes=1).records()
    payload_size = len(warc_like_text.encode())
    assert bag(
        records_df.select("page_id", "url", "payload_bytes", "refers_to", "payload")
    ) == bag(
        [
            (1, "about:blank", 0, None, b""),
            (2, "", 0, None, b""),
            *[(3, "a%0D%0Ab:%20c", payload_size, None, warc_like_text.encode())] * 2,
            (None, "x", payload_size, 3, None),
            (10, "x", payload_size, 3, None),
            (None, "x", 5, None, b"alone"),
            (6, "x", len(LONG_TEXT), None, LONG_TEXT.encode()),
        ]
    )


def test_empty_input_produces_empty_collection(frame, tmp_path):
    assert write_archives(frame(PAGES_SCHEMA, []), str(tmp_path)).records().count() == 0


def test_job_matches_reference_sql(spark, tiny_dir, tmp_path):
    pages_df = spark.read.parquet(f"{tiny_dir}/pages.parquet")
    recrawled_df = pages_df.selectExpr(
        "page_id + 1000", "url", "IF(page_id < 5, NULL, html)"
    )
    pages_df.union(recrawled_df).toPandas().to_parquet(tmp_path / "pages.parquet")
    expected = run_sql(queries_sql.ARCHIVED_RECORDS_SQL, str(tmp_path))
    assert (
        diff_results(queries.warc_round_trip(spark, str(tmp_path)).toArrow(), expected)
        == []
    )
