"""Fixtures for the corpus operators. ``TOKENIZER_DIR`` points to the directory of tokenizer files."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: frame("doc_id bigint, text string", list(enumerate(texts)))


@pytest.fixture(scope="session")
def odd_docs(frame):
    return frame(EDGE_CASE_SCHEMA, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame(EDGE_CASE_SCHEMA, [])


@pytest.fixture(scope="package", autouse=True)
def few_tasks(spark):
    """Reduce parallelism, since task startup would dominate the runtime on these tiny tables."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
