"""Tests for the codegen method size limit that keeps generated code for wide tables JIT-compilable."""

from tabsmith.cluster import HUGE_METHOD_LIMIT_CONF, wide_rows


def limit(spark):
    return spark.conf.get(HUGE_METHOD_LIMIT_CONF, None)


def test_huge_method_limit_stays_set_until_outermost_context_exits(spark):
    with wide_rows(spark):
        with wide_rows(spark):
            assert limit(spark) == "8000"
        assert limit(spark) == "8000"
    assert limit(spark) is None


def test_existing_huge_method_limit_is_preserved(spark):
    spark.conf.set(HUGE_METHOD_LIMIT_CONF, "20000")
    try:
        with wide_rows(spark):
            assert limit(spark) == "20000"
        assert limit(spark) == "20000"
    finally:
        spark.conf.unset(HUGE_METHOD_LIMIT_CONF)
