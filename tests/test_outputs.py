"""Test that built-in job outputs can be loaded from the output directory."""

import pytest

from tabsmith.cluster import OUTPUT_DIR_CONF
from tabsmith.queries import features
from tabsmith.sources.state import load_state
from tabsmith.sources.tables import read_table
from tests.brute_force import read


@pytest.fixture
def root(spark, tmp_path):
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path))
    yield tmp_path
    spark.conf.unset(OUTPUT_DIR_CONF)


def test_each_job_saves_its_own_state(spark, tiny_dir, root):
    features.scale_max_abs(spark, tiny_dir)
    features.scale_standard(spark, tiny_dir)
    assert load_state(spark, f"{root}/scales/max_abs") != load_state(
        spark, f"{root}/scales/standard"
    )
