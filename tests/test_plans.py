"""Test recipes, search and entry points on a small table of synthetic shop orders."""

from dataclasses import replace
from random import Random

import pytest
from pytest import approx

from tabsmith.__main__ import main
from tabsmith.plans.prepared import PreparedTable
from tabsmith.sources.delimited import read_delimited
from tests.brute_force import local, r_squared


@pytest.fixture(scope="module")
def orders_file(tmp_path_factory):
    rng = Random(1)
    lines = ["no.;unit weight;shop;sold on;note;gift;version;coupon;total cost;size"]
    for order_id in range(150):
        weight = round(rng.uniform(1, 9), 2)
        shop = rng.choice(["North", "north!", "South"])
        note = " ".join(
            rng.choices(
                ["the", "fast", "slow", "box", "bag", "red"], k=rng.randint(2, 5)
            )
        )
        cost = round(10 * weight + 20 * (shop == "South") + rng.gauss(0, 4), 1)
        fields = [
            str(weight).replace(".", ",") if order_id % 25 else "?",
            shop,
            f"2024-{order_id % 12 + 1:02d}-{order_id % 28 + 1:02d}",
        ]
        fields += [
            note,
            order_id % 2 == 0,
            3,
            order_id if order_id % 4 == 0 else "",
            cost,
            "large" if cost > 60 else "small",
        ]
        lines += [
            ";".join(map(str, [order_id + 1000 * copy_index, *fields]))
            for copy_index in range(2 if order_id < 5 else 1)
        ]
    path = tmp_path_factory.mktemp("orders") / "orders.csv"
    path.write_text("\n".join(lines))
    return str(path)


@pytest.fixture(scope="module")
def orders(spark, orders_file):
    return read_delimited(spark, orders_file)


def test_folds_are_stratified_at_any_size(spark):
    df = spark.range(1_000).selectExpr("id", "int(id % 7 = 0) AS _label")
    prepared_table = PreparedTable.start(df, "id", {}, class_count=2).in_folds(
        row_count=10**12
    )
    fold_sizes = local(
        prepared_table.rows.groupBy("_label", "_fold").count(), "_label", "_fold"
    )["count"]
    assert [sorted(set(fold_sizes[label])) for label in (0, 1)] == [
        [171, 172],
        [28, 29],
    ]
