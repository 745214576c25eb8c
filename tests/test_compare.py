"""Differences between two builds."""

import pytest

from pricelake.plans.compare import compare_tables

SCHEMA = "k string, price int, tags array<string>, size long"


def rows(spark, *found):
    return spark.createDataFrame(found, SCHEMA)


def test_differences_are_counted_by_key(spark):
    before = rows(spark, ("a", 1, ["x", "y"], 1), ("b", 2, None, None), (None, 3, [], 1), ("gone", 1, None, 1))
    after = rows(spark, ("a", 1, ["y", "x"], 1), ("b", 2, None, None), (None, None, [], 1), ("new", 1, None, 1), ("newer", 1, None, 1))
    assert tuple(compare_tables("t", before, after, "k").first()) == ("t", 4, 5, 2, 1, 2, ["price", "tags"])
    assert tuple(compare_tables("t", after, before, "k").first()) == ("t", 5, 4, 1, 2, 2, ["price", "tags"])


@pytest.mark.parametrize("empty", [True, False])
def test_a_build_equals_itself(spark, empty):
    table = rows(spark, ("a", None, None, None), ("b", 1, ["x"], 2)).where("false" if empty else "true")
    n = table.count()
    assert tuple(compare_tables("t", table, table, "k").first()) == ("t", n, n, 0, 0, 0, [])
