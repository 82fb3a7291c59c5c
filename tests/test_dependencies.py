"""Test that functional dependency violations are counted exactly without shuffling each row once per column pair."""

import re

from rxassay.operators import dependencies
from tests.support import TINY_LIMITS, get_query_plan, collect_rows, settings


def test_determinant_is_shuffled_once_for_all_dependents(spark):
    columns = (
        "id % 10 AS code",
        "if(id < 3, -1, id % 5) AS town",
        "nullif(id % 10, 0) AS street",
    )
    values_df = dependencies._to_comparable_strings(
        spark.range(1_000).selectExpr(*columns)
    )
    expected = [(0, 1, 1_000, 10, 3, True), (0, 2, 900, 9, 0, True)]
    counts_df = dependencies._count_exact_violations(values_df, [(0, 1), (0, 2)])
    assert not re.search(
        r"hashpartitioning\(.*other#.*given#", get_query_plan(counts_df)
    )
    assert sorted(collect_rows(counts_df)) == expected
    with settings(spark, TINY_LIMITS):
        skewed_counts_df = dependencies._count_exact_violations(
            values_df, [(0, 1), (0, 2)]
        )
        assert (
            "REPARTITION_BY_COL" not in get_query_plan(skewed_counts_df)
            and sorted(collect_rows(skewed_counts_df)) == expected
        )


def test_sample_size_grows_until_near_constant_dependent_is_pruned(spark):
    status_exprs = (f"id < {400 * pct} AS status{pct}" for pct in (20, 7, 5))
    df = spark.range(0, 40_000, 1, 4).selectExpr("id % 10000 AS code", *status_exprs)
    pairs = dependencies._find_candidate_pairs(
        dependencies._to_comparable_strings(df), dependencies.MAX_VIOLATION_PCT
    )
    assert [dependent for determinant, dependent in pairs if determinant == 0] == [3]
