"""Test that quartiles, correlations and duplicate counts stay exact while shuffling only a fraction of each column."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from functools import reduce
from itertools import combinations

import numpy as np
import pytest

from rxassay.operators import selection
from rxassay.operators.bloom import BloomFilter
from rxassay.operators.cells import Cells
from rxassay.operators.checks import duplicate_check
from rxassay.operators.correlations import CoMoments
from rxassay.operators.relations import foreign_key_flags
from rxassay.operators.table_catalog import profile_key_columns
from rxassay.operators.table_profile import describe_tables, correlate_measures
from rxassay.sources.tables import create_local_df
from tests.brute_force import values as v
from tests.support import assert_same_rows, get_query_plan, collect_rows, settings

ROW_COUNT = 20_000


def make_df_from_columns(spark, columns, data_type="double"):
    ddl = ", ".join(f"{name} {data_type}" for name in columns)
    return create_local_df(spark, list(zip(*columns.values())), ddl).repartition(5)


@pytest.fixture(scope="module")
def tall_columns():
    rng = random.Random(0)
    return {
        "smooth": [None, *(rng.gauss(0, 1) for _ in range(ROW_COUNT - 1))],
        "lumpy": [
            rng.choice([0.0, 0.0, 1.0, rng.paretovariate(1)]) for _ in range(ROW_COUNT)
        ],
        "scarce": [1.0, 2.0, 9.0] + [None] * (ROW_COUNT - 3),
        "absent": [None] * ROW_COUNT,
        "key": [float(i) for i in range(ROW_COUNT)],
        "one_far_repeat": [float(max(i, 1)) for i in range(ROW_COUNT)],
    }


def test_selection_computes_exact_statistics_and_excludes_key_columns(
    spark, tall_columns
):
    df = make_df_from_columns(spark, tall_columns)
    with settings(spark, {"spark.rxassay.taskRows": "1000"}):
        assert selection.is_tall(df)
        actual = collect_rows(describe_tables({"table": df}))
    expected = [
        ("table", name, *v.describe_values(tall_columns[name]).values())
        for name in tall_columns
        if name != "key"
    ]
    assert_same_rows(actual, expected)


def test_selection_shuffles_few_values_and_tolerates_bad_pivots(
    spark, tall_columns, monkeypatch
):
    values_df = make_df_from_columns(spark, tall_columns).selectExpr(
        "0 AS column", "smooth AS number", "string(NULL) AS text"
    )
    assert (
        selection.count_values_near_quartiles(values_df, ["column"]).count()
        < 0.03 * ROW_COUNT
    )
    bad_pivots_df = spark.sql(
        "SELECT 0 AS column, array_repeat(struct(2D AS low, 2.1D AS high), 3) AS pivots"
    )
    monkeypatch.setattr(selection, "_pivots", lambda *_: bad_pivots_df)
    assert_same_rows(
        collect_rows(selection.select_fences(values_df, ["column"])),
        [(0, *v.iqr_fences(tall_columns["smooth"]))],
    )


def make_edge_case_columns(num_rows):
    """Build columns with nulls, a large offset, and values that are constant or small only where another column is non-null."""
    rng = random.Random(1)
    base = [rng.gauss(0, 1) for _ in range(num_rows)]
    return {
        "base": base,
        "holed": [x + rng.gauss(0, 0.5) if i % 3 else None for i, x in enumerate(base)],
        "shifted": [1e6 - x for x in base],
        "flat": [0.1] * num_rows,
        "flat_with_holed": [0.1 if i % 3 else rng.random() for i in range(num_rows)],
        "huge_without_holed": [x if i % 3 else 1e12 for i, x in enumerate(base)],
        "apart": [None if i % 3 else x for i, x in enumerate(base)],
    }


def reference_correlation(left, right):
    paired_columns = list(
        zip(*(map(Fraction, pair) for pair in zip(left, right) if None not in pair))
    )
    return (
        statistics.correlation(*paired_columns)
        if all(len(set(column)) > 1 for column in paired_columns)
        else None
    )


def test_merged_co_moments_match_single_pass_result():
    values = np.array(list(make_edge_case_columns(500).values()), float).T
    expected = CoMoments.of(values)
    merged = reduce(
        CoMoments.merged, map(CoMoments.of, np.split(values, [1, 2, 40, 41, 300]))
    )
    pair_indices = np.triu_indices(values.shape[1], 1)
    for name in ("sizes", "means", "squares", "products"):
        np.testing.assert_allclose(
            getattr(merged, name)[pair_indices],
            getattr(expected, name)[pair_indices],
            rtol=1e-7,
        )


def test_correlations_match_reference_without_exploding_rows(spark):
    columns = make_edge_case_columns(3_000)
    correlations_df = correlate_measures(
        {"table": make_df_from_columns(spark, columns)}
    )
    assert "Generate" not in get_query_plan(correlations_df)
    overlapping_pairs = (
        pair for pair in combinations(columns, 2) if pair != ("holed", "apart")
    )
    assert_same_rows(
        collect_rows(correlations_df),
        [
            ("table", *pair, reference_correlation(*map(columns.get, pair)))
            for pair in overlapping_pairs
        ],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(
        spark.range(0, 30_000, 1, 7), "xxhash64(id)", size=10_000
    )
    positives_df = bloom_filter.tested(
        spark.range(60_000), "xxhash64(id)", "passes"
    ).where("passes")
    counts = Counter(
        dict(
            collect_rows(
                positives_df.selectExpr("id < 30000 AS is_member")
                .groupBy("is_member")
                .count()
            )
        )
    )
    assert counts[True] == 30_000 and counts[False] < 150


@pytest.mark.parametrize("filter_bytes", [0, 1 << 20])
def test_prefiltered_counts_are_exact_without_shuffling_long_strings(
    spark, filter_bytes
):
    notes = [f"{'long note ' * 10}{i if i > 50 else i % 5}" for i in range(2_000)] + [
        None,
        None,
        "",
        "",
        "short",
    ]
    columns = {
        "note": notes,
        "copy": [notes[1_000], *(f"{'other ' * 20}{i}" for i in range(len(notes) - 1))],
    }
    tables = {"table": make_df_from_columns(spark, columns, "string")}
    with settings(spark, {"spark.rxassay.broadcastBytes": str(filter_bytes)}):
        shuffled_rows = collect_rows(
            Cells(tables).screened().select("place", "single", "stand_in").distinct()
        )
        duplicate_counts = collect_rows(
            duplicate_check(tables).select(
                "column_name", "hits", "duplicate_values", "total_records"
            )
        )
        distinct_counts = collect_rows(
            profile_key_columns(tables).select("column_name", "distinct_count")
        )
        shared_counts = collect_rows(
            foreign_key_flags(tables).select("column_name", "shared_values")
        )
    assert not any(
        "note" in text or "other" in text for *_, text in shuffled_rows if text
    )
    assert len(shuffled_rows) < 40 or not filter_bytes
    assert_same_rows(
        duplicate_counts,
        [
            (name, *v.count_duplicates(values), len(values))
            for name, values in columns.items()
        ],
    )
    assert dict(distinct_counts) == {
        name: len(set(values) - {None}) for name, values in columns.items()
    }
    assert dict(shared_counts) == {"note": 1, "copy": 1}
