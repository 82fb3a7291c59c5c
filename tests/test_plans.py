"""Tests for the query plan properties that determine job performance at scale."""

import re

import pytest

from rxassay.jobs import JOBS
from rxassay.operators import table_catalog
from rxassay.operators.cells import Cells
from rxassay.operators.matching import NameMatcher
from rxassay.operators.table_profile import correlate_measures
from rxassay.sources.tables import load, repartition_if_small
from tests.support import get_query_plan


@pytest.fixture
def plan(spark, cases):
    return lambda job: get_query_plan(JOBS[job](spark, cases["small"].folder))


def steps(query_plan, operator_pattern):
    return len(re.findall(rf"^\(\d+\) {operator_pattern}\b", query_plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        "cap_outliers",
        "normalize_dates",
        "validate_currency",
        "file_shapes",
        "correct_names",
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(plan, job):
    assert steps(plan(job), r"(Exchange|\w*Python\w*|\w*Arrow\w*)") == 0


def test_rule_checks_read_only_flagged_columns(plan):
    read_schemas = "".join(re.findall("ReadSchema: .*", plan("rule_checks")))
    assert "claim_number" in read_schemas and "manufacturer" not in read_schemas


def test_checks_without_value_counts_avoid_hash_partitioning(plan):
    assert "hashpartitioning" not in plan("null_check") + plan(
        "sensitive_check"
    ) + plan("approx_distinct_counts")


def test_head_sample_applies_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 100, Partial", plan("head_sample"))


def test_name_matching_uses_only_equi_joins(spark, cases):
    stock_df, dictionary_df = (
        load(spark, cases["small"].folder, name)
        for name in ("stock_lots", "drug_dictionary")
    )
    query_plan = get_query_plan(
        NameMatcher(dictionary_df).close_matches(
            stock_df.selectExpr("product_name AS name")
        )
    )
    assert steps(query_plan, "(CartesianProduct|BroadcastNestedLoopJoin)") == 0
    assert "ReadSchema: struct<product_name:string>" in query_plan


def test_only_small_inputs_are_repartitioned(spark):
    assert (
        steps(
            get_query_plan(repartition_if_small(spark.range(10**6), "id")), "Exchange"
        )
        == 1
    )
    assert (
        steps(
            get_query_plan(repartition_if_small(spark.range(10**12), "id")), "Exchange"
        )
        == 0
    )


@pytest.mark.parametrize("measures", [5, 20])
def test_correlations_use_single_scan(spark, measures):
    df = spark.range(9).selectExpr(
        *(f"id % {i + 2} AS weight{i}" for i in range(measures))
    )
    assert steps(get_query_plan(correlate_measures({"table": df})), "Range") == 1


def test_value_counts_shuffle_only_candidate_key_columns(spark, monkeypatch):
    shuffled_columns = []

    def spy_frequencies(cells, screened, original_frequencies=Cells.frequencies):
        shuffled_columns.append([name for _, name, _ in cells.columns])
        return original_frequencies(cells, screened)

    monkeypatch.setattr(Cells, "frequencies", spy_frequencies)
    column_exprs = (
        "2 * id AS code",
        "nullif(2 * id, 9000) AS late_null",
        "2 * id % 9000 AS late_repeat",
        "id % 2 AS flag",
    )
    catalog_df = table_catalog.catalog_tables(
        {"table": spark.range(0, 5000, 1, 1).selectExpr("id", *column_exprs)}, "id"
    )
    assert [row.column_name for row in catalog_df.collect() if row.is_unique] == [
        "code"
    ]
    assert shuffled_columns[-1] == ["code", "late_repeat"]
