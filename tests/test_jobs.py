"""Test each job against a single-machine reference implementation, its SQL definition, or its expected invariants."""

import math
import os
import statistics
from collections import Counter
from datetime import date, datetime
from itertools import combinations
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from rxassay.jobs import JOBS
from rxassay.plans.statements import SQL_FILES, read_job_sql
from tests.brute_force import files, pages, tables
from tests.brute_force import values as v
from tests.odd_tables import TABLES
from tests.support import assert_same_rows, get_reference_impl, collect_rows

JOBS_WITH_REFERENCE = [job for job in JOBS if get_reference_impl(job)]
# "holed" is an optional copy of the "given" tables with nulls, duplicate rows and duplicate keys.
CASES = (
    "odd",
    "given",
    "empty",
    *["holed"] * os.path.isdir(f"{os.environ['TEST_DATA_DIR']}/odd"),
)
RESULT_COLUMNS = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
HOLDOUT_START = datetime(2024, 7, 1)


def parametrize_cases(job):
    return pytest.mark.parametrize("case, job", [(case, job) for case in CASES])


@pytest.fixture
def data(cases, case):
    return cases[case]


@pytest.fixture
def rows(job_result, case, job):
    result = job_result(case, job)
    return collect_rows(
        result.select([name for name in result.column_names if name != "message"])
    )


@pytest.mark.parametrize(
    "case, job", [(case, job) for case in ("odd", "given") for job in SQL_FILES]
)
def test_job_matches_sql_definition(job_result, data, case, job):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{data.folder}/{table}.parquet").create_view(table)
        expected = conn.sql(read_job_sql(job))
        assert job_result(case, job).column_names == expected.columns
        assert_same_rows(collect_rows(job_result(case, job)), expected.fetchall())


@pytest.mark.parametrize(
    "case, job", [(case, job) for case in ("odd", "empty") for job in JOBS]
)
def test_result_schema_is_stable(job_result, case, job):
    schema = from_arrow_schema(job_result(case, job).schema, prefer_timestamp_ntz=True)
    assert (
        f"{job}: {', '.join(field.simpleString().replace(':', ' ') for field in schema)}"
        in RESULT_COLUMNS
    )


@parametrize_cases("quality_findings")
def test_finding_message_includes_column_names(job_result, case, job):
    for finding in job_result(case, job).to_pylist():
        assert (
            finding["column_name"] in finding["message"]
            and finding["other_column"] in finding["message"]
        )


@parametrize_cases("fill_missing_dates")
def test_only_missing_dates_are_filled(rows, data):
    source_dates = [
        (row["row_no"], row["encounter_date"]) for row in data["encounters"]
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (row_no, text, text is None or text in v.NULL_TOKENS)
            for row_no, text in source_dates
        ],
    )
    for _, original, was_filled, text in rows:
        if was_filled:
            assert v.us_date(text) == text and date(2010, 1, 1) <= v.as_date(
                text
            ) <= date(2023, 12, 31)
        else:
            assert text == original


@parametrize_cases("approx_distinct_counts")
def test_approx_distinct_counts_are_within_tolerance(rows, data):
    exact_counts = {
        row[:2]: row[2:5] for row in tables.flag_key_columns(data) if row[1] != "row_no"
    }
    assert_same_rows(
        [row[:4] for row in rows],
        [(*column, *counts[:2]) for column, counts in exact_counts.items()],
    )
    for *column, total, null_count, estimate, is_candidate in rows:
        distinct_count = exact_counts[tuple(column)][2]
        assert (
            abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)
            and estimate <= total - null_count
        )
        assert is_candidate == (null_count == 0 and 10 * estimate >= 9 * total)


@parametrize_cases("approx_frequent_values")
def test_approx_frequent_values_includes_frequent_and_excludes_rare(rows, data):
    counts = Counter(
        (table, name, x)
        for table, name, values in tables.list_columns(data)
        for x in values
        if isinstance(x, str)
    )
    actual_keys = {row[:3] for row in rows}
    assert len(actual_keys) == len(rows)
    assert actual_keys >= {
        key for key, count in counts.items() if count >= 0.01 * len(data[key[0]])
    }
    for *key, estimate, total in rows:
        assert total == len(data[key[0]])
        assert counts[tuple(key)] >= 0.005 * total >= abs(estimate - counts[tuple(key)])


@parametrize_cases("approx_outlier_profile")
def test_approx_quartiles_are_within_rank_error(rows, data):
    numeric_columns = {
        (t, n): x
        for t, n, x in tables.list_columns(data)
        if tables.kind(data, t, n) in ("int", "float")
    }
    assert sorted(row[:2] for row in rows) == sorted(numeric_columns)
    for table, name, count, q1, median, q3, low, high, outlier_count in rows:
        values = [
            float(value) for value in numeric_columns[table, name] if value is not None
        ]
        assert (count, outlier_count) == (
            len(values),
            sum(not low <= value <= high for value in values),
        )
        if not values:
            assert {q1, median, q3, low, high} == {None}
            continue
        assert (low, high) == pytest.approx(
            (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)), abs=1e-8
        )
        for probability, quartile in ((0.25, q1), (0.5, median), (0.75, q3)):
            min_rank = sum(value < quartile for value in values) + 1
            max_rank = sum(value <= quartile for value in values)
            assert (
                min_rank <= max_rank
                and min_rank - 0.001 * count - 1
                <= probability * count
                <= max_rank + 0.001 * count + 1
            )


@parametrize_cases("approx_column_overlap")
def test_approx_column_overlap_finds_similar_columns(rows, data):
    value_sets = sorted(
        (".".join(column), values)
        for column, values in tables.get_distinct_values(data, "string").items()
        if values
    )
    exact_jaccard = {
        (left, right): len(a & b) / len(a | b)
        for (left, a), (right, b) in combinations(value_sets, 2)
    }
    assert {row[:2] for row in rows} >= {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.6
    }
    for left, right, similarity in rows:
        assert exact_jaccard[left, right] >= 0.4 and similarity == pytest.approx(
            exact_jaccard[left, right], abs=0.1
        )


@parametrize_cases("approx_name_match")
def test_approx_name_match_has_high_recall(rows, data):
    names = sorted(
        {
            record[4]
            for record in pages.build_drug_dictionary(data)
            if v.is_valid_name(record[4])
        }
    )
    reference_matcher = v.FuzzyMatcher(enumerate(names))
    assert sorted(row[0] for row in rows) == sorted(
        {
            row["drug_name"]
            for row in data["encounters"]
            if v.is_valid_name(row["drug_name"])
        }
    )
    found_best = []
    for name, match, score in rows:
        assert (
            score is None
            if match is None
            else score == reference_matcher.scores(name)[names.index(match)] > 80
        )
        best_score = reference_matcher.best(name)[2]
        assert best_score < 100 or score == 100
        found_best += [score == best_score] * (80 < best_score < 100)
    assert sum(found_best) >= math.floor(0.95 * len(found_best))


@parametrize_cases("learn_missing_categories")
def test_category_predictions_beat_majority_class_baseline(rows, data, case):
    labels = {
        row["row_no"]: (
            row["category"]
            if v.strip(row["category"]) and row["category"] not in v.NULL_TOKENS
            else None
        )
        for row in data["stock_lots"]
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (row_no, label, bool(label) and row_no % 5 == 0)
            for row_no, label in labels.items()
        ],
    )
    train_label_counts = Counter(
        label for _, label, held_out, _, _ in rows if label and not held_out
    )
    product_names = {row["row_no"]: row["product_name"] for row in data["stock_lots"]}
    assert len({(product_names[row[0]], row[3]) for row in rows}) == len(
        set(product_names.values())
    )
    assert all(
        predicted in train_label_counts and filled == (label or predicted)
        for _, label, _, predicted, filled in rows
    )
    if case == "given":
        holdout_pairs = [
            (label, predicted) for _, label, held_out, predicted, _ in rows if held_out
        ]
        baseline_accuracy = statistics.mean(
            label == train_label_counts.most_common(1)[0][0]
            for label, _ in holdout_pairs
        )
        assert (
            statistics.mean(label == predicted for label, predicted in holdout_pairs)
            >= baseline_accuracy + 0.25
        )


@parametrize_cases("learn_claim_outliers")
def test_claims_with_largest_residuals_are_flagged(rows, data, case):
    numeric_columns = ("qty", "unit_price", "copay", "claim_amount")
    valid_rows = [
        row
        for row in data["encounters"]
        if all(v.finite(row[name]) is not None for name in numeric_columns)
    ]
    expected = [
        (
            row["row_no"],
            (row["created_at"] or HOLDOUT_START) >= HOLDOUT_START,
            row["claim_amount"],
        )
        for row in valid_rows
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(
        math.isfinite(predicted) and residual == pytest.approx(amount - predicted)
        for _, _, amount, predicted, residual, _ in rows
    )
    ranked = sorted(rows, key=lambda row: (-abs(row[4]), row[0]))
    assert [row[5] for row in ranked] == [
        rank < len(rows) / 100 for rank in range(len(rows))
    ]
    if case == "given":
        train_median = statistics.median(row[2] for row in rows if not row[1])
        holdout_rows = [row for row in rows if row[1]]
        assert statistics.median(
            abs(row[4]) for row in holdout_rows
        ) <= 0.1 * statistics.median(abs(row[2] - train_median) for row in holdout_rows)


@parametrize_cases("learn_column_flags")
def test_column_flags_are_predicted_for_holdout_files(rows, data, case):
    get_rules = files.make_rule_lookup(data["file_rules"])
    expected = []
    modified_at = {
        row["file_path"]: row["modified_at"] for row in data["landing_files"]
    }
    for path, sheet in files.get_readable_sheets(data).items():
        for name, column_index in sheet.kept.items():
            column_rules = [
                rule
                for rule in get_rules(path)
                if v.collapse_whitespace(rule["column_name"]) == name
            ]
            for flag in (
                ("is_sensitive", "is_encrypted", "is_currency", "is_measurement")
                if column_rules and any(sheet.cells[column_index])
                else ()
            ):
                expected.append(
                    (
                        path,
                        name,
                        flag,
                        any(v.is_truthy(rule[flag]) for rule in column_rules),
                        modified_at[path] >= HOLDOUT_START,
                    )
                )
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(
        0 <= probability <= 1 and predicted == (probability >= 0.5)
        for *_, probability, predicted in rows
    )
    for flag, holdout_rows in v.group_by(
        (row for row in rows if row[4] and case == "given"), lambda row: row[2]
    ).items():
        recalls = [
            statistics.mean(row[6] == label for row in holdout_rows if row[3] == label)
            for label in (True, False)
        ]
        assert statistics.mean(recalls) >= 0.75, flag


@parametrize_cases("tag_amount_words")
def test_amounts_in_words_are_tagged(rows, data):
    assert_same_rows(
        [row[:3] for row in rows], [row[:3] for row in files.infer_column_types(data)]
    )
    sheets = files.get_readable_sheets(data, ".csv", ".xlsx")
    for (
        path,
        column_sequence,
        _,
        money_cells,
        unit_cells,
        is_currency,
        is_measurement,
    ) in rows:
        cells = [cell for cell in sheets[path].cells[column_sequence - 1] if cell]
        assert (
            len(cells)
            >= money_cells
            >= sum(cell.endswith(" dollars") for cell in cells)
        )
        assert len(cells) >= unit_cells >= sum(cell.endswith(" kg") for cell in cells)
        assert (is_currency, is_measurement) == (money_cells > 0, unit_cells > 0)
