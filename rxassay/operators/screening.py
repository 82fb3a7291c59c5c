"""Identify rows that violate data quality rules, without modifying their values."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from rxassay.functions.numbers import finite_or_null
from rxassay.functions.sql import with_columns, literal, project, quoted, aggregate_by
from rxassay.functions.types import comparable_value, is_missing
from rxassay.operators.quantiles import (
    count_distinct_numbers,
    compute_fences,
    is_outside_fences,
)
from rxassay.operators.skew import Lookup


def mandatory_violation_predicates(
    df: DataFrame, checks: Mapping[str, Collection[str]]
) -> dict[str, str]:
    """Map each mandatory column's violation reason to the predicate that detects a missing value."""
    mandatory_fields = (
        field for field in df.schema if "mandatory" in checks.get(field.name, ())
    )
    return {f"mandatory:{field.name}": is_missing(field) for field in mandatory_fields}


def violation_reasons_expr(predicates: Mapping[str, str]) -> str:
    """Build an expression for the sorted array of reasons whose predicate is true."""
    reason_exprs = "".join(
        f", if({predicate}, {literal(reason)}, NULL)"
        for reason, predicate in sorted(predicates.items())
    )
    return f"array_compact(array(string(NULL){reason_exprs}))"


def with_first_occurrence(
    df: DataFrame, column: str, order_by: str, output_column: str, among: DataFrame
) -> DataFrame:
    """Add the minimum ``order_by`` of the rows in ``among`` with the same value, or null if it is not duplicated.

    The lookup holds only duplicated values. The join key is wrapped in a struct to make the join null-safe.
    """
    join_key = f"struct({comparable_value(among.schema[column])} AS value)"
    value_counts = aggregate_by(
        with_columns(among, _value=join_key),
        ["_value"],
        _copies="count(*)",
        **{output_column: f"min({quoted(order_by)})"},
    )
    duplicate_lookup = Lookup(
        value_counts.where("_copies > 1").drop("_copies"), "_value"
    )
    return duplicate_lookup.join(with_columns(df, _value=join_key), "left").drop(
        "_value"
    )


def with_violation_reasons(
    df: DataFrame, checks: Mapping[str, Collection[str]], order_by: str
) -> DataFrame:
    """Add ``reasons``, listing the mandatory and unique rules that each row violates.

    Every occurrence of a duplicated value is a violation, including the first.
    """
    predicates = mandatory_violation_predicates(df, checks)
    flagged_df = df
    for i, column in enumerate(
        column for column in df.columns if "unique" in checks.get(column, ())
    ):
        flagged_df = with_first_occurrence(
            flagged_df, column, order_by, f"_first{i}", among=df
        )
        predicates[f"unique:{column}"] = f"_first{i} IS NOT NULL"
    return project(
        flagged_df, *map(quoted, df.columns), reasons=violation_reasons_expr(predicates)
    )


def find_group_outliers(df: DataFrame, group_by: str, column: str) -> DataFrame:
    """Return the rows whose value is outside their group's IQR fences, along with those fences."""
    valid_df = with_columns(df, number=finite_or_null(quoted(column))).where(
        f"{quoted(group_by)} IS NOT NULL AND number IS NOT NULL"
    )
    fences_df = compute_fences(count_distinct_numbers(valid_df, [group_by]), [group_by])
    return (
        Lookup(fences_df, group_by)
        .join(valid_df)
        .where(is_outside_fences("number"))
        .drop("number")
    )
