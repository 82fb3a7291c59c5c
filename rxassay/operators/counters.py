"""Detect auto-increment columns, such as generated keys, whose values increase by one from row to row."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame

from rxassay.functions.numbers import differ_by_one
from rxassay.functions.sql import with_columns, project, quoted, aggregate_by
from rxassay.functions.types import comparable_value, is_numeric
from rxassay.operators.skew import with_range_slices, get_task_count

_PRECHECK_ROWS = 100


def _may_be_auto_increment(values: list[str | None]) -> bool:
    pairs = (
        (float(previous), float(current))
        for previous, current in pairwise(values)
        if previous and current
    )
    return all(
        math.isclose(previous + 1, current, abs_tol=1e-9) for previous, current in pairs
    )


def _unit_step_expr(previous: str, current: str) -> str:
    return f"if({previous} IS NULL OR {current} IS NULL, NULL, {differ_by_one(previous, current)})"


def _verify_auto_increment_columns(
    numeric_df: DataFrame, columns: list[str]
) -> list[str]:
    """Check all consecutive rows, first within each range slice and then across slice boundaries."""
    sliced_df = with_range_slices(
        project(numeric_df, "position", *columns),
        ["position"],
        get_task_count(numeric_df, numeric_df.count()),
    )
    unpivoted_df = sliced_df.unpivot(["slice", "position"], columns, "name", "value")
    slice_stats_df = aggregate_by(
        with_columns(
            unpivoted_df,
            earlier="lag(value) OVER (PARTITION BY name, slice ORDER BY position)",
        ),
        ["name", "slice"],
        inside=f"bool_and({_unit_step_expr('earlier', 'value')})",
        opening="min_by(value, position)",
        closing="max_by(value, position)",
    )
    boundaries_df = with_columns(
        slice_stats_df, earlier="lag(closing) OVER (PARTITION BY name ORDER BY slice)"
    )
    results_df = aggregate_by(
        boundaries_df,
        ["name"],
        counts_up=f"bool_and(least(inside, {_unit_step_expr('earlier', 'opening')}))",
    )
    return [row.name for row in results_df.where("counts_up").collect()]


def auto_increment_columns(table: DataFrame, order_by: str) -> list[str]:
    """Return the numeric columns that increase by exactly 1 between all adjacent rows where both are non-null.

    A precheck on the first rows rules out columns with any other increment, which usually avoids a full sort. The
    remaining candidates are verified against all rows.
    """
    fields = {
        f"value{i}": field
        for i, field in enumerate(table.drop(order_by).schema)
        if is_numeric(field)
    }
    value_exprs = {
        name: f"string({comparable_value(field)})" for name, field in fields.items()
    }
    numeric_df = project(table, position=quoted(order_by), **value_exprs)
    first_rows = numeric_df.orderBy("position").take(_PRECHECK_ROWS) if fields else []
    candidates = [
        name
        for name in fields
        if first_rows and _may_be_auto_increment([row[name] for row in first_rows])
    ]
    return (
        [
            fields[name].name
            for name in _verify_auto_increment_columns(numeric_df, candidates)
        ]
        if candidates
        else []
    )
