"""Summary statistics, outliers and correlations for measure columns."""

import re
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from rxassay.functions.numbers import (
    round_half_even,
    round_float_noise,
    unrounded_percent,
)
from rxassay.functions.sql import with_columns, matches, project, aggregate_by
from rxassay.functions.types import is_numeric
from rxassay.operators.cells import COLUMN_KEY
from rxassay.operators.quantiles import (
    FENCE_FACTOR,
    count_distinct_numbers,
    fence_bound_exprs,
    is_outside_fences,
    with_quartiles,
)
from rxassay.operators.selection import select_quartiles
from rxassay.operators.skew import SkewAwareGroups, Lookup
from rxassay.sources.scratch import checkpoint

# Column name substrings that mark a numeric column as an identifier or dimension. They also match inside words.
NON_MEASURE_MARKERS = (
    "id",
    "code",
    "num",
    "reference",
    "zip",
    "postal",
    "year",
    "month",
    "day",
    "phone",
    "mobile",
    "fax",
    "index",
    "seq",
    "version",
    "revision",
    "batch",
)
STRONG_CORRELATION = 0.7

STATISTICS = ("mean", "median", "std", "min", "max", "q1", "q3")
OUTLIER_METRICS = ("hits", "pct", "lower_bound", "upper_bound")

_NON_MEASURE_PATTERN = re.compile("|".join(NON_MEASURE_MARKERS))
# Evaluated over a column's value counts. A column with a distinct non-null value in every row is treated as a key.
IS_NOT_KEY = "count(number) != sum(copies)"


def is_measure_candidate(field: StructField) -> bool:
    """Return whether a column could be a measure, based only on its type and name."""
    return is_numeric(field) and not _NON_MEASURE_PATTERN.search(field.name.lower())


def has_measure_name(column_name: str) -> str:
    return f"NOT {matches(f'lower({column_name})', _NON_MEASURE_PATTERN.pattern)}"


def moment_aggs(centre: str) -> dict[str, str]:
    """Build count, mean, standard deviation, min and max aggregates over distinct numbers weighted by ``copies``.

    Variance is computed from deviations around ``centre``, which should be near the mean for numerical stability.
    """
    count = "coalesce(sum(copies) FILTER (WHERE number IS NOT NULL), 0)"
    sum_of_deviations, sum_of_squares = (
        f"sum(copies * pow(number - {centre}, {power}))" for power in (1, 2)
    )
    variance = f"greatest({sum_of_squares} - pow({sum_of_deviations}, 2) / {count}, 0D) / ({count} - 1)"
    return {
        "value_count": count,
        "mean": f"greatest(min(number), least(max(number), try_divide(sum(copies * number), {count})))",
        "std": f"CASE WHEN min(number) < max(number) THEN sqrt({variance}) WHEN {count} > 1 THEN 0D END",
        "min": "min(number)",
        "max": "max(number)",
    }


def find_measure_columns(value_counts: DataFrame) -> DataFrame:
    """Return the non-key columns, given the value counts of numeric columns."""
    column_counts = aggregate_by(
        value_counts,
        COLUMN_KEY,
        total_rows="sum(copies)",
        distinct_count="count(number)",
    )
    return column_counts.where("distinct_count != total_rows")


def _aggregate_statistics(
    values_df: DataFrame, fence_factor: float, is_measure: str
) -> DataFrame:
    """Compute per-column statistics from values that already have their quartiles attached.

    An optional ``is_outlier`` column overrides the fence check for values that a double cannot represent exactly.
    """
    is_outlier = (
        f"coalesce(is_outlier, {is_outside_fences('number')})"
        if "is_outlier" in values_df.columns
        else is_outside_fences("number")
    )
    outlier_count = f"sum(if({is_outlier}, copies, 0))"
    unrounded_df = aggregate_by(
        with_columns(values_df, **fence_bound_exprs(fence_factor, fence_factor)),
        COLUMN_KEY,
        **moment_aggs("median"),
        **{
            name: f"max({name})"
            for name in ("median", "q1", "q3", "lower_bound", "upper_bound")
        },
        hits=outlier_count,
        pct=unrounded_percent(outlier_count, "sum(copies)"),
        is_measure=is_measure,
    )
    metric_exprs = (
        name if name == "hits" else f"{round_half_even(name)} AS {name}"
        for name in (*STATISTICS, *OUTLIER_METRICS)
    )
    return project(unrounded_df, *COLUMN_KEY, *metric_exprs, "is_measure")


def describe_measures(
    value_counts: DataFrame,
    fence_factor: float = FENCE_FACTOR,
    fits_one_task: bool = False,
) -> DataFrame:
    """Return the rounded ``STATISTICS`` and ``OUTLIER_METRICS`` of each measure column (see ``find_measure_columns``).

    ``value_counts`` must include nulls, which count as rows in the outlier percentage and in key detection. Set
    ``fits_one_task`` to skip skew detection when each column is known to fit in one task.
    """
    groups = (
        SkewAwareGroups.bounded(value_counts, *COLUMN_KEY)
        if fits_one_task
        else SkewAwareGroups.of(value_counts, *COLUMN_KEY)
    )
    if groups.has_hot_group:
        # Key columns have the highest cardinality, so filter them out before sorting.
        groups = replace(
            groups,
            frame=Lookup(find_measure_columns(groups.frame), *COLUMN_KEY).join(
                groups.frame, "semi"
            ),
        )
    return (
        _aggregate_statistics(with_quartiles(groups), fence_factor, IS_NOT_KEY)
        .where("is_measure")
        .drop("is_measure")
    )


def describe_measures_from_cells(
    cells: DataFrame, fence_factor: float = FENCE_FACTOR
) -> DataFrame:
    """Like ``describe_measures``, but from individual cells with ``text`` and ``number``, few of which are shuffled.

    A null or a duplicate near a quartile proves that a column is not a key. Only the other columns need full value counts.
    """
    cells_with_quartiles = Lookup(
        select_quartiles(cells, COLUMN_KEY), *COLUMN_KEY
    ).join(with_columns(cells, copies="1L"), "left")
    stats_df = checkpoint(
        _aggregate_statistics(
            cells_with_quartiles,
            fence_factor,
            "count(number) < count(*) OR bool_or(has_repeat)",
        )
    )
    key_candidate_cells = Lookup(
        project(stats_df.where("NOT is_measure"), *COLUMN_KEY), *COLUMN_KEY
    ).join(cells, "semi")
    columns_with_duplicates = find_measure_columns(
        count_distinct_numbers(key_candidate_cells, [*COLUMN_KEY, "text"])
    )
    return (
        stats_df.where("is_measure")
        .unionByName(stats_df.join(columns_with_duplicates, list(COLUMN_KEY), "semi"))
        .drop("is_measure")
    )


def filter_strong_pairs(
    pairs: DataFrame, threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Keep the column pairs whose correlation ``r`` exceeds the threshold in absolute value, and round it."""
    strong_pairs = pairs.where(f"{round_float_noise('abs(r)')} > {float(threshold)}D")
    return project(
        strong_pairs, "dataset", "column1", "column2", correlation=round_half_even("r")
    )
