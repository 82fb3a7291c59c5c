"""Exact quartiles and interquartile range (IQR) fences for any number of groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module counts them first and
ranks them by cumulative count. A group too large for one task is split into ordered slices, and only the few slices
that contain a quartile are sorted. For very large columns, ``selection`` first prunes values far from any quartile.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rxassay.functions.numbers import round_float_noise
from rxassay.functions.sql import with_columns, let, literal, named_struct, aggregate_by
from rxassay.operators.skew import SkewAwareGroups, Lookup

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_FACTOR = 1.5

_NON_NULL_COUNT = "if(number IS NULL, 0L, copies)"
_POSITIONS = {
    name: f"({fraction}D * (group_total - 1))" for name, fraction in QUARTILES.items()
}
_RANKS = {
    f"{name}_{side}": f"{side}({position})"
    for name, position in _POSITIONS.items()
    for side in ("floor", "ceil")
}
QUARTILE_NEIGHBOUR_AGGS = {
    name: f"min(if(so_far > {rank}, number, NULL))" for name, rank in _RANKS.items()
}
_INTERPOLATION_EXPRS = {
    name: f"{name}_floor + ({position} - floor({position})) * ({name}_ceil - {name}_floor)"
    for name, position in _POSITIONS.items()
}


def fence_bound_exprs(
    lower_factor: float = FENCE_FACTOR, upper_factor: float = FENCE_FACTOR
) -> dict[str, str]:
    """Return SQL expressions that compute the IQR fences from ``q1`` and ``q3``."""
    return {
        "lower_bound": round_float_noise(
            f"q1 - {literal(float(lower_factor))} * (q3 - q1)"
        ),
        "upper_bound": round_float_noise(
            f"q3 + {literal(float(upper_factor))} * (q3 - q1)"
        ),
    }


def array_fences_expr(
    array_expr: str,
    lower_factor: float = FENCE_FACTOR,
    upper_factor: float = FENCE_FACTOR,
) -> str:
    """Return a SQL expression for a struct with the IQR fences of a numeric array."""

    def quartile_expr(name: str) -> str:
        position = f"({QUARTILES[name]}D * (size(ordered) - 1))"
        floor_value, ceil_value = (
            f"get(ordered, int({side}({position})))" for side in ("floor", "ceil")
        )
        return f"{floor_value} + ({position} - floor({position})) * ({ceil_value} - {floor_value})"

    bounds_expr = let(
        "q1",
        quartile_expr("q1"),
        let(
            "q3",
            quartile_expr("q3"),
            named_struct(**fence_bound_exprs(lower_factor, upper_factor)),
        ),
    )
    return let("ordered", f"sort_array(array_compact({array_expr}))", bounds_expr)


def is_outside_fences(
    value: str, lower: str = "lower_bound", upper: str = "upper_bound"
) -> str:
    return f"({value} < {lower} OR {value} > {upper})"


def clamp_expr(value: str, lower: str, upper: str) -> str:
    """Return SQL that clamps a value to its bounds. Unlike ``least`` and ``greatest``, it preserves nulls."""
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def count_distinct_numbers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each distinct ``number`` per group as ``copies``. The functions below take these counts as input."""
    return aggregate_by(df, [*keys, "number"], copies="count(*)")


def _with_cumulative_counts(value_counts: SkewAwareGroups) -> SkewAwareGroups:
    return value_counts.with_running_total(
        "so_far", ["number"], _NON_NULL_COUNT
    ).with_totals(group_total="max(so_far)")


def find_quartile_neighbours(value_counts: SkewAwareGroups) -> DataFrame:
    """Return each group's ``group_total`` and the values on either side of each quartile, for any orderable type."""
    if value_counts.has_hot_group:
        rank_predicates = (
            f"{rank} BETWEEN before_slice AND through_slice - 1"
            for rank in _RANKS.values()
        )
        slice_filter = " OR ".join(["group_total = 0", *rank_predicates])
        ranked_df = value_counts.sliced_running_total(
            "so_far", ["number"], _NON_NULL_COUNT, slice_filter
        )
    else:
        ranked_df = _with_cumulative_counts(value_counts).frame
    return aggregate_by(
        ranked_df,
        value_counts.keys,
        group_total="max(group_total)",
        **QUARTILE_NEIGHBOUR_AGGS,
    )


def interpolate_quartiles(neighbours_df: DataFrame) -> DataFrame:
    """Replace the numeric output of ``find_quartile_neighbours`` with linearly interpolated quartiles."""
    return with_columns(neighbours_df, **_INTERPOLATION_EXPRS).drop(
        "group_total", *QUARTILE_NEIGHBOUR_AGGS
    )


def compute_quartiles(value_counts: SkewAwareGroups) -> DataFrame:
    """Compute ``q1``, ``median`` and ``q3`` of each group's non-null values using linear interpolation."""
    return interpolate_quartiles(find_quartile_neighbours(value_counts))


def with_quartiles(value_counts: SkewAwareGroups) -> DataFrame:
    """Add the group's quartiles to each distinct value."""
    if value_counts.has_hot_group:
        return Lookup(compute_quartiles(value_counts), *value_counts.keys).join(
            value_counts.frame
        )
    return with_columns(
        _with_cumulative_counts(value_counts)
        .with_totals(**QUARTILE_NEIGHBOUR_AGGS)
        .frame,
        **_INTERPOLATION_EXPRS,
    )


def compute_fences(
    value_counts_df: DataFrame,
    keys: Sequence[str],
    lower_factor: float = FENCE_FACTOR,
    upper_factor: float = FENCE_FACTOR,
) -> DataFrame:
    """Compute each group's IQR fences as ``lower_bound`` and ``upper_bound``."""
    return with_columns(
        compute_quartiles(SkewAwareGroups.of(value_counts_df, *keys)),
        **fence_bound_exprs(lower_factor, upper_factor),
    ).drop(*QUARTILES)
