"""Exact quartiles of large columns by pivot-based selection, and exact IQR fences for numbers beyond double precision.

The first scan sketches each column and picks two pivots around each quartile. The second scan keeps the values between
each pair of pivots (about 2% in total) and only counts the rest. The counts give the exact ranks of the retained values
and verify that they include the target ranks, so correctness never depends on the sketch.
"""

import decimal
import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from rxassay.functions.decimals import canonicalize_number, sort_key
from rxassay.functions.sql import (
    with_columns,
    literal,
    evaluate_once,
    project,
    named_struct,
    aggregate_by,
)
from rxassay.operators.quantiles import (
    FENCE_FACTOR,
    QUARTILE_NEIGHBOUR_AGGS,
    QUARTILES,
    fence_bound_exprs,
    interpolate_quartiles,
    find_quartile_neighbours,
)
from rxassay.operators.skew import SkewAwareGroups, Lookup
from rxassay.settings import TASK_ROWS
from rxassay.sources.scratch import measured_checkpoint
from rxassay.sources.tables import SCAN_BYTES, estimate_size_bytes

# The sketch's relative rank error is at most 1 / accuracy. Pivots are placed three times that far from each quartile.
_SKETCH_ACCURACY = 1_000
_QUANTILE_MARGIN = 3 / _SKETCH_ACCURACY
_SKETCHES_PER_TASK = 2_000
# Approximate size of a stored row. Both strategies are exact, so an estimate is enough to choose between them.
_ROW_BYTES = 32
_EIGHT_PLACES = decimal.Decimal("1e-8")


def is_tall(table: DataFrame) -> bool:
    """Return whether the table is large enough that selection is likely cheaper than counting every distinct value."""
    return estimate_size_bytes(table) > _ROW_BYTES * TASK_ROWS.of(table.sparkSession)


def _pivots(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``low`` and ``high`` pivot of each quartile, for groups large enough to benefit.

    Large numbers of sketches are merged in parallel buckets (``lane``). This is safe because the overall quartile lies
    between the lowest and highest per-bucket quartiles.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_buckets = min(
        math.ceil(cores / 16),
        1 + estimate_size_bytes(rows) // (_SKETCHES_PER_TASK * SCAN_BYTES),
    )
    probabilities = [
        probability + sign * _QUANTILE_MARGIN
        for probability in QUARTILES.values()
        for sign in (-1, 1)
    ]
    bucket_pivots = aggregate_by(
        with_columns(
            rows,
            lane=f"spark_partition_id() % {num_buckets}" if num_buckets > 1 else "0",
        ),
        [*keys, "lane"],
        size="count(*)",
        pivots=f"percentile_approx(number, {literal(probabilities)}, {_SKETCH_ACCURACY})",
    )
    pivot_pairs = (
        named_struct(low=f"min(pivots[{i}])", high=f"max(pivots[{i + 1}])")
        for i in range(0, len(probabilities), 2)
    )
    merged_pivots = aggregate_by(
        bucket_pivots, keys, size="sum(size)", pivots=f"array({', '.join(pivot_pairs)})"
    )
    return merged_pivots.where(f"size > {2 * _SKETCH_ACCURACY}").drop("size")


def count_values_near_quartiles(
    rows: DataFrame, keys: Sequence[str], narrowed: bool = True
) -> DataFrame:
    """Count each distinct value near a quartile as ``copies``, collapsing every other range into one ``is_far`` row.

    Input rows must have ``number`` and ``text``, which holds the exact value where the double loses precision.
    """
    rows = rows.where("number IS NOT NULL")
    gap_expr = "int(NULL)"
    if narrowed:
        rows = Lookup(_pivots(rows, keys), *keys).join(rows, "left")
        pivot_indexes = range(len(QUARTILES))
        is_outside_pivots = " AND ".join(
            f"number NOT BETWEEN pivots[{i}].low AND pivots[{i}].high"
            for i in pivot_indexes
        )
        gap_expr = f"if({is_outside_pivots}, {' + '.join(f'int(number > pivots[{i}].high)' for i in pivot_indexes)}, NULL)"
    binned_df = with_columns(
        with_columns(rows, gap=gap_expr),
        near="if(gap IS NULL, number, NULL)",
        text="if(gap IS NULL, text, NULL)",
    )
    value_counts = aggregate_by(
        binned_df,
        [*keys, "gap", "near", "text"],
        number="max(number)",
        copies="count(*)",
    )
    return project(
        value_counts, *keys, "number", "text", "copies", is_far="gap IS NOT NULL"
    )


def _select_quartile_neighbours(
    rows: DataFrame, keys: Sequence[str], narrowed: bool
) -> DataFrame:
    """Return each group's ``QUARTILE_NEIGHBOUR_AGGS`` and whether it is known to contain duplicates (``has_repeat``)."""
    value_struct = named_struct(
        number="number",
        place=f"if(text IS NULL, '', {sort_key('text')})",
        text="text",
        is_far="is_far",
    )
    groups = SkewAwareGroups.of(
        project(
            count_values_near_quartiles(rows, keys, narrowed),
            *keys,
            "copies",
            number=value_struct,
        ),
        *keys,
    )
    duplicate_flags = aggregate_by(
        groups.frame, keys, has_repeat="bool_or(copies > 1 AND NOT number.is_far)"
    )
    is_miss = " OR ".join(f"{name}.is_far" for name in QUARTILE_NEIGHBOUR_AGGS)
    neighbours_df, metrics = measured_checkpoint(
        find_quartile_neighbours(groups).join(duplicate_flags, list(keys)),
        misses=f"count_if({is_miss})",
    )
    return (
        _select_quartile_neighbours(rows, keys, narrowed=False)
        if metrics["misses"]
        else neighbours_df
    )


def select_quartiles(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``q1``, ``median``, ``q3`` and ``has_repeat`` for each group with at least one non-null number."""
    return interpolate_quartiles(
        with_columns(
            _select_quartile_neighbours(rows, keys, narrowed=True),
            **{name: f"{name}.number" for name in QUARTILE_NEIGHBOUR_AGGS},
        )
    )


def select_fences(
    rows: DataFrame,
    keys: Sequence[str],
    lower: float = FENCE_FACTOR,
    upper: float = FENCE_FACTOR,
) -> DataFrame:
    """Return ``lower_bound`` and ``upper_bound`` for each group with at least one non-null number."""
    return project(
        select_quartiles(rows, keys), *keys, **fence_bound_exprs(lower, upper)
    )


def _compute_decimal_fences(lower: float, upper: float, group: dict) -> tuple[str, str]:
    """Compute one group's fences with Python decimals, because Spark decimals are limited to 38 digits."""
    precision = 1_000 + sum(len(group[name]) for name in QUARTILE_NEIGHBOUR_AGGS)
    with decimal.localcontext(prec=precision, traps=[]) as context:

        def interpolate_quartile(name: str) -> decimal.Decimal:
            floor_value, ceil_value = (
                context.create_decimal(group[f"{name}_{side}"])
                for side in ("floor", "ceil")
            )
            return floor_value + decimal.Decimal(QUARTILES[name]) * (
                group["group_total"] - 1
            ) % 1 * (ceil_value - floor_value)

        q1 = interpolate_quartile("q1")
        q3 = interpolate_quartile("q3")
        lower_bound = q1 - decimal.Decimal(str(lower)) * (q3 - q1)
        upper_bound = q3 + decimal.Decimal(str(upper)) * (q3 - q1)
        return str(lower_bound.quantize(_EIGHT_PLACES)), str(
            upper_bound.quantize(_EIGHT_PLACES)
        )


def compute_exact_fences(
    rows: DataFrame, keys: Sequence[str], lower: float, upper: float, use_pivots: bool
) -> DataFrame:
    """Compute each group's fences in decimal arithmetic, as ``lower_text`` and ``upper_text``.

    ``text`` must be populated for every number.
    """

    def compute_batch_fences(groups: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(partial(_compute_decimal_fences, lower, upper), groups.to_pylist())
            ),
            pa.list_(pa.string()),
        )

    udf_input = expr(
        named_struct(
            group_total="group_total",
            **{name: f"{name}.text" for name in QUARTILE_NEIGHBOUR_AGGS},
        )
    )
    udf_result_df = _select_quartile_neighbours(rows, keys, use_pivots).withColumn(
        "ends", arrow_udf(compute_batch_fences, "array<string>")(udf_input)
    )
    fences_df = with_columns(udf_result_df, ends=evaluate_once("ends"))
    return project(
        fences_df,
        *keys,
        lower_text=canonicalize_number("ends[0]"),
        upper_text=canonicalize_number("ends[1]"),
    )
