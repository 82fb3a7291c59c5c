"""Month-over-month distribution drift per column, such as when a source changes its units or codes."""

from pyspark.sql import DataFrame

from rxassay.functions.sql import with_columns, project, quoted, aggregate_by
from rxassay.functions.text import hash_if_long
from rxassay.functions.types import is_numeric, is_text
from rxassay.operators.cells import IS_MISSING, Cells
from rxassay.operators.skew import SkewAwareGroups, Lookup, get_task_count
from rxassay.sources.scratch import stored_table

_COMPARISON_KEYS = ["month_start", "place"]
# Limits memory use: a scan task holds the distinct values of all its columns.
_COLUMNS_PER_SCAN = 8
# Tiebreaker for distinct exact numbers that round to the same double.
_EXACT_VALUE = "coalesce(try_cast(text AS decimal(38, 18)), try_cast(try_cast(number AS bigint) AS decimal(38, 18)))"


def _align_monthly_counts(cells: Cells, tasks: int) -> DataFrame:
    """Count each distinct value per month and column, for that month (``now``) and the previous one (``before``).

    Partitioning by value colocates all of its months, so the count rows are duplicated only after the last shuffle.
    """
    non_missing = with_columns(
        cells.frame.where(f"NOT {IS_MISSING}"), text=hash_if_long("text")
    )
    counts = aggregate_by(
        non_missing, ["dataset", "place", "text", "number"], copies="count(*)"
    )
    stack_expr = "stack(2, dataset, copies, 0L, add_months(dataset, 1), 0L, copies) AS (month_start, now, before)"
    stacked = project(
        counts.repartition(tasks, "place", "text", "number"),
        "place",
        "text",
        "number",
        stack_expr,
    )
    return aggregate_by(
        stacked,
        [*_COMPARISON_KEYS, "text", "number"],
        now="sum(now)",
        before="sum(before)",
    )


def compute_monthly_drift(table: DataFrame, time_column: str) -> DataFrame:
    """Compare each text and numeric column's distribution with the previous month's, where both months have values.

    ``distance`` is the Kolmogorov-Smirnov statistic for numeric columns and the total variation distance for text
    columns. Frequency differences are computed as integers over a common denominator, so identical distributions give
    exactly 0. Missing values and rows with a null ``time_column`` are excluded.
    """
    time_expr = quoted(time_column)
    cells = Cells(
        {"table": table.where(f"{time_expr} IS NOT NULL")},
        lambda _, field: is_text(field) or is_numeric(field),
        dataset=f"trunc(date({time_expr}), 'month')",
        columns_per_scan=_COLUMNS_PER_SCAN,
    )
    # Spark would size partitions by compressed bytes, which greatly underestimates the memory distinct values need.
    default_parallelism = table.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        default_parallelism, get_task_count(table, table.count() * len(cells.columns))
    )
    value_counts = stored_table(_align_monthly_counts(cells, tasks))
    count_exprs = {
        "value_count": "sum(now)",
        "previous_count": "sum(before)",
        "new_values": "count_if(before = 0)",
    }
    totals = aggregate_by(value_counts, _COMPARISON_KEYS, **count_exprs).where(
        "value_count > 0 AND previous_count > 0"
    )
    totals_lookup = Lookup(totals, *_COMPARISON_KEYS)
    diff_expr = "cast(now AS decimal(18)) * previous_count - cast(before AS decimal(18)) * value_count"
    diffs = with_columns(totals_lookup.join(value_counts), gap=diff_expr)

    text_drift = aggregate_by(
        diffs.where("number IS NULL"), _COMPARISON_KEYS, moved="sum(greatest(gap, 0))"
    )
    numeric_diffs = project(
        diffs.where("number IS NOT NULL"),
        *_COMPARISON_KEYS,
        "number",
        "gap",
        exact=_EXACT_VALUE,
    )
    cdf_diffs = (
        SkewAwareGroups.of(numeric_diffs, *_COMPARISON_KEYS)
        .with_running_total("lead", ["number", "exact"], "gap")
        .frame
    )
    drift = text_drift.unionByName(
        aggregate_by(cdf_diffs, _COMPARISON_KEYS, moved="max(abs(lead))")
    )
    distance = (
        "double(moved) / double(cast(value_count AS decimal(18)) * previous_count)"
    )
    return project(
        cells.named(totals_lookup.join(drift)),
        "month_start",
        "column_name",
        *count_exprs,
        distance=distance,
    )
