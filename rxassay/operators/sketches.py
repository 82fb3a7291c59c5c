"""Low-cost approximate profiling with a fixed-size sketch per column, which avoids shuffling raw values."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructField

from rxassay.functions.numbers import finite_or_null
from rxassay.functions.sql import with_columns, literal, project, quoted, aggregate_by
from rxassay.functions.types import comparable_value, is_numeric, is_text
from rxassay.operators.cells import (
    COLUMN_KEY,
    IS_MISSING,
    Cells,
    TablesByName,
    select_columns_where,
    aggregate_per_column,
    aggregate_tables,
)
from rxassay.operators.quantiles import QUARTILES, fence_bound_exprs, is_outside_fences
from rxassay.sources.scratch import checkpoint

# 2^15 registers give a standard error of about 0.6%.
HLL_BITS = 15
KEY_CANDIDATE_SHARE = 0.9
# The relative rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Counts are off by at most about 0.1% of the rows.
MAX_TRACKED_VALUES = 3_000
# 1,024 bins give a standard error of at most 0.016.
MINHASH_BINS = 1_024


def approx_distinct_counts(tables: TablesByName) -> DataFrame:
    """Estimate each column's distinct count with HyperLogLog, alongside exact row and null counts."""

    def build_aggs(field: StructField) -> dict[str, str]:
        value = comparable_value(field)
        sketch = (
            f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {HLL_BITS})"
        )
        return {
            "total_rows": "count(*)",
            "null_count": f"count(*) - count({value})",
            "distinct_estimate": f"least(count({value}), hll_sketch_estimate({sketch}))",
        }

    counts = aggregate_per_column(
        tables,
        build_aggs,
        "total_rows bigint, null_count bigint, distinct_estimate bigint",
    )
    return with_columns(
        counts,
        key_candidate=f"null_count = 0 AND distinct_estimate >= {KEY_CANDIDATE_SHARE} * total_rows",
    )


def approx_frequent_values(
    tables: TablesByName, min_support: float = 0.0075
) -> DataFrame:
    """Find values in roughly ``min_support`` or more of a text column's rows, using a frequent-items sketch."""

    def build_aggs(field: StructField) -> dict[str, str]:
        top_k = f"approx_top_k({quoted(field.name)}, {int(2 / min_support)}, {MAX_TRACKED_VALUES})"
        return {"top": top_k, "total_rows": "count(*)"}

    schema = "top array<struct<item string, count bigint>>, total_rows bigint"
    top_k_df = aggregate_per_column(
        select_columns_where(tables, is_text), build_aggs, schema
    )
    value_counts = project(
        top_k_df,
        *COLUMN_KEY,
        "inline(top) AS (cell_text, count_estimate)",
        "total_rows",
    )
    return value_counts.where(
        f"cell_text IS NOT NULL AND count_estimate >= {literal(min_support)} * total_rows"
    )


def _approx_quartile_aggs(field: StructField) -> dict[str, str]:
    probabilities = literal(list(QUARTILES.values()))
    sketch = f"percentile_approx({finite_or_null(quoted(field.name))}, {probabilities}, {QUANTILE_ACCURACY})"
    return {name: f"{sketch}[{i}]" for i, name in enumerate(QUARTILES)}


def _outlier_aggs(column_stats: Row) -> dict[str, str]:
    number = finite_or_null(quoted(column_stats.column_name))
    stat_literals = {
        name: f"double({literal(column_stats[name])})"
        for name in (*QUARTILES, *fence_bound_exprs())
    }
    return {
        "column_name": literal(column_stats.column_name),
        "value_count": f"count({number})",
        **stat_literals,
        "hits": f"count_if({is_outside_fences(number, stat_literals['lower_bound'], stat_literals['upper_bound'])})",
    }


def approx_outlier_profile(tables: TablesByName) -> DataFrame:
    """Estimate each numeric column's quartiles, then get an exact count outside their fences in a second scan."""
    quartiles_schema = "q1 double, median double, q3 double"
    bounds_schema = "lower_bound double, upper_bound double"
    quartiles_df = aggregate_per_column(
        select_columns_where(tables, is_numeric),
        _approx_quartile_aggs,
        quartiles_schema,
    )
    column_stats = with_columns(quartiles_df, **fence_bound_exprs()).collect()
    aggs_by_table = {
        name: [_outlier_aggs(stats) for stats in column_stats if stats.dataset == name]
        for name in tables
    }
    return aggregate_tables(
        tables,
        aggs_by_table,
        f"column_name string, value_count bigint, {quartiles_schema}, {bounds_schema}, hits bigint",
    )


def approx_column_overlap(tables: TablesByName, threshold: float = 0.5) -> DataFrame:
    """Find pairs of text columns with similar value sets, using one-permutation MinHash (Li et al., NIPS 2012).

    Columns are paired only if they share the minimum hash of a bin. All later steps read only the sketches.
    """
    cells = Cells(select_columns_where(tables, is_text))
    hashed_df = project(
        cells.frame, "place", digest=f"if({IS_MISSING}, NULL, xxhash64(text))"
    )
    min_hashes = aggregate_by(
        with_columns(hashed_df, bin=f"pmod(digest, {MINHASH_BINS})"),
        ["place", "bin"],
        digest="min(digest)",
    )
    named_hashes = cells.named(min_hashes.where("digest IS NOT NULL"))
    sketches = checkpoint(
        project(
            named_hashes, "concat(dataset, '.', column_name) AS name", "bin", "digest"
        )
    )
    left, right = (
        sketches.withColumnRenamed("name", alias) for alias in ("column1", "column2")
    )
    matching_bins = left.join(right, ["bin", "digest"])
    pairs = aggregate_by(
        matching_bins.where("column1 < column2"),
        ["column1", "column2"],
        agreements="count(*)",
    )
    non_empty_bins = aggregate_by(sketches, ["name"], bins="collect_list(bin)")
    pairs_with_bins = pairs.join(
        non_empty_bins.toDF("column1", "bins1"), "column1"
    ).join(non_empty_bins.toDF("column2", "bins2"), "column2")
    scored_pairs = project(
        pairs_with_bins,
        "column1",
        "column2",
        similarity="agreements / size(array_union(bins1, bins2))",
    )
    return scored_pairs.where(f"similarity >= {literal(threshold)}")
