"""Discover approximate functional dependencies, such as a pharmacy's code determining its address.

Counting value combinations for every column pair would shuffle a wide table hundreds of times. Candidates are first
pruned using bounds that never discard a valid pair, and exact counts are computed for the few that remain.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rxassay.functions.sql import (
    with_columns,
    literal,
    project,
    quoted,
    named_struct,
    aggregate_by,
)
from rxassay.functions.text import hash_if_long
from rxassay.functions.types import comparable_value, is_missing, is_text
from rxassay.operators.cells import TablesByName, get_spark_session, union_all
from rxassay.operators.selection import is_tall
from rxassay.operators.skew import get_task_count
from rxassay.session import run_concurrently
from rxassay.settings import TASK_ROWS
from rxassay.sources.scratch import TempTables, checkpoint
from rxassay.sources.tables import create_local_df, repartition_if_small

MAX_VIOLATION_PCT = 5

_COUNTS_DDL = "one bigint, other bigint, checked bigint, violating bigint"
_EXACT_DDL = "one int, other int, checked_rows bigint, determinant_values bigint, violating_rows bigint, varies boolean"
# Cumulative number of a determinant's 8 hash buckets that have been sampled after each round.
_SAMPLE_BUCKET_BOUNDS = (0, 1, 4, 8)
# Up to this cardinality, map-side aggregation combines most rows, so an exact count is cheaper than sampling.
_LOW_CARDINALITY_THRESHOLD = 5_000
_DETERMINANTS_PER_SCAN = 4

ColumnPair = tuple[int, int]
Dependents = Mapping[int, Sequence[int]]


def _to_comparable_strings(table: DataFrame) -> DataFrame:
    """Convert each column to strings that are equal exactly when the values are, with null for missing values."""
    value_exprs = {}
    for i, field in enumerate(table.schema):
        expr = (
            hash_if_long(quoted(field.name))
            if is_text(field)
            else comparable_value(field)
        )
        value_exprs[f"value{i}"] = f"if({is_missing(field)}, NULL, string({expr}))"
    return project(table, **value_exprs)


def _dictionary_encode(column: pa.Array) -> np.ndarray:
    return np.array(column.dictionary_encode().indices.fill_null(-1), np.int64)


def _count_violations(
    determinant_codes: np.ndarray, dependent_codes: np.ndarray
) -> dict[str, int]:
    """Count the rows where both dictionary-encoded columns are non-null, and the violations among them."""
    pair_codes = (determinant_codes * len(determinant_codes) + dependent_codes)[
        (determinant_codes | dependent_codes) >= 0
    ]
    unique_pairs, counts = np.unique(pair_codes, return_counts=True)
    group_starts = np.flatnonzero(
        np.diff(unique_pairs // max(len(determinant_codes), 1), prepend=-1)
    )
    return {
        "checked": len(pair_codes),
        "violating": len(pair_codes)
        - int(np.maximum.reduceat(counts, group_starts).sum()),
    }


def _count_batch_violations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``_count_violations`` to every ordered pair of columns within each batch."""
    for batch in batches:
        codes = list(map(_dictionary_encode, batch.columns))
        pairs = permutations(range(len(codes)), 2)
        if counts := [
            {"one": i, "other": j, **_count_violations(codes[i], codes[j])}
            for i, j in pairs
        ]:
            yield pa.RecordBatch.from_pylist(counts)


def _group_by_determinant(pairs: Iterable[ColumnPair]) -> Dependents:
    dependents = {}
    for determinant, dependent in sorted(pairs):
        dependents.setdefault(determinant, []).append(dependent)
    return dependents


def _dependent_indexes_expr(dependents: Dependents) -> str:
    """Build a SQL expression that looks up the dependent column indexes for a row's determinant, ``one``."""
    index_lists = [
        dependents.get(determinant, []) for determinant in range(max(dependents) + 1)
    ]
    return f"from_json({literal(str(index_lists))}, 'array<array<int>>')[one]"


def _count_sample_violations(
    dependents: Dependents, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for determinant in batch["one"].unique().to_pylist():
            group = batch.filter(pc.equal(batch["one"], determinant))
            determinant_codes = _dictionary_encode(group["given"])
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "one": determinant,
                        "other": dependent,
                        **_count_violations(
                            determinant_codes,
                            _dictionary_encode(pc.list_element(group["marks"], i)),
                        ),
                    }
                    for i, dependent in enumerate(dependents[determinant])
                ]
            )


def _sample_violation_lower_bounds(
    values_df: DataFrame, dependents: Dependents, start_bucket: int, stop_bucket: int
) -> dict[ColumnPair, int]:
    """Return a lower bound on each pair's violations within a range of the determinant's hash buckets.

    Rows are co-located by determinant value because, in a large table, the few rows that share an identifier rarely
    land in the same batch. Dependent values are shuffled as one-byte hashes; a collision can hide a violation but
    never introduce one.
    """
    hashes_expr = f"array({', '.join(f'if({name} IS NULL, NULL, xxhash64({name}))' for name in values_df.columns)})"
    exploded_df = project(
        project(values_df, hashes=hashes_expr),
        "hashes",
        one=f"explode({literal(list(dependents))})",
    )
    sample_df = project(
        exploded_df.where(
            f"pmod(hashes[one], 8) BETWEEN {start_bucket} AND {stop_bucket - 1}"
        ),
        "one",
        given="hashes[one]",
        lot="smallint(xxhash64(hashes) % 32768)",
        marks=f"transform({_dependent_indexes_expr(dependents)}, other -> tinyint(hashes[other] % 128))",
    )
    sort_keys = ("one", "given", "lot")
    sorted_df = sample_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    counts_df = sorted_df.mapInArrow(
        partial(_count_sample_violations, dependents), _COUNTS_DDL
    )
    return {
        row[:2]: row.violating
        for row in aggregate_by(
            counts_df, ["one", "other"], violating="sum(violating)"
        ).collect()
    }


def _count_determinant_values(
    values_df: DataFrame, determinants: Iterable[int]
) -> DataFrame:
    structs = ", ".join(
        named_struct(one=str(determinant), given=f"value{determinant}")
        for determinant in determinants
    )
    return aggregate_by(
        project(values_df, f"inline(array({structs}))").dropna(),
        ["one", "given"],
        copies="count(*)",
    )


def _find_candidate_pairs(values_df: DataFrame, max_pct: float) -> list[ColumnPair]:
    """Return the column index pairs that remain after pruning on violation and cardinality bounds.

    Rows that conflict within a batch also conflict in the full table. Excluding a row removes at most one distinct
    value from a determinant, so a near-unique determinant stays near-unique.
    """
    batch_counts_df = values_df.mapInArrow(_count_batch_violations, _COUNTS_DDL)
    totals_df = aggregate_by(
        batch_counts_df,
        ["one", "other"],
        checked="sum(checked)",
        violating="sum(violating)",
    )
    candidates = totals_df.where(
        f"checked > 0 AND 100 * violating <= {max_pct} * checked"
    ).collect()
    determinants = sorted({pair.one for pair in candidates})
    if not determinants:
        return []
    value_counts_df = union_all(
        _count_determinant_values(values_df, batch)
        for batch in batched(determinants, 2 * _DETERMINANTS_PER_SCAN)
    )
    determinant_stats = {
        row.one: row
        for row in aggregate_by(
            value_counts_df, ["one"], repeats="sum(copies - 1)", kinds="count(*)"
        ).collect()
    }
    checked_counts = {
        pair[:2]: pair.checked
        for pair in candidates
        if 2 * determinant_stats[pair.one].repeats >= pair.checked
    }
    violation_counts = dict.fromkeys(checked_counts, 0)

    def exceeds_threshold(pair: ColumnPair, scale_factor: float = 1) -> bool:
        return (
            100 * violation_counts[pair] * scale_factor > max_pct * checked_counts[pair]
        )

    for start, stop in pairwise(_SAMPLE_BUCKET_BOUNDS):
        undecided = (
            pair
            for pair in checked_counts
            if determinant_stats[pair[0]].kinds > _LOW_CARDINALITY_THRESHOLD
            and not exceeds_threshold(pair)
        )
        if pairs_to_sample := [
            pair
            for pair in undecided
            if not start or exceeds_threshold(pair, 8 / start)
        ]:
            for pair, violations in _sample_violation_lower_bounds(
                values_df, _group_by_determinant(pairs_to_sample), start, stop
            ).items():
                violation_counts[pair] += violations
    return [pair for pair in checked_counts if not exceeds_threshold(pair)]


def _find_skewed_determinants(
    values_df: DataFrame, determinants: Iterable[int]
) -> set[int]:
    """Estimate which determinants have a hot key too large for one task. This affects performance, not results."""
    max_task_rows = TASK_ROWS.of(values_df.sparkSession)
    fraction = min(100 / max_task_rows, 1.0)
    hot_keys_df = _count_determinant_values(
        values_df.sample(fraction, seed=0), determinants
    ).where(f"copies > {fraction * max_task_rows}")
    return {row.one for row in hot_keys_df.select("one").distinct().collect()}


def _count_distinct_rows(values_df: DataFrame, dependents: Dependents) -> DataFrame:
    """Count rows by determinant value (``given``) and all its dependent values (``cells``), to shuffle it only once."""
    structs = (
        named_struct(
            one=str(determinant),
            given=f"value{determinant}",
            cells=f"array({', '.join(f'value{i}' for i in dependent_indexes)})",
        )
        for determinant, dependent_indexes in dependents.items()
    )
    scans = (
        project(values_df, f"inline(array({', '.join(batch)}))")
        for batch in batched(structs, _DETERMINANTS_PER_SCAN)
    )
    return aggregate_by(
        union_all(scans).where("given IS NOT NULL"),
        ["one", "given", "cells"],
        copies="count(*)",
    )


def _aggregate_pair_counts(
    row_counts_df: DataFrame, dependents: Dependents
) -> DataFrame:
    exploded_df = project(
        row_counts_df, "one", "given", "copies", "posexplode(cells) AS (at, implied)"
    ).dropna()
    pairs_df = with_columns(
        exploded_df, other=f"{_dependent_indexes_expr(dependents)}[at]"
    )
    pair_counts_df = aggregate_by(
        pairs_df, ["one", "other", "given", "implied"], copies="sum(copies)"
    )
    hash_range_aggs = {
        "low": "min(xxhash64(implied))",
        "high": "max(xxhash64(implied))",
    }
    groups_df = aggregate_by(
        pair_counts_df,
        ["one", "other", "given"],
        size="sum(copies)",
        agreeing="max(copies)",
        **hash_range_aggs,
    )
    return aggregate_by(
        groups_df,
        ["one", "other"],
        checked_rows="sum(size)",
        determinant_values="count(*)",
        violating_rows="sum(size - agreeing)",
        varies="min(low) < max(high)",
    )


def _count_exact_violations(
    values_df: DataFrame, pairs: Sequence[ColumnPair]
) -> DataFrame:
    """Count violations exactly. Repartition by determinant value before exploding into pairs, unless it is skewed."""
    spark = values_df.sparkSession
    skewed = (
        _find_skewed_determinants(values_df, _group_by_determinant(pairs))
        if pairs
        else set()
    )
    count_dfs = [create_local_df(spark, [], _EXACT_DDL)]
    if dependents := _group_by_determinant(
        pair for pair in pairs if pair[0] not in skewed
    ):
        num_partitions = max(
            get_task_count(values_df, values_df.count() * len(dependents)),
            spark.sparkContext.defaultParallelism,
        )
        count_dfs.append(
            _aggregate_pair_counts(
                _count_distinct_rows(values_df, dependents).repartition(
                    num_partitions, "one", "given"
                ),
                dependents,
            )
        )
    if dependents := _group_by_determinant(pair for pair in pairs if pair[0] in skewed):
        count_dfs.append(
            _aggregate_pair_counts(
                _count_distinct_rows(values_df, dependents), dependents
            )
        )
    return union_all(count_dfs)


def _find_table_dependencies(name: str, table: DataFrame, max_pct: float) -> DataFrame:
    with TempTables(table.sparkSession) as temp_tables:
        values_df = temp_tables.stored(
            _to_comparable_strings(
                table
                if is_tall(table)
                else repartition_if_small(table, bytes_per_task=1 << 19)
            )
        )
        counts_df = checkpoint(
            _count_exact_violations(
                values_df, _find_candidate_pairs(values_df, max_pct)
            )
        )
    is_dependency = f"varies AND 2 * determinant_values <= checked_rows AND 100 * violating_rows <= {max_pct} * checked_rows"
    return project(
        counts_df.where(is_dependency),
        f"{literal(name)} AS dataset",
        f"{literal(table.columns)}[one] AS determinant_column",
        f"{literal(table.columns)}[other] AS dependent_column",
        "checked_rows",
        "determinant_values",
        "violating_rows",
    )


def find_approximate_dependencies(
    tables: TablesByName, max_pct: float = MAX_VIOLATION_PCT
) -> DataFrame:
    """Find each table's ordered column pairs where the first column determines the second in nearly all rows.

    Only rows with both values are checked. ``violating_rows`` is the minimum number to remove for the dependency to
    hold exactly, and may be at most ``max_pct`` percent of the checked rows. Trivial cases are excluded: a constant
    dependent, and a determinant whose cardinality exceeds half the checked rows.
    """
    jobs = [
        partial(_find_table_dependencies, name, table, max_pct)
        for name, table in tables.items()
    ]
    return union_all(run_concurrently(get_spark_session(tables), jobs))
