"""Skew-aware joins, windows and list aggregations that stay distributed when one key holds a large share of the rows.

Each operator measures its input and uses the standard strategy (a broadcast join, a window per key) only when that is
known to be safe. Both strategies return the same rows.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import BooleanType, NumericType, StructType

from rxassay.functions.sql import with_columns, literal, project, quoted, aggregate_by
from rxassay.settings import BROADCAST_BYTES, TASK_BYTES, TASK_ROWS
from rxassay.sources.scratch import checkpoint, measured_checkpoint

# Hot keys are hashed into at most this many slots, which bounds the size of the broadcast.
_SALT_SLOTS = 1 << 20
_MIN_ROWS_PER_TASK = 15_000
_DEFAULT_PARTITIONS = 200


def get_task_count(frame: DataFrame, row_count: int) -> int:
    """Return the number of tasks needed to stay within the per-task row limit."""
    return max(1, math.ceil(row_count / TASK_ROWS.of(frame.sparkSession)))


def repartition_across_cores(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition compute-heavy rows, which Spark would pack into too few tasks because it sizes tasks by bytes.

    A shuffle partition count above Spark's default is assumed to be tuned for the data size and is used as is.
    """
    spark = frame.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions <= _DEFAULT_PARTITIONS:
        num_partitions = min(num_partitions, 4 * spark.sparkContext.defaultParallelism)
    return frame.repartition(num_partitions, *keys)


def _quoted_column_list(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))


def _row_size_expr(schema: StructType) -> str:
    variable_width_fields = (
        field
        for field in schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    )
    size_exprs = [
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in variable_width_fields
    ]
    return " + ".join([f"{16 + 8 * len(schema)}L", *size_exprs])


def _find_hot_keys(
    frame: DataFrame, keys: Sequence[str], row_bytes: str = "0L"
) -> DataFrame:
    """Return the ``_hash`` of each key with too many rows or bytes for one task, and how many ``_tasks`` it needs."""
    spark = frame.sparkSession
    tasks_by_rows = f"count(*) / {TASK_ROWS.of(spark)}"
    tasks_by_bytes = f"least(sum(_bytes) / {TASK_BYTES.of(spark)}, count(*))"
    task_count_expr = f"int(ceil(greatest({tasks_by_rows}, {tasks_by_bytes})))"
    row_sizes = project(
        frame, _hash=f"xxhash64({_quoted_column_list(keys)})", _bytes=row_bytes
    )
    return aggregate_by(row_sizes, ["_hash"], _tasks=task_count_expr).where(
        "_tasks > 1"
    )


def _iter_hashable_fields(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        field_path = prefix + quoted(field.name)
        if not re.search(r"\b(map<|variant\b)", field.dataType.simpleString()):
            yield field_path
        elif isinstance(field.dataType, StructType):
            yield from _iter_hashable_fields(field.dataType, f"{field_path}.")


def salted_join(
    frame: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_bytes: str | None = None,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``semi`` or ``anti`` shuffle join, salting the hot keys of ``frame``.

    The rows of each hot key are spread over as many tasks as needed, and the matching rows of ``table`` are replicated
    to each. A key can be hot by row count or by bytes, such as a huge file with only a few thousand blocks. Pass a
    cheaper row size expression as ``row_bytes`` to avoid computing every column during skew detection.
    """
    hot_keys = _find_hot_keys(frame, keys, row_bytes or _row_size_expr(frame.schema))
    hot_slots = project(hot_keys, "_tasks", _slot=f"pmod(_hash, {_SALT_SLOTS})")
    checkpointed_slots, metrics = measured_checkpoint(hot_slots, keys="count(*)")
    if not metrics["keys"]:
        return frame.join(table.hint("merge"), list(keys), how)
    tasks_per_slot = broadcast(
        aggregate_by(checkpointed_slots, ["_slot"], _tasks="max(_tasks)")
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        slotted_df = with_columns(
            df, _slot=f"pmod(xxhash64({_quoted_column_list(keys)}), {_SALT_SLOTS})"
        ).join(tasks_per_slot, "_slot", "left")
        return with_columns(slotted_df, _salt=salt_expr).drop("_slot", "_tasks")

    # Derive the salt from the row's content, so a retried task sends each row to the same partition.
    hashable_columns = ", ".join(_iter_hashable_fields(frame.schema))
    left = with_salt(
        frame, f"if(_tasks IS NULL, 0, int(pmod(xxhash64({hashable_columns}), _tasks)))"
    )
    right = with_salt(table, "explode(sequence(0, coalesce(_tasks, 1) - 1))")
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


class Lookup:
    """A lookup table that is broadcast if its measured size allows, and otherwise shuffled with hot keys salted."""

    def __init__(self, table: DataFrame, *keys: str):
        self.keys = list(keys)
        self.table, metrics = measured_checkpoint(
            table, size=f"coalesce(sum({_row_size_expr(table.schema)}), 0)"
        )
        self.is_small = metrics["size"] <= BROADCAST_BYTES.of(table.sparkSession)

    def join(
        self, frame: DataFrame, how: str = "inner", match_filter: str | None = None
    ) -> DataFrame:
        """Run an ``inner``, ``left``, ``semi`` or ``anti`` join with ``frame`` on the left.

        In a left join, ``match_filter`` may identify the only rows that can match, so the rest skip the shuffle.
        """
        if self.is_small:
            return frame.join(broadcast(self.table), self.keys, how)
        if match_filter is None:
            return salted_join(frame, self.table, self.keys, how)
        joined_df = salted_join(frame.where(match_filter), self.table, self.keys, how)
        return joined_df.unionByName(
            frame.where(f"({match_filter}) IS NOT TRUE"), allowMissingColumns=True
        )


def with_range_slices(
    frame: DataFrame,
    order: Sequence[str],
    num_slices: int,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Range-partition the rows into slices of roughly equal size and add the partition ID as ``slice``.

    The result is materialized, because Spark resamples the range boundaries each time it evaluates the plan.
    """
    return materialize(
        with_columns(
            frame.repartitionByRange(num_slices, *map(quoted, order)),
            slice="spark_partition_id()",
        )
    )


def sort_by_numeric_column(
    frame: DataFrame, column: str, num_partitions: int
) -> DataFrame:
    """Sort expensive-to-compute rows by a numeric column, nulls first.

    Spark's built-in sort would compute the rows twice, because it samples them to find range boundaries.
    """
    bounds = frame.approxQuantile(
        column,
        [i / num_partitions for i in range(num_partitions)],
        0.1 / num_partitions,
    )[1:]
    partition_id_expr = f"size(filter(cast({literal(bounds)} AS array<double>), bound -> bound < {quoted(column)}))"
    return frame.repartitionById(
        num_partitions, F.expr(partition_id_expr)
    ).sortWithinPartitions(column)


def _running_total_expr(amount: str, keys: Sequence[str], order: Sequence[str]) -> str:
    return f"sum({amount}) OVER (PARTITION BY {_quoted_column_list(keys)} ORDER BY {_quoted_column_list(order)} ROWS UNBOUNDED PRECEDING)"


@dataclass(frozen=True)
class SkewAwareGroups:
    """Per-key window calculations that fall back to aggregates and joins when a group is too large for one task."""

    frame: DataFrame
    keys: tuple[str, ...]
    rows: int
    has_hot_group: bool

    @classmethod
    def of(cls, frame: DataFrame, *keys: str) -> Self:
        """Checkpoint and count the rows, and detect hot groups. Keys must not be null."""
        checkpointed_df, metrics = measured_checkpoint(frame, size="count(*)")
        row_count = metrics["size"]
        if get_task_count(frame, row_count) > 1:
            return cls(
                checkpointed_df,
                keys,
                row_count,
                has_hot_group=not _find_hot_keys(checkpointed_df, keys).isEmpty(),
            )
        # Spark sizes tasks by bytes, so it would run the windows over a small, narrow input on a single core.
        num_partitions = min(
            frame.sparkSession.sparkContext.defaultParallelism,
            1 + row_count // _MIN_ROWS_PER_TASK,
        )
        return cls(
            checkpointed_df.repartition(num_partitions, *map(quoted, keys)),
            keys,
            row_count,
            has_hot_group=False,
        )

    @classmethod
    def bounded(cls, frame: DataFrame, *keys: str) -> Self:
        """Create groups without skew detection. The caller guarantees that each group fits in one task."""
        return cls(
            repartition_across_cores(frame, *keys), keys, rows=0, has_hot_group=False
        )

    def with_totals(self, **aggregates: str) -> Self:
        """Add group-level aggregates to every row. Each expression must be a single aggregate call."""
        if self.has_hot_group:
            totals_lookup = Lookup(
                aggregate_by(self.frame, self.keys, **aggregates), *self.keys
            )
            return replace(self, frame=totals_lookup.join(self.frame))
        over_clause = f"OVER (PARTITION BY {_quoted_column_list(self.keys)})"
        return replace(
            self,
            frame=with_columns(
                self.frame,
                **{name: f"{expr} {over_clause}" for name, expr in aggregates.items()},
            ),
        )

    def with_running_total(
        self, output_column: str, order: Sequence[str], weight: str = "1L"
    ) -> Self:
        """Add the sum of ``weight`` up to and including each row. The default weight gives 1-based row numbers."""
        if self.has_hot_group:
            running_totals = self.sliced_running_total(
                output_column, order, weight
            ).drop("group_total")
            return replace(self, frame=checkpoint(running_totals))
        return replace(
            self,
            frame=with_columns(
                self.frame,
                **{output_column: _running_total_expr(weight, self.keys, order)},
            ),
        )

    def sliced_running_total(
        self,
        output_column: str,
        order: Sequence[str],
        weight: str,
        slice_filter: str = "true",
    ) -> DataFrame:
        """Add ``group_total`` and a running total, computed per ordered slice and offset by the preceding slices.

        Only rows of slices that match ``slice_filter`` are returned. The filter can reference ``group_total`` and the
        running totals at the slice boundaries, ``before_slice`` and ``through_slice``.
        """
        sliced_df = with_range_slices(
            self.frame, [*self.keys, *order], 2 * get_task_count(self.frame, self.rows)
        )
        slice_keys = [*self.keys, "slice"]
        slice_totals = with_columns(
            aggregate_by(sliced_df, slice_keys, slice_total=f"sum({weight})"),
            through_slice=_running_total_expr("slice_total", self.keys, ["slice"]),
            group_total=f"sum(slice_total) OVER (PARTITION BY {_quoted_column_list(self.keys)})",
        )
        offsets = with_columns(
            slice_totals, before_slice="through_slice - slice_total"
        ).where(slice_filter)
        joined_df = Lookup(
            offsets.drop("slice_total", "through_slice"), *slice_keys
        ).join(sliced_df)
        running_totals = with_columns(
            joined_df,
            **{
                output_column: f"before_slice + {_running_total_expr(weight, slice_keys, order)}"
            },
        )
        return running_totals.drop("slice", "before_slice")


def with_row_number(
    frame: DataFrame, output_column: str, order: Sequence[str]
) -> DataFrame:
    """Add a global 1-based row number in the given order. Inputs too large for one task are numbered in slices."""
    return (
        SkewAwareGroups.of(with_columns(frame, _all="0"), "_all")
        .with_running_total(output_column, order)
        .frame.drop("_all")
    )


def _deduplicate_by_key(
    frame: DataFrame, keys: Sequence[str], agg_expr: str
) -> DataFrame:
    aliased_keys = {f"_key{i}": key for i, key in enumerate(keys)}
    keyed_df = project(frame, "*", _row="struct(*)", **aliased_keys)
    return aggregate_by(keyed_df, list(aliased_keys), _row=agg_expr).select("_row.*")


def first_per_key(frame: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest ``order`` for each key. Both are SQL expressions, and null keys form one group.

    Partial aggregation means that each task shuffles at most one row per key.
    """
    return _deduplicate_by_key(frame, keys, f"min_by(_row, {order})")


def last_per_key(frame: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` for each key. See ``first_per_key``."""
    return _deduplicate_by_key(frame, keys, f"max_by(_row, {order})")


def collect_ordered_expr(item: str, order: str) -> str:
    """Build an aggregate that collects non-null items into an ordered array. Use only on groups of bounded size."""
    return f"sort_array(collect_list(struct({order} AS place, {item} AS item)) FILTER (WHERE {item} IS NOT NULL)).item"


def concat_values_by_key(
    frame: DataFrame, key: str, order: str, separator: str, **items: str
) -> DataFrame:
    """Return, per key, ``row_count`` and each item's non-null values concatenated in order (null if there are none).

    Ranges of a large group are sorted and concatenated in separate tasks, so the final step only merges strings.
    """

    def build_concat_aggs(order_by: str) -> dict[str, str]:
        template = "if(count({0}) > 0, array_join({1}, {2}), NULL)"
        return {
            name: template.format(
                name, collect_ordered_expr(name, order_by), literal(separator)
            )
            for name in items
        }

    projected_df = project(
        frame, key, order, **{name: f"string({expr})" for name, expr in items.items()}
    )
    sliced_df = with_columns(
        projected_df.repartitionByRange(key, order), slice="spark_partition_id()"
    )
    partial_results = aggregate_by(
        sliced_df,
        [key, "slice"],
        row_count="count(*)",
        **build_concat_aggs(order_by=order),
    )
    return aggregate_by(
        partial_results,
        [key],
        row_count="sum(row_count)",
        **build_concat_aggs(order_by="slice"),
    )
