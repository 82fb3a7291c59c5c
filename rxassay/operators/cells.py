"""Two strategies for processing every column of several typed tables at once.

Metrics that need no grouping by value are aggregated in wide format and only the result is unpivoted
(``aggregate_per_column``). Value counts use the long format (``Cells``), so that a single shuffle covers all
columns.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import cached_property, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, StructField

from rxassay.functions.numbers import finite_or_null, format_plain_decimal
from rxassay.functions.sql import (
    with_columns,
    literal,
    is_in,
    project,
    quoted,
    named_struct,
    aggregate_by,
)
from rxassay.functions.text import LONG_TEXT_BYTES, hash_if_long, is_missing_text
from rxassay.functions.types import is_numeric, exact_text_if_lossy, type_label
from rxassay.operators.bloom import BloomFilter
from rxassay.sources.tables import create_local_df

TablesByName = Mapping[str, DataFrame]

COLUMN_KEY = ("dataset", "column_name")
IS_NULL = "(text IS NULL AND number IS NULL)"
IS_MISSING = f"(number IS NULL AND {is_missing_text('text')})"
# A cell's value formatted for display.
DISPLAY_VALUE = f"coalesce(text, if(data_type = 'int', string(try_cast(number AS bigint)), {format_plain_decimal('number')}))"

# Scan wide tables in batches of columns. This reads no extra bytes from Parquet, lets the scans run in
# parallel, and keeps the generated code small enough for the JVM to compile.
COLUMNS_PER_SCAN = 16


def get_spark_session(tables: TablesByName) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def select_columns_where(
    tables: TablesByName, predicate: Callable[[StructField], object]
) -> dict[str, DataFrame]:
    """Return each table with only the columns that satisfy ``predicate``."""
    return {
        name: project(
            table, *(quoted(field.name) for field in table.schema if predicate(field))
        )
        for name, table in tables.items()
    }


def column_membership_expr(columns: Mapping[str, Iterable[str]]) -> str:
    """Build a SQL predicate that matches ``dataset`` and ``column_name`` against each dataset's listed columns."""
    conditions = (
        f"dataset = {literal(name)} AND {is_in('column_name', names)}"
        for name, names in columns.items()
    )
    return f"({' OR '.join(conditions)})"


def aggregate_tables(
    tables: TablesByName,
    aggs_by_table: Mapping[str, Sequence[Mapping[str, str]]],
    schema: str,
    dataset: str | None = None,
) -> DataFrame:
    """Aggregate each table into one row per mapping in ``aggs_by_table``; ``schema`` is the DDL of one mapping.

    The ``dataset`` column holds the table name. If a ``dataset`` expression is given, rows are grouped by it instead.
    """
    dfs = []
    for name, table in tables.items():
        grouped = (
            table.groupBy(expr(f"{dataset} AS dataset")) if dataset else table.groupBy()
        )
        for batch in batched(aggs_by_table[name], COLUMNS_PER_SCAN):
            agg_df = grouped.agg(
                expr(
                    f"array({', '.join(named_struct(**aggs) for aggs in batch)}) AS results"
                )
            )
            dfs.append(
                project(
                    agg_df,
                    "dataset" if dataset else f"{literal(name)} AS dataset",
                    "results",
                )
            )
    if not dfs:
        return create_local_df(
            get_spark_session(tables), [], f"dataset string, {schema}"
        )
    return project(union_all(dfs), "dataset", "inline_outer(results)")


def aggregate_per_column(
    tables: TablesByName,
    build_aggs: Callable[[StructField], Mapping[str, str]],
    schema: str,
    dataset: str | None = None,
) -> DataFrame:
    """Return one row per column with the aggregates from ``build_aggs``, including the columns of empty tables."""
    aggs_by_table = {
        name: [
            {"column_name": literal(field.name), **build_aggs(field)}
            for field in table.schema
        ]
        for name, table in tables.items()
    }
    return aggregate_tables(
        tables, aggs_by_table, f"column_name string, {schema}", dataset
    )


def _cell_struct_expr(column_index: int, field: StructField) -> str:
    name = quoted(field.name)
    text = "string(NULL)"
    number = "double(NULL)"
    if not is_numeric(field):
        text = f"string({name})"
    elif isinstance(field.dataType, (FloatType, DoubleType)):
        number = finite_or_null(name)
    else:
        text = exact_text_if_lossy(name, field.dataType.simpleString())
        number = f"double({name})"
    return named_struct(place=str(column_index), text=text, number=number)


class Cells:
    """Tables unpivoted to long format: ``frame`` has one row per cell, and ``place`` is its index into ``columns``.

    Numeric values are stored in ``number`` and all others in ``text``; both are null for a null cell. An exact
    number that would lose precision as a double sets both, so equal (text, number) pairs always mean equal values.

    ``column_filter`` selects the columns to unpivot. A ``dataset`` expression defines datasets by its values rather
    than by table, and ``carried`` expressions are passed through from the source row. Lowering ``columns_per_scan``
    creates more, smaller tasks, which suits expensive per-cell processing.
    """

    def __init__(
        self,
        tables: TablesByName,
        column_filter: Callable[[str, StructField], object] = lambda table, field: True,
        dataset: str | None = None,
        carried: Sequence[str] = (),
        columns_per_scan: int = COLUMNS_PER_SCAN,
    ):
        fields = [
            (name, field)
            for name, table in tables.items()
            for field in table.schema
            if column_filter(name, field)
        ]
        self.columns = [(name, field.name, type_label(field)) for name, field in fields]
        self._spark = get_spark_session(tables)
        self._group = ["dataset"] if dataset else []
        self._tables = tables
        self._fields = fields
        self._columns_per_scan = columns_per_scan
        self._copied = [f"{dataset} AS dataset", *carried] if dataset else carried

    @cached_property
    def frame(self) -> DataFrame:
        return self.at(range(len(self._fields)))

    def at(self, column_indexes: Collection[int]) -> DataFrame:
        """Return the cells of the given columns without reading the others."""
        dfs = []
        for name, table in self._tables.items():
            cell_exprs = [
                _cell_struct_expr(i, self._fields[i][1])
                for i in column_indexes
                if self._fields[i][0] == name
            ]
            for batch in batched(cell_exprs, self._columns_per_scan):
                dfs.append(
                    project(table, *self._copied, f"inline(array({', '.join(batch)}))")
                )
        placeholder_exprs = (
            "0 AS place",
            "string(NULL) AS text",
            "double(NULL) AS number",
        )
        return union_all(
            dfs
            or [
                project(
                    next(iter(self._tables.values())), *self._copied, *placeholder_exprs
                ).limit(0)
            ]
        )

    def labelled(self, rows: DataFrame) -> DataFrame:
        """Add ``dataset``, ``column_name`` and ``data_type`` columns, looked up by ``place``."""
        label_exprs = {
            label: f"cast({literal([column[i] for column in self.columns])} AS array<string>)[place]"
            for i, label in enumerate((*COLUMN_KEY, "data_type"))
            if label not in self._group
        }
        return with_columns(rows, **label_exprs)

    def named(self, rows: DataFrame) -> DataFrame:
        return self.labelled(rows).drop("place")

    def value_counts(self, **extra_aggs: str) -> DataFrame:
        """Return one labelled row per column and distinct value, including null, with its count in ``copies``."""
        return self.named(
            aggregate_by(
                self.frame,
                [*self._group, "place", "text", "number"],
                copies="count(*)",
                **extra_aggs,
            )
        )

    def screened(self, scope: str = "place") -> DataFrame:
        """Return the cells with a compact ``stand_in`` grouping key, which avoids shuffling long strings.

        A Bloom filter identifies most long strings that are unique within their ``scope`` and flags them ``single``.
        These only need counting, so they share an empty key. All other long strings are keyed by their hash.
        """
        is_long = f"octet_length(text) >= {LONG_TEXT_BYTES}"
        hash_expr = f"xxhash64({scope}, text)"
        duplicate_filter = BloomFilter.of_repeats(self.frame.where(is_long), hash_expr)
        probed_df = duplicate_filter.tested(
            self.frame, f"if({is_long}, {hash_expr}, NULL)", "may_repeat"
        )
        flagged_df = with_columns(
            probed_df, single=f"({is_long}) IS TRUE AND NOT may_repeat"
        ).drop("may_repeat")
        return with_columns(
            flagged_df, stand_in=f"if(single, '', {hash_if_long('text')})"
        )

    def frequencies(self, screened: bool = True) -> DataFrame:
        """Return per-column frequencies: ``values`` distinct values occur ``copies`` times; null has its own row.

        Bloom filter screening costs an extra scan, which is worthwhile when columns may contain free text.
        """
        cells_df = (
            self.screened()
            if screened
            else with_columns(self.frame, single="false", stand_in=hash_if_long("text"))
        )
        counts_df = aggregate_by(
            cells_df,
            [*self._group, "place", "single", "stand_in", "number"],
            cells="count(*)",
        )
        frequency_exprs = {
            "copies": "if(single, 1, cells)",
            "values": "if(single, cells, 1)",
        }
        is_null = "stand_in IS NULL AND number IS NULL"
        return self.named(
            project(
                counts_df, *self._group, "place", **frequency_exprs, is_null=is_null
            )
        )

    def count_per_column(self, rows: DataFrame, **aggs: str) -> DataFrame:
        """Aggregate labelled rows by column, filling in zeros for columns with no rows."""
        columns_df = create_local_df(
            self._spark, self.columns, "dataset string, column_name string"
        )
        return columns_df.join(
            aggregate_by(rows, COLUMN_KEY, **aggs), list(COLUMN_KEY), "left"
        ).fillna(0)


def table_columns(tables: TablesByName) -> DataFrame:
    """Return one row of metadata per column, using only the table schemas."""
    rows = [
        (name, field.name, position, type_label(field))
        for name, table in tables.items()
        for position, field in enumerate(table.schema, start=1)
    ]
    schema = (
        "dataset string, column_name string, column_sequence bigint, data_type string"
    )
    return create_local_df(get_spark_session(tables), rows, schema)


def table_shapes(tables: TablesByName, dataset: str | None = None) -> DataFrame:
    """Count the rows, columns and distinct column names of each table."""

    def build_shape_aggs(columns: list[str]) -> dict[str, str]:
        column_counts = {
            "total_columns": f"{len(columns)}L",
            "distinct_columns": f"{len(set(columns))}L",
        }
        return {"total_rows": "count(*)", **column_counts}

    aggs_by_table = {
        name: [build_shape_aggs(table.columns)] for name, table in tables.items()
    }
    return aggregate_tables(
        tables,
        aggs_by_table,
        "total_rows bigint, total_columns bigint, distinct_columns bigint",
        dataset,
    )
