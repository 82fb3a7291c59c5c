"""Infer the catalog of typed tables from a full scan, and audit their date and currency columns."""

from collections.abc import Callable, Sequence
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructField

from rxassay.functions.content import content_flags
from rxassay.functions.dates import (
    MONTH_FIRST_FORMATS,
    date_format_bitmask,
    detect_date_format,
)
from rxassay.functions.money import (
    MONEY_COLUMN_PATTERN,
    classify_amount_error,
    strip_amount_formatting,
)
from rxassay.functions.numbers import finite_or_null, percent
from rxassay.functions.sql import with_columns, is_in, project, quoted, aggregate_by
from rxassay.functions.text import LONG_TEXT_BYTES
from rxassay.functions.types import NUMERIC_TYPES, is_numeric, is_text
from rxassay.operators.cells import (
    COLUMN_KEY,
    COLUMNS_PER_SCAN,
    IS_MISSING,
    IS_NULL,
    DISPLAY_VALUE,
    Cells,
    TablesByName,
    column_membership_expr,
    aggregate_per_column,
    get_spark_session,
    table_columns,
)
from rxassay.operators.counters import auto_increment_columns
from rxassay.session import run_concurrently
from rxassay.sources.tables import create_local_df

SAMPLE_ROWS = 100

# Sample sizes for detecting content flags and duplicates before the full scan.
_EVIDENCE_SAMPLE_ROWS = 200
_DUPLICATE_SAMPLE_ROWS = 1000
_TESTED_COLUMNS_PER_SCAN = 6
_RECURRING_SHARE = 0.8
_KEY_COUNT_AGGS = {
    "total_rows": "sum(copies * values)",
    "null_count": "sum(if(is_null, copies, 0))",
    "distinct_count": "sum(if(is_null, 0, values))",
}
_KEY_FLAGS = {
    "is_mandatory": "null_count = 0",
    "is_unique": "distinct_count = total_rows",
}


def head_sample(
    df: DataFrame, order_by: str, group_by: str, num_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the first ``num_rows`` rows of each group, numbered by ``sample_no``.

    Spark applies the rank limit in each task before the shuffle, so even a large group shuffles few rows.
    """
    rank = f"row_number() OVER (PARTITION BY {quoted(group_by)} ORDER BY {quoted(order_by)})"
    return with_columns(
        with_columns(df, sample_no=rank).where(f"sample_no <= {num_rows}"),
        sample_no="bigint(sample_no)",
    )


def profile_key_columns(tables: TablesByName) -> DataFrame:
    """Compute exact null and distinct counts for every column and flag primary key candidates."""
    cells = Cells(tables)
    counts = cells.count_per_column(cells.frequencies(), **_KEY_COUNT_AGGS)
    return with_columns(
        counts, **_KEY_FLAGS, is_primary_key=" AND ".join(_KEY_FLAGS.values())
    )


def column_extents(tables: TablesByName) -> DataFrame:
    """Return the maximum length of each text column and the maximum value of each numeric column."""

    def build_max_aggs(field: StructField) -> dict[str, str]:
        return {
            "max_length": (
                f"bigint(max(length({quoted(field.name)})))"
                if is_text(field)
                else "bigint(NULL)"
            ),
            "max_value": f"max({finite_or_null(quoted(field.name)) if is_numeric(field) else 'double(NULL)'})",
        }

    return aggregate_per_column(
        tables, build_max_aggs, "max_length bigint, max_value double"
    )


def _auto_increment_predicate(tables: TablesByName, order_by: str) -> str:
    tasks = [
        partial(auto_increment_columns, table, order_by) for table in tables.values()
    ]
    return column_membership_expr(
        dict(zip(tables, run_concurrently(get_spark_session(tables), tasks)))
    )


def _collect_column_evidence(
    tables: TablesByName, order_by: str, sample_evidence: Sequence[Row] = ()
) -> list[Row]:
    """Collect each column's content flags, date formats and null presence. Each task shuffles one row per column.

    Checks already resolved by ``sample_evidence``, which comes from a subset of the same rows, are skipped. Columns
    with short, low-cardinality values in the sample are deduplicated before they are checked.
    """

    def skip_if_resolved(
        is_resolved: Callable[[Row], object], resolved_value: str, check_expr: str
    ) -> str:
        return f"if({is_in('place', [row.place for row in sample_evidence if is_resolved(row)])}, {resolved_value}, {check_expr})"

    cells = Cells(
        tables,
        lambda _, field: field.name != order_by,
        carried=[f"{quoted(order_by)} AS position"],
        columns_per_scan=(
            _TESTED_COLUMNS_PER_SCAN if sample_evidence else COLUMNS_PER_SCAN
        ),
    )
    low_cardinality_indices = sorted(row.place for row in sample_evidence if row.recurs)
    cells_df = cells.at(
        [
            index
            for index in range(len(cells.columns))
            if index not in low_cardinality_indices
        ]
    )
    if low_cardinality_indices:
        distinct_df = aggregate_by(
            cells.at(low_cardinality_indices),
            ["place", "text", "number"],
            position="min(position)",
        )
        cells_df = cells_df.unionByName(distinct_df)
    values_df = with_columns(
        cells.labelled(cells_df),
        shown=f"if({is_in('data_type', ('string', 'boolean', *NUMERIC_TYPES))}, {DISPLAY_VALUE}, NULL)",
        layouts=skip_if_resolved(
            lambda row: not row.shared_layouts,
            "0",
            f"if(data_type = 'string', {date_format_bitmask('text')}, 0)",
        ),
    )
    flag_aggs = {
        flag: f"coalesce(bool_or({skip_if_resolved(itemgetter(flag), 'true', check_expr)}), false)"
        for flag, check_expr in content_flags("shown", "lowered").items()
    }
    date_format_aggs = {
        "first_layouts": "min_by(layouts, position)",
        "shared_layouts": "bit_and(layouts)",
    }
    normalized_df = with_columns(values_df, lowered="lower(shown)")
    is_short = f"coalesce(max(octet_length(text)), 0) < {LONG_TEXT_BYTES}"
    should_deduplicate = (
        "false"
        if sample_evidence
        else f"size(collect_set(shown)) < {_RECURRING_SHARE} * count(shown) AND {is_short}"
    )
    evidence_df = aggregate_by(
        normalized_df,
        ["place"],
        has_null=f"bool_or({IS_NULL})",
        recurs=should_deduplicate,
        **date_format_aggs,
        **flag_aggs,
    )
    return cells.labelled(evidence_df).collect()


def _find_unique_columns(
    tables: TablesByName, candidates: set[tuple[str, str]]
) -> set[tuple[str, str]]:
    """Return the candidate columns that have no duplicate values. Only candidates are read and shuffled."""
    frequencies = Cells(
        tables, lambda name, field: (name, field.name) in candidates
    ).frequencies(screened=False)
    return candidates - set(
        project(frequencies.where("copies > 1"), *COLUMN_KEY).distinct().collect()
    )


def _infer_column_properties(tables: TablesByName, order_by: str) -> DataFrame:
    """Infer column properties, using a sample for those that one example can prove and a full scan for the rest."""

    def get_non_null_columns(evidence: Sequence[Row]) -> set[tuple[str, str]]:
        return {(row.dataset, row.column_name) for row in evidence if not row.has_null}

    def sample_tables(num_rows: int) -> TablesByName:
        return {name: table.limit(num_rows) for name, table in tables.items()}

    spark = get_spark_session(tables)
    sample_evidence = _collect_column_evidence(
        sample_tables(_EVIDENCE_SAMPLE_ROWS), order_by
    )
    tasks = [
        lambda: _collect_column_evidence(tables, order_by, sample_evidence),
        lambda: _find_unique_columns(
            sample_tables(_DUPLICATE_SAMPLE_ROWS), get_non_null_columns(sample_evidence)
        ),
    ]
    evidence, candidates = run_concurrently(spark, tasks)
    unique_columns = _find_unique_columns(
        tables, candidates & get_non_null_columns(evidence)
    )
    flags = list(content_flags("shown"))
    property_rows = [
        (
            row.dataset,
            row.column_name,
            bool(
                row.shared_layouts
                and row.shared_layouts & row.first_layouts & -row.first_layouts
            ),
            not row.has_null,
            (row.dataset, row.column_name) in unique_columns,
            *(row[flag] for flag in flags),
        )
        for row in evidence
    ]
    flags_schema = ", ".join(
        f"{name} boolean" for name in ("is_date", *_KEY_FLAGS, *flags)
    )
    return create_local_df(
        spark, property_rows, f"dataset string, column_name string, {flags_schema}"
    )


def catalog_tables(tables: TablesByName, order_by: str) -> DataFrame:
    """Build a catalog row for every column except ``order_by``, the unique sort key of each table.

    A text column is typed as a date if the first format that matches its first value matches all values. The
    uniqueness check only shuffles columns with no known nulls or duplicates.
    """
    tasks = [
        lambda: _infer_column_properties(tables, order_by),
        lambda: _auto_increment_predicate(tables, order_by),
    ]
    properties_df, is_auto_increment = run_concurrently(
        get_spark_session(tables), tasks
    )
    columns_df = table_columns(
        {name: table.drop(order_by) for name, table in tables.items()}
    )
    return project(
        columns_df.join(properties_df, list(COLUMN_KEY), "left"),
        *COLUMN_KEY,
        "column_sequence",
        data_type="if(is_date, 'date', data_type)",
        is_numeric=is_in("data_type", NUMERIC_TYPES),
        **{flag: f"coalesce({flag}, true)" for flag in _KEY_FLAGS},
        is_auto_gen=is_auto_increment,
        **{flag: f"coalesce({flag}, false)" for flag in content_flags("shown")},
    )


def count_date_layouts(tables: TablesByName) -> DataFrame:
    """Count the rows in each date format per column, and how many have an ambiguous day and month order."""
    format_expr = f"if({IS_MISSING}, 'missing', coalesce({detect_date_format('text')}, 'unparsed'))"
    values_df = with_columns(Cells(tables).value_counts(), layout=format_expr)
    month, day = (
        f"try_cast(regexp_extract(text, '([0-9]+).([0-9]+)', {group}) AS int)"
        for group in (1, 2)
    )
    is_ambiguous = (
        f"{is_in('layout', MONTH_FIRST_FORMATS)} AND {day} <= 12 AND {day} != {month}"
    )
    ambiguous_count = f"sum(if({is_ambiguous}, copies, 0))"
    return aggregate_by(
        values_df,
        [*COLUMN_KEY, "layout"],
        row_count="sum(copies)",
        ambiguous_rows=ambiguous_count,
    )


def _is_currency_candidate(field: StructField) -> bool:
    return (is_text(field) or is_numeric(field)) and bool(
        MONEY_COLUMN_PATTERN.search(field.name.lower())
    )


def audit_currency_columns(tables: TablesByName) -> DataFrame:
    """Count malformed, negative and zero amounts in each text or numeric column with a currency-like name."""
    currency_cells = Cells(tables, lambda _, field: _is_currency_candidate(field))
    values_df = with_columns(
        with_columns(currency_cells.value_counts(), shown=DISPLAY_VALUE),
        bare=strip_amount_formatting("shown"),
    )
    error_types = ("invalid", "negative", "zero")
    counts = currency_cells.count_per_column(
        with_columns(values_df, fault=classify_amount_error("shown", "bare")),
        **{
            f"{error}_count": f"sum(if(fault = '{error}', copies, 0))"
            for error in error_types
        },
        total_records="sum(copies)",
    )
    return with_columns(
        counts,
        **{
            f"{error}_pct": percent(f"{error}_count", "total_records")
            for error in error_types
        },
    )
