"""Column-level data quality checks for missing values, duplicates, PII and encoded values."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from rxassay.functions.content import encrypted_tests, sensitive_tests
from rxassay.functions.numbers import percent
from rxassay.functions.sql import with_columns, literal, project, quoted, aggregate_by
from rxassay.functions.types import is_missing, is_text
from rxassay.operators.cells import (
    COLUMN_KEY,
    Cells,
    TablesByName,
    aggregate_per_column,
    aggregate_tables,
)

CHECKS = ("mandatory", "unique", "sensitive", "encrypted")
PATTERN_TESTS = {"sensitive": sensitive_tests, "encrypted": encrypted_tests}

# Table name -> column name -> names of the checks that the column must pass.
TableChecks = Mapping[str, Mapping[str, Collection[str]]]

_PCT = percent("hits", "total_records")
_TOTALS_DDL = "hits bigint, total_records bigint"
_DUPLICATE_AGGS = {
    "hits": "sum(if(copies > 1, copies, 0))",
    "duplicate_values": "count_if(copies > 1 AND NOT is_null)",
    "total_records": "sum(copies * values)",
}


def _missing_count_aggs(field: StructField) -> dict[str, str]:
    return {"hits": f"count_if({is_missing(field)})", "total_records": "count(*)"}


def _pattern_count_aggs(check: str, field: StructField) -> dict[str, str]:
    predicates = PATTERN_TESTS[check](quoted(field.name))
    aggs = {
        name: f"count_if({predicate})" if is_text(field) else "0L"
        for name, predicate in predicates.items()
    }
    return {**aggs, "hits": " + ".join(aggs.values()), "total_records": "count(*)"}


def null_check(tables: TablesByName) -> DataFrame:
    """Count the values in each column that are null, non-finite, blank or a null placeholder string."""
    return with_columns(
        aggregate_per_column(tables, _missing_count_aggs, _TOTALS_DDL), pct=_PCT
    )


def monthly_null_trend(
    table: DataFrame, columns: Collection[str], time_column: str
) -> DataFrame:
    """Run the null check per calendar month, with the month-over-month change if the previous month has rows."""
    aggs = [
        {"column_name": literal(name), **_missing_count_aggs(table.schema[name])}
        for name in columns
    ]
    dated_df = table.where(f"{quoted(time_column)} IS NOT NULL")
    month_expr = f"trunc(date({quoted(time_column)}), 'month')"
    monthly_df = aggregate_tables(
        {"table": dated_df},
        {"table": aggs},
        f"column_name string, {_TOTALS_DDL}",
        dataset=month_expr,
    )
    rates_df = project(
        monthly_df,
        "date(dataset) AS month_start",
        "column_name",
        "total_records",
        "hits",
        pct=_PCT,
    )
    window = "OVER (PARTITION BY column_name ORDER BY month_start)"
    is_consecutive = f"add_months(lag(month_start) {window}, 1) = month_start"
    return with_columns(
        rates_df,
        pct_change=f"if({is_consecutive}, round(pct - lag(pct) {window}, 2), NULL)",
    )


def duplicate_check(tables: TablesByName) -> DataFrame:
    """Count, per column, all rows with a duplicated value and the distinct non-null values that are duplicated."""
    cells = Cells(tables)
    return with_columns(
        cells.count_per_column(cells.frequencies(), **_DUPLICATE_AGGS), pct=_PCT
    )


def _run_pattern_check(check: str, tables: TablesByName) -> DataFrame:
    counts_ddl = ", ".join(f"{name} bigint" for name in PATTERN_TESTS[check]("text"))
    return with_columns(
        aggregate_per_column(
            tables,
            lambda field: _pattern_count_aggs(check, field),
            f"{counts_ddl}, {_TOTALS_DDL}",
        ),
        pct=_PCT,
    )


def sensitive_check(tables: TablesByName) -> DataFrame:
    """Count, per column, strings with an email address, card number or phone number; each can match all three."""
    return _run_pattern_check("sensitive", tables)


def encrypted_check(tables: TablesByName) -> DataFrame:
    """Count, per column, strings that look like a hexadecimal or base64 digest; hexadecimal ones count twice."""
    return _run_pattern_check("encrypted", tables)


def format_check_results(counts_df: DataFrame) -> DataFrame:
    """Format per-column check counts for reporting, adding ``pct`` and a ``detail`` message."""
    detail = """CASE check_name
        WHEN 'mandatory' THEN concat('(', string(hits), ' null values)')
        WHEN 'unique' THEN concat('(', string(duplicate_values), ' duplicate values)')
        ELSE concat('(', check_name, ' values)')
    END"""
    columns = ("dataset", "check_name", "column_name", "hits", "total_records")
    return project(counts_df, *columns, pct=_PCT, detail=detail)


def rule_checks(
    tables: TablesByName, checks: TableChecks, dataset: str | None = None
) -> DataFrame:
    """Run the configured checks and return one row per table, check and column.

    If a ``dataset`` expression is given, results are grouped by it instead of by table. Columns without a check are
    not read, and only columns with a uniqueness check have their values shuffled.
    """

    def get_checks(name: str, field: StructField) -> Collection[str]:
        return checks.get(name, {}).get(field.name, ())

    def build_aggs(check: str, field: StructField) -> dict[str, str]:
        aggs = (
            _missing_count_aggs(field)
            if check == "mandatory"
            else _pattern_count_aggs(check, field)
        )
        labels = {"column_name": literal(field.name), "check_name": literal(check)}
        return {**labels, "hits": aggs["hits"], "total_records": "count(*)"}

    aggs_by_table = {
        name: [
            build_aggs(check, field)
            for field in table.schema
            for check in get_checks(name, field)
            if check != "unique"
        ]
        for name, table in tables.items()
    }
    row_checks_df = aggregate_tables(
        tables,
        aggs_by_table,
        f"column_name string, check_name string, {_TOTALS_DDL}",
        dataset,
    )
    cells = Cells(
        tables, lambda name, field: "unique" in get_checks(name, field), dataset=dataset
    )
    frequencies_df = cells.frequencies(screened=False)
    duplicates_df = (
        aggregate_by(frequencies_df, COLUMN_KEY, **_DUPLICATE_AGGS)
        if dataset
        else cells.count_per_column(frequencies_df, **_DUPLICATE_AGGS)
    )
    return format_check_results(
        row_checks_df.unionByName(
            with_columns(duplicates_df, check_name="'unique'"), allowMissingColumns=True
        )
    )
