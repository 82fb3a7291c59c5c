"""Profile the formats of text columns and detect outliers such as mistyped phone numbers, codes and dates."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from rxassay.functions.sql import (
    with_columns,
    literal,
    evaluate_once,
    project,
    quoted,
    aggregate_by,
)
from rxassay.functions.text import is_blank, nullify
from rxassay.functions.types import is_text
from rxassay.operators.cells import COLUMN_KEY, Cells, TablesByName
from rxassay.operators.skew import Lookup
from rxassay.sources.scratch import checkpoint

RARE_PCT = 1
IRREGULAR_PCT = 5

_COLUMNS_PER_SCAN = 6


def cell_format_expr(text: str) -> str:
    """Build SQL that replaces each run of letters with A and each digit with 9, so Rx-0042 becomes A-9999."""
    letters_masked = f"regexp_replace({text}, {literal(r'[\p{L}\p{M}]+')}, 'A')"
    return f"regexp_replace({letters_masked}, {literal(r'\p{Nd}')}, '9')"


def _with_cell_format(cells: Cells) -> DataFrame:
    non_missing = cells.frame.where(
        f"{nullify('text')} IS NOT NULL AND NOT {is_blank('text')}"
    )
    return with_columns(
        non_missing, cell_format=evaluate_once(cell_format_expr("text"))
    )


def count_column_formats(tables: TablesByName) -> DataFrame:
    """Count the cells per text column and ``cell_format`` as ``format_cells``, excluding missing values."""
    cells = Cells(
        tables, lambda _, field: is_text(field), columns_per_scan=_COLUMNS_PER_SCAN
    )
    counts = aggregate_by(
        _with_cell_format(cells), ["place", "cell_format"], format_cells="count(*)"
    )
    return project(cells.named(counts), *COLUMN_KEY, "cell_format", "format_cells")


def _get_formatted_cells(
    tables: TablesByName, columns: Collection[tuple[str, str]], key_column: str
) -> DataFrame:
    cells = Cells(
        tables,
        lambda table_name, field: (table_name, field.name) in columns,
        carried=[f"{quoted(key_column)} AS position"],
        columns_per_scan=_COLUMNS_PER_SCAN,
    )
    return cells.named(_with_cell_format(cells))


def format_outliers(
    tables: TablesByName,
    key_column: str,
    rare_pct: float = RARE_PCT,
    irregular_pct: float = IRREGULAR_PCT,
) -> DataFrame:
    """Return cells with a rare format in otherwise consistently formatted columns, with their row's ``key_column``.

    A format is rare if it covers less than ``rare_pct`` percent of its column's cells. Columns where more than
    ``irregular_pct`` percent of cells have a rare format, such as free text, have no dominant format and are skipped.
    Formats are counted in one scan, and only columns with outliers are read again.
    """
    format_counts = checkpoint(count_column_formats(tables))
    mode_expr = "min(struct(-format_cells, cell_format)).cell_format"
    column_stats = Lookup(
        aggregate_by(
            format_counts,
            COLUMN_KEY,
            checked_cells="sum(format_cells)",
            usual_format=mode_expr,
        ),
        *COLUMN_KEY,
    )
    rare_formats = column_stats.join(format_counts).where(
        f"100 * format_cells < {rare_pct}BD * checked_cells"
    )
    is_regular = f"100 * sum(format_cells) <= {irregular_pct}BD * max(checked_cells)"
    regular_columns = Lookup(
        project(
            aggregate_by(rare_formats, COLUMN_KEY, is_regular=is_regular).where(
                "is_regular"
            ),
            *COLUMN_KEY,
        ),
        *COLUMN_KEY,
    )
    outlier_formats = Lookup(
        regular_columns.join(rare_formats), *COLUMN_KEY, "cell_format"
    )
    return project(
        outlier_formats.join(
            _get_formatted_cells(
                tables, set(regular_columns.table.collect()), key_column
            )
        ),
        *COLUMN_KEY,
        f"position AS {quoted(key_column)}",
        "text AS cell_text",
        *("cell_format", "usual_format", "format_cells", "checked_cells"),
    )
