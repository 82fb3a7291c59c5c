"""Repairing typed tables: correct names, rewrite dates, cap outliers and drop duplicates, in that order."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from rxassay.functions.dates import normalize_date, us_date
from rxassay.functions.numbers import finite
from rxassay.functions.sql import derive, literal, project, quoted, record, summarize
from rxassay.functions.text import NULL_TOKENS, nullify
from rxassay.functions.types import comparable, is_numeric, is_text
from rxassay.operators.cells import (
    COLUMN,
    Cells,
    Tables,
    narrowed,
    session_of,
    union_all,
)
from rxassay.operators.matching import MATCH_THRESHOLD, NameMatcher
from rxassay.operators.quantiles import FENCE_FACTOR, capped, fences
from rxassay.operators.screening import with_first_copy
from rxassay.operators.selection import is_tall, selected_fences
from rxassay.operators.skew import Lookup, first_per_key
from rxassay.operators.typed_fences import is_exact, typed_fences
from rxassay.session import concurrently
from rxassay.sources.scratch import checkpoint

# A column's lower and upper fence. Decimals are values of its own type; doubles are null if it has no values.
Fences = tuple[float | None, float | None] | tuple[Decimal, Decimal]
Bounds = Mapping[str, Fences]

# The first and last day that can stand in for a missing date.
FILL_RANGE = (date(2010, 1, 1), date(2023, 12, 31))

_LOG_FIELDS = {
    "old_text": "string",
    "new_text": "string",
    "old_number": "double",
    "new_number": "double",
    "kept_row_no": "bigint",
}


def normalize_headers(table: DataFrame) -> DataFrame:
    """Squeeze the white space in column names. Of names that then collide, the first column stays."""
    first_places = {}
    for place, name in enumerate(table.columns):
        first_places.setdefault(" ".join(name.split()), place)
    numbered = table.toDF(*(f"_{place}" for place in range(len(table.columns))))
    return numbered.select(*(f"_{place}" for place in first_places.values())).toDF(
        *first_places
    )


def nullify_tokens(
    table: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS
) -> DataFrame:
    """Turn the spellings of a missing value, and NaN, into nulls."""
    texts = {
        name: nullify(quoted(name), tokens)
        for name, kind in table.dtypes
        if kind == "string"
    }
    numbers = {
        name: f"nanvl({quoted(name)}, NULL)"
        for name, kind in table.dtypes
        if kind in ("float", "double")
    }
    return derive(table, **texts, **numbers)


def with_matched_name(
    table: DataFrame,
    column: str,
    matcher: NameMatcher,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Add ``matched_name``: the dictionary spelling of the column's value, or null without a close match.

    Each distinct name is matched once, however many rows hold it.
    """
    matches = matcher.close_matches(project(table, name=quoted(column)), threshold)
    spellings = Lookup(project(matches, "matched_name", _name="name"), "_name")
    return spellings.join(derive(table, _name=quoted(column)), "left").drop("_name")


def correct_names(
    table: DataFrame,
    column: str,
    matcher: NameMatcher,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Replace each name that has a close match by its dictionary spelling."""
    matched = with_matched_name(table, column, matcher, threshold)
    return derive(
        matched, **{column: f"coalesce(matched_name, {quoted(column)})"}
    ).drop("matched_name")


def normalize_dates(table: DataFrame, *columns: str) -> DataFrame:
    """Rewrite dates as MM/DD/YYYY, keeping what cannot be read."""
    return derive(
        table, **{column: normalize_date(quoted(column)) for column in columns}
    )


def fill_missing_dates(
    table: DataFrame,
    column: str,
    key: str,
    seed: int = 0,
    between: tuple[date, date] = FILL_RANGE,
) -> DataFrame:
    """Give each row without a date a uniformly drawn day. It depends only on ``key`` and ``seed``, so reruns agree."""
    first, last = between
    day = f"date_add(DATE '{first}', int(pmod(xxhash64({int(seed)}L, {quoted(key)}), {(last - first).days + 1})))"
    return derive(
        table, **{column: f"coalesce({nullify(quoted(column))}, {us_date(day)})"}
    )


def _double_fences(
    tables: Tables, lower: float, upper: float, floats_only: bool
) -> dict[str, Bounds]:
    numeric = narrowed(
        tables,
        lambda field: is_numeric(field) and not (floats_only and is_exact(field)),
    )
    bounds = {
        name: dict.fromkeys(table.columns, (None, None))
        for name, table in numeric.items()
    }
    cells = Cells(numeric)
    if any(map(is_tall, tables.values())):
        found = selected_fences(cells.named(cells.frame), COLUMN, lower, upper)
    else:
        found = fences(cells.value_counts(), COLUMN, lower, upper)
    for row in found.collect():
        bounds[row.dataset][row.column_name] = row.lower_bound, row.upper_bound
    return bounds


def table_fences(
    tables: Tables,
    lower: float = FENCE_FACTOR,
    upper: float = FENCE_FACTOR,
    keep_types: bool = False,
) -> dict[str, Bounds]:
    """The fences of every numeric column of the tables: two doubles per column.

    With ``keep_types``, an integer or decimal column gets exact fences of its own type instead. Use that wherever a
    number may have more than 15 digits.
    """
    if not keep_types:
        return _double_fences(tables, lower, upper, floats_only=False)
    searches = [partial(_double_fences, floats_only=True), typed_fences]
    rough, exact = concurrently(
        session_of(tables),
        [partial(search, tables, lower, upper) for search in searches],
    )
    return {name: rough[name] | exact[name] for name in tables}


def _keeps_type(pair: Fences) -> bool:
    return isinstance(pair[0], Decimal)


def _capped_column(field: StructField, pair: Fences) -> str:
    if _keeps_type(pair):
        return capped(
            quoted(field.name),
            *(
                f"cast('{fence:f}' AS {field.dataType.simpleString()})"
                for fence in pair
            ),
        )
    return capped(finite(quoted(field.name)), *map(literal, pair))


def cap_outliers(table: DataFrame, bounds: Bounds) -> DataFrame:
    """Clamp columns to their fences, whose type they take. It is a projection: nothing is shuffled."""
    return derive(
        table,
        **{
            name: _capped_column(table.schema[name], pair)
            for name, pair in bounds.items()
        },
    )


def surviving_rows(
    table: DataFrame, unique_columns: Sequence[str], order_by: str
) -> DataFrame:
    """The ``order_by`` values left after keeping, for each column in turn, the first remaining row per value.

    Nulls count as one value. It is no composite key, so the order of the columns matters.
    """
    values = {
        f"_value{at}": comparable(table.schema[column])
        for at, column in enumerate(unique_columns)
    }
    rows = project(table, quoted(order_by), **values)
    for turn, value in enumerate(values, start=1):
        if turn == len(values):
            return summarize(
                rows, [value], **{order_by: f"min({quoted(order_by)})"}
            ).drop(value)
        rows = first_per_key(rows, [value], quoted(order_by)).drop(value)
    return rows


def drop_duplicates(
    table: DataFrame, unique_columns: Sequence[str], order_by: str
) -> DataFrame:
    """The whole ``surviving_rows``. However many turns there are, whole rows are shuffled at most once."""
    if not unique_columns:
        return table
    survivors = table.join(
        surviving_rows(table, unique_columns, order_by), order_by, "semi"
    )
    return project(survivors, *map(quoted, table.columns))


def _log_entry(action: str, column: str, **values: str) -> str:
    fields = {
        name: f"cast({values.get(name, 'NULL')} AS {kind})"
        for name, kind in _LOG_FIELDS.items()
    }
    return record(action=literal(action), column_name=literal(column), **fields)


@dataclass(frozen=True)
class TableRepair:
    """The full repair of one table. The name and date steps apply only if it has such a text column.

    Identifiers are capped too if ``bounds`` lists them, and rows whose identifiers then collide are dropped.
    """

    table: DataFrame
    order_by: str
    matcher: NameMatcher
    bounds: Bounds
    unique_columns: Sequence[str]
    name_column: str = "product_name"
    date_column: str = "expiry_date"

    def curated(self) -> DataFrame:
        """The repaired rows that survive."""
        return drop_duplicates(
            self._rewritten(self.table), self.unique_columns, self.order_by
        )

    def change_log(self) -> DataFrame:
        """One row per changed cell with its old and new value, and one per dropped row with the row kept for it.

        A capped number that kept its type is given as text too, with all its digits.
        """
        rows = checkpoint(self._rewritten(derive(self.table, _stored="struct(*)")))
        changes = ", ".join(
            [f"if(false, {_log_entry('', '')}, NULL)", *self._cell_changes()]
        )
        changed = project(
            rows, quoted(self.order_by), f"inline(array_compact(array({changes})))"
        )
        return union_all([changed, *self._dropped_rows(rows.drop("_stored"))])

    def _has_text(self, column: str) -> bool:
        return column in self.table.columns and is_text(self.table.schema[column])

    def _rewritten(self, rows: DataFrame) -> DataFrame:
        if self._has_text(self.name_column):
            rows = correct_names(rows, self.name_column, self.matcher)
        if self._has_text(self.date_column):
            rows = normalize_dates(rows, self.date_column)
        return cap_outliers(rows, self.bounds)

    def _cell_changes(self) -> Iterator[str]:
        for action, column in (
            ("renamed", self.name_column),
            ("redated", self.date_column),
        ):
            old = f"_stored.{quoted(column)}"
            new = quoted(column)
            if self._has_text(column):
                yield f"if({old} != {new}, {_log_entry(action, column, old_text=old, new_text=new)}, NULL)"
        for column, pair in self.bounds.items():
            stored = f"_stored.{quoted(column)}"
            new = quoted(column)
            old, texts = (
                (stored, {"old_text": stored, "new_text": new})
                if _keeps_type(pair)
                else (finite(stored), {})
            )
            yield f"if({old} != {new}, {_log_entry('capped', column, old_number=old, new_number=new, **texts)}, NULL)"

    def _dropped_rows(self, rows: DataFrame) -> Iterator[DataFrame]:
        position = quoted(self.order_by)
        for column in self.unique_columns:
            judged = with_first_copy(rows, column, self.order_by, "_kept", among=rows)
            entry = _log_entry("dropped", column, kept_row_no="_kept")
            yield project(
                judged.where(f"_kept != {position}"),
                position,
                f"inline(array({entry}))",
            )
            rows = judged.where(f"_kept IS NULL OR _kept = {position}").drop("_kept")
