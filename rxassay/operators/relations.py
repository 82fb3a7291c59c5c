"""Columns that hold the same values: foreign keys, lookup columns and values that refer to nothing."""

from pyspark.sql import DataFrame

from rxassay.functions.sql import (
    derive,
    literal,
    once,
    one_of,
    project,
    record,
    summarize,
)
from rxassay.functions.types import NUMERIC_TYPES, type_label
from rxassay.operators.cells import (
    COLUMN,
    IS_MISSING,
    IS_NULL,
    Cells,
    Tables,
    narrowed,
    session_of,
)
from rxassay.operators.rules import flag_holds, named_rules, names_a_column
from rxassay.sources.scratch import checkpoint
from rxassay.sources.tables import local_table

MIN_CONTAINMENT_PCT = 80

_WORD_BITS = 64


def _overlaps(cells: Cells, counted: str, scopes: list) -> DataFrame:
    """Each set of ``places`` with the number of distinct values that exactly those columns hold.

    Only columns with equal ``scopes`` entries are compared. A value is shuffled once, with a bit for every column
    that has it, so no two columns are ever joined. Long texts that occur just once are only counted.
    """
    scope = f"cast({literal([scopes.index(scope) for scope in scopes])} AS array<int>)[place]"
    words = {
        f"word{at}": f"bit_or(if(place div {_WORD_BITS} = {at}, shiftleft(1L, place % {_WORD_BITS}), 0L))"
        for at in range(len(scopes) // _WORD_BITS + 1)
    }
    marked = derive(
        cells.screened(scope),
        scope=scope,
        is_counted=counted,
        only_in="if(single, place, NULL)",
    )
    distinct = "if(only_in IS NULL, max(int(is_counted)), count_if(is_counted))"
    values = summarize(
        marked,
        ["scope", "stand_in", "number", "only_in"],
        **words,
        value_count=distinct,
    )
    patterns = summarize(values, list(words), value_count="sum(value_count)").where(
        "value_count > 0"
    )
    holds = f"bit_get(array({', '.join(words)})[int(place div {_WORD_BITS})], place % {_WORD_BITS}) = 1"
    return project(
        patterns,
        "value_count",
        places=once(f"filter(sequence(0, {len(scopes)}), place -> {holds})"),
    )


def foreign_key_flags(tables: Tables) -> DataFrame:
    """Per column, its distinct values that also occur in another column of the same table and kind."""
    cells = Cells(tables)
    scopes = [
        (table, "number" if label in NUMERIC_TYPES else label)
        for table, _, label in cells.columns
    ]
    shared = _overlaps(cells, f"NOT {IS_NULL}", scopes).where("size(places) > 1")
    holders = cells.named(derive(shared, place="explode(places)"))
    counts = cells.count_per_column(holders, shared_values="sum(value_count)")
    return derive(counts, is_foreign_key="shared_values > 0")


def lookup_candidates(
    tables: Tables, min_containment_pct: int = MIN_CONTAINMENT_PCT
) -> DataFrame:
    """Text and integer columns whose distinct values nearly all occur in a column of another table."""
    cells = Cells(
        narrowed(tables, lambda field: type_label(field) in ("string", "int"))
    )
    overlaps = checkpoint(
        _overlaps(cells, f"NOT {IS_MISSING}", [label for _, _, label in cells.columns])
    )
    held = derive(overlaps, own="explode(places)")
    counted = summarize(held, ["own"], distinct_values="sum(value_count)", place="own")
    sizes = project(cells.named(counted), "own", *COLUMN, "distinct_values")
    lookup = ("lookup_dataset", "lookup_column")
    shared = summarize(
        derive(held, other="explode(places)"),
        ["own", "other"],
        shared_values="sum(value_count)",
    )
    sized = shared.join(sizes, "own").join(
        sizes.toDF("other", *lookup, "lookup_values"), "other"
    )
    nearly_all = f"100 * shared_values >= {min_containment_pct} * distinct_values"
    contained = sized.where(f"dataset != lookup_dataset AND {nearly_all}")
    counts = ("distinct_values", "lookup_values", "shared_values")
    return project(
        contained,
        *COLUMN,
        *lookup,
        *counts,
        containment="shared_values / distinct_values",
    )


def _declared_lookups(
    tables: Tables, rules: DataFrame
) -> list[tuple[tuple[str, str], tuple[str, str]]]:
    """The catalog's foreign keys whose two columns exist and have one type, as pairs of (table, column)."""
    types = {
        (name, field.name): field.dataType
        for name, table in tables.items()
        for field in table.schema
    }
    targets = {".".join(column): column for column in types}
    declared = rules.where(
        f"{flag_holds('is_foreign_key')} AND {one_of('lookup_column', targets)}"
    )
    named = project(named_rules(declared), *COLUMN, "lookup_column").where(
        names_a_column(tables)
    )
    links = [
        ((name, column), targets[target])
        for name, column, target in named.distinct().collect()
    ]
    return sorted(
        (column, target) for column, target in links if types[column] == types[target]
    )


def orphan_references(tables: Tables, rules: DataFrame) -> DataFrame:
    """For each declared lookup, the rows and values that its target column lacks.

    Both sides meet in one aggregate by value, so a value that fills a third of a table is one row per task.
    """
    links = _declared_lookups(tables, rules)
    cells = Cells(
        tables, lambda name, field: any((name, field.name) in link for link in links)
    )

    def roles(column: tuple[str, str]) -> str:
        ends = [
            (at, side)
            for at, link in enumerate(links)
            for side, end in enumerate(link)
            if end == column
        ]
        return f"array({', '.join(record(link=str(at), refers=literal(side == 0)) for at, side in ends)})"

    by_place = f"array({', '.join(roles(column[:2]) for column in cells.columns)})"
    typed = f"cast({by_place} AS array<array<struct<link int, refers boolean>>>)"
    ends = project(cells.frame, "text", "number", f"inline({typed}[place])")
    values = summarize(
        ends,
        ["link", "text", "number"],
        uses="count_if(refers)",
        is_orphan="bool_and(refers)",
    )
    counts = summarize(
        values.where(f"NOT {IS_MISSING}"),
        ["link"],
        checked_rows="sum(uses)",
        orphan_rows="sum(if(is_orphan, uses, 0))",
        orphan_values="count_if(is_orphan)",
    )
    described = [
        (at, *column, ".".join(target)) for at, (column, target) in enumerate(links)
    ]
    schema = "link int, dataset string, column_name string, lookup_column string"
    return (
        local_table(session_of(tables), described, schema)
        .join(counts, "link", "left")
        .drop("link")
        .fillna(0)
    )
