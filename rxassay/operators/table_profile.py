"""Profiles of typed tables."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from rxassay.functions.numbers import finite
from rxassay.functions.sql import literal, project, quoted
from rxassay.operators.cells import Cells, Tables, session_of, table_shapes, union_all
from rxassay.operators.checks import TableChecks, rule_checks
from rxassay.operators.correlations import correlate_rows
from rxassay.operators.profile import profile
from rxassay.operators.selection import is_tall
from rxassay.operators.statistics import (
    describe_measures,
    describe_tall_measures,
    may_measure,
    measure_columns,
    strong_pairs,
)
from rxassay.session import concurrently
from rxassay.sources.scratch import checkpoint
from rxassay.sources.tables import local_table


def measure_values(tables: Tables, dataset: str | None = None) -> DataFrame:
    """The value counts of the columns whose type and name make them measures."""
    return (
        Cells(tables, lambda _, field: may_measure(field), dataset)
        .value_counts()
        .drop("data_type")
    )


def describe_tables(tables: Tables, dataset: str | None = None) -> DataFrame:
    """The statistics and outlier figures of every measure."""
    if not any(map(is_tall, tables.values())):
        return describe_measures(measure_values(tables, dataset))
    cells = Cells(tables, lambda _, field: may_measure(field), dataset)
    return describe_tall_measures(cells.named(cells.frame))


def measure_pairs(tables: Tables, dataset: str | None = None) -> DataFrame:
    """The correlation ``r`` of every two measures of a table, from one scan."""
    layouts, rows = [], []
    for name, table in tables.items():
        measures = [field.name for field in table.schema if may_measure(field)]
        numbers = f"cast(array({', '.join(finite(quoted(column)) for column in measures)}) AS array<double>)"
        own = project(
            table,
            dataset=dataset or literal(name),
            layout=str(len(layouts)),
            numbers=numbers,
        )
        rows.append(own if len(measures) > 1 else own.limit(0))
        layouts.append(measures)
    return correlate_rows(union_all(rows), layouts)


def strong_correlations(tables: Tables) -> DataFrame:
    """The strongly correlated pairs of measures. Only their columns' values are counted, to tell which are keys."""
    strong = strong_pairs(measure_pairs(tables))
    pairs = {
        pair: {(pair.dataset, pair.column1), (pair.dataset, pair.column2)}
        for pair in strong.collect()
    }
    involved = set().union(*pairs.values())
    values = Cells(
        tables, lambda name, field: (name, field.name) in involved
    ).value_counts()
    measures = {
        (row.dataset, row.column_name) for row in measure_columns(values).collect()
    }
    return local_table(
        session_of(tables),
        [pair for pair, both in pairs.items() if both <= measures],
        strong.schema,
    )


def profile_tables(
    tables: Tables, checks: TableChecks | None = None, dataset: str | None = None
) -> DataFrame:
    """One stored profile row, with the shape, per table or per value of the ``dataset`` expression."""
    sections = [
        lambda: table_shapes(tables, dataset),
        lambda: rule_checks(tables, checks or {}, dataset),
        lambda: describe_tables(tables, dataset),
        lambda: measure_pairs(tables, dataset),
    ]
    return checkpoint(profile(*concurrently(session_of(tables), sections)))


def profile_groups(
    table: DataFrame, group_by: str, checks: Mapping[str, Collection[str]]
) -> DataFrame:
    """One profile row per value of a column, null included, as if each value's rows were a table of their own."""
    dataset = f"coalesce(concat('=', string({quoted(group_by)})), '')"
    profiles = profile_tables({"table": table}, {"table": checks}, dataset)
    value = f"cast(if(dataset = '', NULL, substr(dataset, 2)) AS {table.schema[group_by].dataType.simpleString()})"
    return project(profiles, f"{value} AS {quoted(group_by)}", "* EXCEPT (dataset)")
