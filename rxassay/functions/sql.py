"""Spark SQL quoting and expression helpers, plus three shorthands for applying named expressions to a DataFrame."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Convert a Python scalar, or a list of scalars, to a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(literal, value))})"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL constant for {type(value).__name__}")


def named_struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return f"struct({', '.join(f'{sql} AS {quoted(name)}' for name, sql in fields.items())})"


def is_in(value: str, allowed_values: Iterable[object]) -> str:
    in_list = ", ".join(map(literal, allowed_values))
    return f"({value} IN ({in_list}))" if in_list else "false"


def matches(text: str, pattern: str) -> str:
    """Check whether the regex matches anywhere in the string."""
    return f"({text} RLIKE {literal(pattern)})"


def full_match(text: str, pattern: str) -> str:
    return matches(text, rf"\A(?:{pattern})\z")


def evaluate_once(expression: str) -> str:
    """Stop Spark from re-evaluating an expensive expression in later filters. Use in ``with_columns`` or ``project``."""
    return f"explode(array({expression}))"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``body`` with ``name`` bound to ``value``, which is computed only once."""
    return f"aggregate(array(), {value}, (bound, unused) -> bound, {name} -> {body})"


def project(frame: DataFrame, /, *kept: str, **aliased: str) -> DataFrame:
    """Select the positional expressions as is, and alias each keyword expression to its keyword."""
    return frame.selectExpr(
        *kept, *(f"{sql} AS {quoted(name)}" for name, sql in aliased.items())
    )


def with_columns(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return frame.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate_by(
    frame: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    agg_columns = [expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items()]
    return frame.groupBy(*map(quoted, keys)).agg(*agg_columns)
