"""Type-preserving outlier fences for integer and decimal columns.

Capping values as doubles changes the schema, makes quantities fractional and causes collisions between identifiers
longer than 15 digits. To avoid this, the fences are computed in decimal arithmetic and rounded to the column's scale.
"""

import decimal
from decimal import Decimal

from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StructField,
)

from rxassay.functions.decimals import DECIMAL_DIGITS
from rxassay.functions.sql import with_columns, quoted
from rxassay.operators.cells import (
    COLUMN_KEY,
    Cells,
    TablesByName,
    select_columns_where,
)
from rxassay.operators.selection import compute_exact_fences, is_tall

_INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}


def is_exact(field: StructField) -> bool:
    return isinstance(field.dataType, (IntegralType, DecimalType))


def _get_type_range(data_type: DataType) -> tuple[Decimal, Decimal]:
    """Return the minimum and maximum values of a type, at that type's scale."""
    if isinstance(data_type, DecimalType):
        return tuple(
            Decimal(f"{sign}{'9' * data_type.precision}e-{data_type.scale}")
            for sign in "-+"
        )
    half_range = 1 << (_INTEGER_BITS[data_type] - 1)
    return Decimal(-half_range), Decimal(half_range - 1)


def _fit_fences_to_type(
    lower: Decimal, upper: Decimal, data_type: DataType
) -> tuple[Decimal, Decimal]:
    """Clamp the fences to the type's range and round inward, or outward if no representable value lies between them."""
    type_min, type_max = _get_type_range(data_type)
    with decimal.localcontext(prec=DECIMAL_DIGITS):
        low = min(max(lower, type_min), type_max).quantize(
            type_max, decimal.ROUND_CEILING
        )
        high = min(max(upper, type_min), type_max).quantize(
            type_max, decimal.ROUND_FLOOR
        )
    return min(low, high), max(low, high)


def typed_fences(
    tables: TablesByName, lower: float, upper: float
) -> dict[str, dict[str, tuple[Decimal, Decimal]]]:
    """Compute outlier fences for every integer and decimal column. Columns without values get their type's range."""
    exact_tables = select_columns_where(tables, is_exact)
    bounds = {
        name: {field.name: _get_type_range(field.dataType) for field in table.schema}
        for name, table in exact_tables.items()
    }
    if not any(bounds.values()):
        return bounds
    cells = Cells(
        {
            name: with_columns(
                table,
                **{column: f"string({quoted(column)})" for column in table.columns},
            )
            for name, table in exact_tables.items()
        }
    )
    values_df = with_columns(cells.named(cells.frame), number="double(text)")
    for row in compute_exact_fences(
        values_df, COLUMN_KEY, lower, upper, any(map(is_tall, tables.values()))
    ).collect():
        data_type = exact_tables[row.dataset].schema[row.column_name].dataType
        bounds[row.dataset][row.column_name] = _fit_fences_to_type(
            Decimal(row.lower_text), Decimal(row.upper_text), data_type
        )
    return bounds
