"""The catalog's type labels, for typed columns and for columns of text cells."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DayTimeIntervalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from rxassay.functions.dates import DATE_FORMATS, matches_date_format, to_date
from rxassay.functions.numbers import finite_or_null, is_decimal, to_integer
from rxassay.functions.sql import full_match, quoted
from rxassay.functions.text import is_missing_text

NUMERIC_TYPES = ("int", "float")

_LABELS = (
    (StringType, "string"),
    (IntegralType, "int"),
    (FractionalType, "float"),
    (BooleanType, "boolean"),
    (DateType, "date"),
    ((TimestampType, TimestampNTZType), "datetime"),
    (DayTimeIntervalType, "timedelta"),
)


def type_label(field: StructField) -> str:
    """The label of a typed column, as a Python string."""
    return next(
        (label for kind, label in _LABELS if isinstance(field.dataType, kind)),
        "unknown",
    )


def is_numeric(field: StructField) -> bool:
    return type_label(field) in NUMERIC_TYPES


def is_text(field: StructField) -> bool:
    return type_label(field) == "string"


def comparable_value(field: StructField) -> str:
    """The column's value for equality tests: as stored, but non-finite numbers are null."""
    name = quoted(field.name)
    return (
        finite_or_null(name)
        if isinstance(field.dataType, (FloatType, DoubleType))
        else name
    )


def is_missing(field: StructField) -> str:
    """Whether the column's cell is null, non-finite, blank or a spelled-out null."""
    return (
        is_missing_text(quoted(field.name))
        if is_text(field)
        else f"({comparable_value(field)} IS NULL)"
    )


def exact_text_if_lossy(number: str, sql_type: str = "bigint") -> str:
    """An exact number as text if a double cannot hold it, else null."""
    return f"if(try_cast(double({number}) AS {sql_type}) <=> {number}, NULL, string({number}))"


def is_boolean_text(text: str) -> str:
    return f"({full_match(text, ' *(?i:true|false) *')} IS TRUE)"


def _infer_scalar_type(cells: str, otherwise: str) -> str:
    """``int``, ``float`` or ``boolean`` if all of a non-empty array of text cells fit that label."""
    return f"""CASE
        WHEN forall({cells}, cell -> {to_integer('cell')} IS NOT NULL) THEN 'int'
        WHEN forall({cells}, cell -> cell IS NULL OR {is_decimal('cell')}) THEN 'float'
        WHEN forall({cells}, cell -> {is_boolean_text('cell')}) THEN 'boolean'
        ELSE {otherwise}
    END"""


def infer_type(cells: str, all_native_dates: str = "false") -> str:
    """The label of an array of text cells. Each test stops at the first cell that fails it.

    Only ``float`` and ``datetime`` allow nulls. A date column keeps to the first layout that fits its first cell.
    """
    one_layout = " ".join(
        f"WHEN {matches_date_format(f'{cells}[0]', layout)} THEN forall({cells}, cell -> {matches_date_format('cell', layout)})"
        for layout in DATE_FORMATS
    )
    return f"""CASE
        WHEN size({cells}) = 0 THEN 'string'
        WHEN {all_native_dates} AND exists({cells}, cell -> cell IS NOT NULL) THEN 'datetime'
        ELSE {_infer_scalar_type(cells, f"if(CASE {one_layout} END, 'date', 'string')")}
    END"""


def fits_type(text: str, label: str) -> str:
    """Whether a non-null text cell can be read as ``int``, ``float`` or ``date``; any text fits other labels."""
    return f"""CASE {label}
        WHEN 'int' THEN {to_integer(text)} IS NOT NULL
        WHEN 'float' THEN {is_decimal(text)}
        WHEN 'date' THEN {to_date(text)} IS NOT NULL
        ELSE true
    END"""
