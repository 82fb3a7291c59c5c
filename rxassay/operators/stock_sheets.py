"""Consolidate stock sheets from multiple sources into one typed table, tolerating header drift and malformed cells."""

from pyspark.sql import DataFrame

from rxassay.functions.dates import to_date
from rxassay.functions.numbers import to_integer, to_number
from rxassay.functions.sql import with_columns, literal, project
from rxassay.sources.sheets import CLEAN_NAMES

# A file is a stock sheet if it has these columns.
REQUIRED_HEADERS = ("Item ID", "Product Name")
# Maps each output column to its accepted source headers, in order of preference.
HEADER_ALIASES = {
    "item_id": ("Item ID",),
    "product_name": ("Product Name",),
    "quantity": ("Quantity",),
    "price": ("Price", "Price ($)"),
    "expiry_date": ("Expiry Date",),
}
PARSERS = {
    "item_id": to_integer,
    "quantity": to_integer,
    "price": to_number,
    "expiry_date": to_date,
}


def _header_index_expr(headers: tuple[str, ...]) -> str:
    positions = (
        f"nullif(array_position(clean_names, {literal(header)}), 0)"
        for header in headers
    )
    return f"int(coalesce({', '.join(positions)})) - 1"


def consolidate_stock(decoded_df: DataFrame) -> DataFrame:
    """Return one typed row per record across all stock sheets.

    Cells that fail to parse become null; ``bad_cells`` counts them and ``bad_text`` keeps their original text.
    """
    is_stock_sheet = " AND ".join(
        f"array_contains(clean_names, {literal(header)})" for header in REQUIRED_HEADERS
    )
    sheets_df = with_columns(decoded_df, clean_names=CLEAN_NAMES).where(is_stock_sheet)
    index_exprs = {
        f"{name}_at": _header_index_expr(headers)
        for name, headers in HEADER_ALIASES.items()
    }
    records_df = project(
        with_columns(sheets_df, **index_exprs),
        "file_path",
        *index_exprs,
        "posexplode(records) AS (row, record)",
    )
    raw_df = with_columns(
        records_df,
        record_no="row + 1L",
        **{f"{name}_text": f"get(record, {name}_at)" for name in HEADER_ALIASES},
    )
    typed_df = with_columns(
        raw_df,
        **{name: PARSERS.get(name, str)(f"{name}_text") for name in HEADER_ALIASES},
    )
    parse_failure_entries = ", ".join(
        f"'{name}', if({name} IS NULL, {name}_text, NULL)" for name in PARSERS
    )
    bad_text_expr = (
        f"map_filter(map({parse_failure_entries}), (name, text) -> text IS NOT NULL)"
    )
    return project(
        typed_df,
        "file_path",
        "record_no",
        *HEADER_ALIASES,
        bad_cells=f"size({bad_text_expr})",
        bad_text=bad_text_expr,
    )
