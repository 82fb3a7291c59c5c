"""Decode the first sheet of ``.xlsx`` workbooks on the executors, since Spark has no built-in reader for them.

Each sheet is streamed row by row into sparse blocks that store only non-null cells, so memory usage does not grow with
its dimensions or row count. A single stray cell can extend a sheet's used range to 17 billion cells.
"""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import chain
from string import ascii_uppercase
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rxassay.functions.paths import IS_WORKBOOK
from rxassay.functions.sql import project
from rxassay.functions.text import NULL_TOKENS
from rxassay.settings import MAX_EMPTY_CELLS, TASK_ROWS
from rxassay.sources.splits import FileSystemCache

# Built-in number format IDs for dates, and the epoch of Excel's serial dates.
DATE_FORMAT_IDS = range(14, 23)
EXCEL_EPOCH = datetime(1899, 12, 30)
# Maximum sheet dimensions allowed by the file format.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
# Size limit for the metadata parts and shared strings, which are loaded fully into memory.
MAX_PART_BYTES = 256 << 20
# Ensures the first block contains the records sampled by a quick catalog, regardless of sheet width.
_MIN_BLOCK_RECORDS = 100

_CELLS_TYPE = pa.list_(pa.struct({"at": pa.int32(), "text": pa.string()}))
_BLOCK_SCHEMA = pa.schema(
    {
        "error": pa.string(),
        "header": pa.list_(pa.string()),
        "total_rows": pa.int64(),
        "filled_cells": pa.int64(),
        "is_vast": pa.bool_(),
        "skipped": pa.int64(),
        "size": pa.int32(),
        "filled": pa.list_(pa.struct({"at": pa.int32(), "cells": _CELLS_TYPE})),
        "native_dates": pa.list_(pa.int32()),
    }
)
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# (record index, {column index: (cell text, is native date)})
_Record = tuple[int, dict[int, tuple[str, bool]]]


def _get_namespace(element: ElementTree.Element) -> str:
    """Return the namespace prefix of an element's tag. Qualified lookups are much faster than wildcard ones."""
    return element.tag[: element.tag.find("}") + 1]


def _parse_rich_text(element: ElementTree.Element) -> str:
    ns = _get_namespace(element)
    return "".join(
        [run.findtext(ns + "t", "") for run in (element, *element.findall(ns + "r"))]
    )


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = 26 * number + ascii_uppercase.index(letter) + 1
    return number


def _parse_cell_value(
    cell: ElementTree.Element, strings: list[str], date_styles: set[int]
) -> tuple[str | None, bool]:
    """Return a cell's text (None if the cell is empty) and whether it is a native date."""
    ns = _get_namespace(cell)
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(ns + "v")
    inline_string = cell.find(ns + "is")
    if inline_string is not None:
        return _parse_rich_text(inline_string), False
    if not raw_value or cell_type in ("str", "e", "d"):
        return raw_value or None, False
    if cell_type == "s":
        return strings[int(raw_value)], False
    if cell_type == "b":
        return str(raw_value in ("1", "true")), False
    if int(cell.get("s", 0)) in date_styles:
        return (
            EXCEL_EPOCH + timedelta(seconds=round(float(raw_value) * 86_400))
        ).isoformat(" "), True
    return format(Decimal(repr(float(raw_value) + 0.0)).normalize(), "f"), False


class _FirstSheetReader:
    """Streaming reader for a workbook's first sheet in tab order."""

    def __init__(self, stream: BinaryIO):
        self._archive = zipfile.ZipFile(stream)
        sheet = self._elements("xl/workbook.xml", "{*}sheets/{*}sheet")[0]
        rel_id = [value for name, value in sheet.items() if name.endswith("}id")][0]
        targets = {
            rel.get("Id"): rel.get("Target", "")
            for rel in self._elements("xl/_rels/workbook.xml.rels", "*")
        }
        self._part = posixpath.normpath(posixpath.join("/xl", targets[rel_id]))[1:]
        sst_part = "xl/sharedStrings.xml"
        self._shared = (
            list(map(_parse_rich_text, self._streamed(sst_part, "si")))
            if self._has_small(sst_part)
            else []
        )
        styles = self._elements("xl/styles.xml", "{*}cellXfs/{*}xf")
        self._date_styles = {
            i
            for i, style in enumerate(styles)
            if int(style.get("numFmtId", 0)) in DATE_FORMAT_IDS
        }

    def _has_small(self, part: str) -> bool:
        is_present = part in self._archive.namelist()
        if is_present and self._archive.getinfo(part).file_size > MAX_PART_BYTES:
            raise ValueError(f"{part} is too large to hold")
        return is_present

    def _elements(self, part: str, path: str) -> list[ElementTree.Element]:
        return (
            ElementTree.fromstring(self._archive.read(part)).findall(path)
            if self._has_small(part)
            else []
        )

    def _streamed(self, part: str, tag_name: str) -> Iterator[ElementTree.Element]:
        """Yield a part's elements with the given tag name, clearing each after use to free memory."""
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.rpartition("}")[2] == tag_name:
                    yield element
                    element.clear()

    def records(self) -> Iterator[_Record]:
        """Yield the non-empty rows. The header has record index -1."""
        row_no = 0
        for row in self._streamed(self._part, "row"):
            # Skip drawing and control anchors, which also use an element named "row" for their position.
            if row.text and row.text.strip():
                continue
            prev_row_no = row_no
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            cells = {}
            if not prev_row_no < row_no <= MAX_ROWS:
                raise ValueError("a row is out of order or lies outside the sheet")
            for cell in row.findall(_get_namespace(row) + "c"):
                column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
                if column_no > MAX_COLUMNS:
                    raise ValueError("a cell lies outside the sheet")
                text, is_date = _parse_cell_value(cell, self._shared, self._date_styles)
                if text is not None:
                    cells[column_no - 1] = text, is_date
            if cells:
                yield row_no - 2, cells


def _trim_record(record: _Record, width: int) -> _Record:
    """Drop a record's null cells and any cells beyond the last header column."""
    index, cells = record
    return index, {
        col: cell
        for col, cell in sorted(cells.items())
        if col < width and cell[0] not in NULL_TOKENS
    }


def _cut(
    records: Iterable[_Record], num_rows: int, max_rows: int, max_cells: int
) -> Iterator[tuple[int, int, list]]:
    """Split a sheet into contiguous blocks, yielding the offset, row count and non-empty records of each."""
    offset, buffer, buffered_cells = 0, [], 0
    for index, cells in chain(records, [(num_rows - 1, {})]):
        while index >= offset + max_rows or (cells and buffered_cells >= max_cells):
            size = min(max_rows, index - offset)
            yield offset, size, buffer
            offset = offset + size
            buffer = []
            buffered_cells = 0
        if cells:
            buffer.append((index - offset, cells))
            buffered_cells += len(cells)
    yield offset, num_rows - offset, buffer


def _iter_blocks(stream: BinaryIO, block_cells: int, most_empty: int) -> Iterator[dict]:
    """Yield the sparse blocks of a workbook's first sheet.

    A first pass detects corruption and measures the sheet before any block is emitted. Small sheets are buffered during
    that pass and need no second one.
    """
    try:
        sheet = _FirstSheetReader(stream)
        records = sheet.records()
        index, header_cells = next(records, (0, {}))
        if index != -1:
            yield {"error": "no header", "skipped": 0}
            return
        width, cell_count, data_records = max(header_cells) + 1, 0, []
        for index, cells in (_trim_record(record, width) for record in records):
            cell_count += len(cells)
            data_records += (
                [(index, cells)] if cells and cell_count <= block_cells else []
            )
    except _CORRUPT_FILE_ERRORS as exc:
        yield {"error": f"damaged workbook: {exc}", "skipped": 0}
        return
    if cell_count > block_cells:
        data_records = (
            _trim_record(record, width) for record in sheet.records() if record[0] >= 0
        )
    num_rows = index + 1
    header = [header_cells.get(col, ("",))[0] for col in range(width)]
    too_sparse = width * num_rows - cell_count > most_empty
    max_rows = num_rows if too_sparse else max(_MIN_BLOCK_RECORDS, block_cells // width)
    sheet_metadata = {
        "header": header,
        "total_rows": num_rows,
        "filled_cells": cell_count,
        "is_vast": too_sparse,
    }
    for offset, size, rows in _cut(
        data_records,
        num_rows,
        max_rows,
        block_cells if too_sparse else max_rows * width,
    ):
        first_non_date = {
            col: row
            for row, cells in reversed(rows)
            for col, (_, is_date) in cells.items()
            if not is_date
        }
        yield sheet_metadata | {
            "skipped": offset,
            "size": size,
            "filled": [
                (row, [(col, text) for col, (text, _) in cells.items()])
                for row, cells in rows
            ],
            "native_dates": [first_non_date.get(col, size) for col in range(width)],
        }


def _decode_batches(
    block_cells: int, most_empty: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs_cache = FileSystemCache()
    for batch in batches:
        for i, source in enumerate(value.as_py() for value in batch["source"]):
            file_metadata = batch.drop_columns("source").slice(i, 1)
            with (
                io.BytesIO(source)
                if isinstance(source, bytes)
                else fs_cache.open(source)
            ) as stream:
                for block in _iter_blocks(stream, block_cells, most_empty):
                    columns = (
                        file_metadata.columns
                        + pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA).columns
                    )
                    yield pa.RecordBatch.from_arrays(
                        columns, file_metadata.schema.names + _BLOCK_SCHEMA.names
                    )


def read_sparse_blocks(files_df: DataFrame) -> DataFrame:
    """Read the ``.xlsx`` files in a file table or listing as sparse blocks with a bounded cell count.

    Each block covers ``size`` records from offset ``skipped`` and lists the non-empty ones in ``filled``. It also
    carries the sheet's ``header``, ``total_rows`` and ``filled_cells``. An unreadable workbook produces a single block
    with ``error`` set.
    """
    source_col = "file_bytes" if "file_bytes" in files_df.columns else "location"
    workbooks_df = project(
        files_df.where(IS_WORKBOOK), "file_path", "modified_at", source=source_col
    )
    schema = StructType(
        workbooks_df.schema.fields[:-1] + from_arrow_schema(_BLOCK_SCHEMA).fields
    )
    limits = (
        setting.of(files_df.sparkSession) for setting in (TASK_ROWS, MAX_EMPTY_CELLS)
    )
    return workbooks_df.mapInArrow(partial(_decode_batches, *limits), schema)


def get_sheet_dimensions(blocks_df: DataFrame) -> DataFrame:
    """Return one row per workbook with its sheet's dimensions, regardless of sheet size."""
    first_blocks_df = blocks_df.where("skipped = 0")
    width_expr = "bigint(array_size(header)) AS total_columns"
    return project(
        first_blocks_df, "file_path", "error", "total_rows", width_expr, "filled_cells"
    )


def explode_non_null_cells(blocks_df: DataFrame) -> DataFrame:
    """Return one row per non-null cell below the header, regardless of sheet size."""
    records_df = project(
        blocks_df, "file_path", "skipped", "inline(filled) AS (row, cells)"
    )
    cells_df = project(records_df, "*", "inline(cells)")
    return project(
        cells_df,
        "file_path",
        record_no="skipped + row + 1",
        column_sequence="at + 1L",
        cell_text="text",
    )


def _sparse_to_dense_expr(
    items: str, var: str, value: str, fill: str, length: str
) -> str:
    """Build a SQL expression that expands the sparse array ``items`` into a dense array of size ``length``.

    Each item is bound to the lambda variable ``var``, and its ``value`` is placed at the index in its ``at`` field. All
    other positions are set to ``fill``.
    """
    gap = f"{var}.at - coalesce(get({items}, place - 1).at, -1) - 1"
    padded = f"flatten(transform({items}, ({var}, place) -> concat(array_repeat({fill}, {gap}), array({value}))))"
    return f"concat({padded}, array_repeat({fill}, {length} - coalesce(try_element_at({items}, -1).at, -1) - 1))"


def densify_blocks(blocks_df: DataFrame) -> DataFrame:
    """Pad sparse blocks with nulls to match the ``error``, ``header`` and ``records`` layout of a CSV chunk.

    ``native_dates`` gives, per column, the number of leading records that contain only native dates or nulls. A sheet
    with more than ``MAX_EMPTY_CELLS`` nulls is reported as an error instead, so that it cannot stall the job.
    """
    cells_expr = _sparse_to_dense_expr(
        "record.cells", "cell", "cell.text", "string(NULL)", "size(header)"
    )
    records_expr = _sparse_to_dense_expr(
        "filled",
        "record",
        cells_expr,
        "array_repeat(string(NULL), size(header))",
        "size",
    )
    error_expr = f"format_string('%d empty cells exceed {MAX_EMPTY_CELLS.name}', total_rows * size(header) - filled_cells)"
    return project(
        blocks_df.where("skipped = 0 OR NOT is_vast"),
        *("file_path", "modified_at", "skipped", "native_dates"),
        run_no="if(size < total_rows AND NOT is_vast, skipped, NULL)",
        error=f"if(is_vast, {error_expr}, error)",
        header="if(NOT is_vast, header, NULL)",
        records=f"if(NOT is_vast, {records_expr}, NULL)",
    )


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    return densify_blocks(read_sparse_blocks(files_df))
