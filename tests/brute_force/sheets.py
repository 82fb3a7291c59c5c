"""Pure-Python reference parsers for a single CSV or XLSX landing file."""

import io
import re
import zipfile
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cached_property
from xml.dom.minidom import parseString

from tests.brute_force import values as v


class NativeDate(str):
    pass


@dataclass
class Sheet:
    header: list
    records: list

    @cached_property
    def cells(self):
        return [
            [record[idx] for record in self.records] for idx in range(len(self.header))
        ]

    @cached_property
    def kept(self):
        """Map each normalized column name to the index of its first occurrence."""
        names = [v.collapse_whitespace(name) for name in self.header]
        return {name: names.index(name) for name in names}

    @cached_property
    def types(self):
        return [_infer_type(cells) for cells in self.cells]

    @cached_property
    def typed(self):
        parsers = {
            "int": Decimal,
            "float": Decimal,
            "boolean": lambda cell: "t" in cell.lower(),
        }
        return [
            [
                None if cell is None else parsers.get(data_type, str)(cell)
                for cell in cells
            ]
            for data_type, cells in zip(self.types, self.cells)
        ]

    def is_numeric(self, idx):
        return self.types[idx] in ("int", "float")

    def steps(self, idx):
        return v.steps(self.typed[idx] if self.is_numeric(idx) else [])

    def content_flags(self, idx):
        formatter = {
            "int": lambda value: str(int(value)),
            "float": lambda value: v.plain(float(value)),
        }.get(self.types[idx])
        return v.content_flags(
            [formatter(value) for value in self.typed[idx] if value is not None]
            if formatter
            else self.cells[idx]
        )

    def flags(self, idx):
        values = self.typed[idx]
        step_count, unit_step_count = self.steps(idx)
        return (
            None not in values,
            len(set(values) - {None}) == len(values),
            0 < step_count == unit_step_count,
            *self.content_flags(idx),
        )


def _infer_type(cells):
    non_null = [cell for cell in cells if cell is not None]
    type_checks = {
        "datetime": lambda: non_null
        and all(isinstance(cell, NativeDate) for cell in non_null),
        "int": lambda: all(v.as_integer(cell) is not None for cell in cells),
        "float": lambda: all(map(v.is_decimal, non_null)),
        "boolean": lambda: all(
            (cell or "").strip(" ").lower() in ("true", "false") for cell in cells
        ),
        "date": lambda: v.is_date_column(cells),
    }
    return next(
        (data_type for data_type, check in type_checks.items() if cells and check()),
        "string",
    )


def detect_encoding(content):
    try:
        content.decode()
    except UnicodeDecodeError:
        return "latin-1"
    return "utf-8"


def read_csv(content):
    text = content.decode(
        "utf-8-sig" if detect_encoding(content) == "utf-8" else "latin-1"
    )
    records, fields, state = [], [""], "line start"
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), "\n"]:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if token == '"' else (state, fields[-1] + token)
            )
        elif token == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + '"' * (state == "closed")
        elif token == ",":
            state, fields = "field start", [*fields, ""]
        elif token.endswith("\n"):
            records += [] if state == "line start" else [fields]
            state, fields = "line start", [""]
        else:
            state, fields[-1] = "plain", fields[-1] + token
    if state == "quoted" or not records or max(map(len, records)) > len(records[0]):
        return None
    header, *data_rows = records
    return Sheet(
        header,
        [
            [
                None if cell in v.NULL_TOKENS else cell
                for cell in record + [""] * (len(header) - len(record))
            ]
            for record in data_rows
        ],
    )


def read_workbook(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part, tag):
        return (
            parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)
            if f"xl/{part}" in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    rel_targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        int(style.getAttribute("numFmtId"))
        for styles in find_elements("styles.xml", "cellXfs")
        for style in styles.childNodes
    ]
    grid = {}
    for cell in find_elements(
        rel_targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
    ):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        position = int(cell.getAttribute("r")[1:]), ord(
            cell.getAttribute("r")[0]
        ) - ord("A")
        if cell_type == "inlineStr":
            grid[position] = get_text(cell, "t")
        elif raw_value and cell_type in ("s", "b", "str", "e"):
            grid[position] = (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else str(raw_value == "1") if cell_type == "b" else raw_value
            )
        elif raw_value and 14 <= format_ids[int(cell.getAttribute("s") or 0)] <= 22:
            grid[position] = NativeDate(
                f"{datetime(1899, 12, 30) + timedelta(float(raw_value), 0.5):%Y-%m-%d %H:%M:%S}"
            )
        elif raw_value:
            grid[position] = v.plain(float(raw_value)).removesuffix(".0")
    width = max((column + 1 for row, column in grid if row == 1), default=0)
    if not width:
        return None
    header, *data_rows = [
        [grid.get((row, column), "") for column in range(width)]
        for row in range(1, max(grid)[0] + 1)
    ]
    return Sheet(
        header,
        [
            [None if cell in v.NULL_TOKENS else cell for cell in record]
            for record in data_rows
        ],
    )
