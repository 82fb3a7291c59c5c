"""Bulk parsing of CSV files with per-file headers and encodings, and formatting of records as CSV lines.

Spark's CSV reader requires one schema and one encoding for all files and hides malformed input, so files are parsed
with regular expressions instead. Everything runs in the JVM.
"""

from pyspark.sql import DataFrame

from rxassay.functions.sql import (
    with_columns,
    let,
    literal,
    matches,
    full_match,
    project,
    named_struct,
)
from rxassay.functions.text import nullify
from rxassay.session import skip_low_column_ids

_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
# After an unclosed quote, the rest of the file is captured as one final line that is not a valid record.
_NEXT_LINE_PATTERN = rf"\G({_RECORD_PATTERN}|(?s:.++))(?:\r?\n|\z)"
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"
_CHARS_REQUIRING_QUOTES = ',"\r\n\ufeff'

_DECODED_TEXT_EXPR = """CASE
    WHEN NOT is_utf8 THEN decode(file_bytes, 'ISO-8859-1')
    WHEN startswith(file_bytes, X'EFBBBF') THEN string(substr(file_bytes, 4))
    ELSE string(file_bytes)
END"""
_PARSE_ERROR_EXPR = f"""CASE
    WHEN header IS NULL THEN 'no header'
    WHEN NOT {full_match('element_at(lines, -1)', _RECORD_PATTERN)} THEN 'unclosed quote'
    WHEN exists(records, record -> size(record) > size(header)) THEN 'record longer than the header'
END"""


def split_records(text: str) -> str:
    """Build SQL that splits CSV text into an array of raw, non-empty records."""
    return (
        f"array_remove(regexp_extract_all({text}, {literal(_NEXT_LINE_PATTERN)}), '')"
    )


def split_fields(line: str) -> str:
    quoted_prefix = literal(r"\A" + _QUOTED_PATTERN)
    unquoted = f"""concat(replace(regexp_extract(field, {quoted_prefix}), '""', '"'), regexp_replace(field, {quoted_prefix}, ''))"""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(_NEXT_FIELD_PATTERN)})"
    )
    parsed_fields = f"""transform({raw_fields}, field -> if(startswith(field, '"'), {unquoted}, field))"""
    return f"""if(contains({line}, '"'), {parsed_fields}, split({line}, ','))"""


def parse_padded_records(lines: str, header: str) -> str:
    """Build SQL that parses ``split_records`` output into cells.

    Short records are padded to the header length, and null placeholders become nulls.
    """
    padded = (
        f"zip_with({header}, {split_fields('line')}, (name, cell) -> {nullify('cell')})"
    )
    return f"transform({lines}, line -> {padded})"


def decode_csv(
    files: DataFrame, is_utf8: str = "is_valid_utf8(string(file_bytes))", **carried: str
) -> DataFrame:
    """Decode a table of CSV files (``file_path``, ``modified_at``, ``file_bytes``).

    Files are decoded as UTF-8, falling back to Latin-1 for the whole file if any byte is invalid. Empty lines are
    skipped, short records are padded and null placeholders become nulls. An unreadable file has an ``error`` and null
    ``header`` and ``records``. If rows are chunks of a file, pass their chunk metadata as ``carried`` expressions.
    """
    skip_low_column_ids(files.sparkSession)
    carried = {"run_no": "bigint(NULL)", "skipped": "0L", **carried}
    passthrough_columns = (
        "file_path",
        "modified_at",
        "byte_count",
        "encoding",
        *carried,
    )
    lines = project(
        with_columns(files, is_utf8=is_utf8),
        "file_path",
        "modified_at",
        **carried,
        byte_count="bigint(length(file_bytes))",
        encoding="if(is_utf8, 'utf-8', 'latin-1')",
        lines=split_records(_DECODED_TEXT_EXPR),
    )
    with_header = with_columns(lines, header=split_fields("get(lines, 0)"))
    parsed = with_columns(
        with_header,
        records=parse_padded_records("slice(lines, 2, size(lines))", "header"),
    )
    result_struct = named_struct(
        error="error",
        header="if(error IS NULL, header, NULL)",
        records="if(error IS NULL, records, NULL)",
    )
    # The inline() generator blocks predicate pushdown, which would otherwise repeat the decoding.
    decoded = project(
        with_columns(parsed, error=_PARSE_ERROR_EXPR),
        *passthrough_columns,
        f"inline(array({result_struct}))",
    )
    return with_columns(decoded, native_dates="cast(NULL AS array<int>)")


def _escape_fields(fields: str) -> str:
    needs_quotes = matches("field", f"[{_CHARS_REQUIRING_QUOTES}]")
    return f"""transform({fields}, field -> if({needs_quotes}, concat('"', replace(field, '"', '""'), '"'), field))"""


def format_csv_line(fields: str) -> str:
    """Build SQL that formats an array of strings as one CSV line.

    A lone null or empty field is quoted, because an empty line would be skipped on read.
    """
    line = f"array_join({_escape_fields(fields)}, ',', '')"
    return (
        f"""if(size({fields}) = 1 AND coalesce({fields}[0], '') = '', '""', {line})"""
    )


def format_csv_lines(columns: str, row_indexes: str) -> str:
    """Build SQL that formats the given rows of column-major string arrays, as ``format_csv_line`` would.

    Each column is checked once for special characters, so columns without any skip per-field escaping.
    """
    has_special_chars = " OR ".join(
        f"contains(joined, {literal(character)})"
        for character in _CHARS_REQUIRING_QUOTES
    )
    needs_quotes = let("joined", "array_join(part, '')", has_special_chars)
    escaped = f"transform({columns}, part -> if({needs_quotes}, {_escape_fields('part')}, part))"
    lines = f"transform({row_indexes}, row -> array_join(transform(escaped, part -> part[row]), ',', ''))"
    return let(
        "escaped", escaped, f"""transform({lines}, line -> if(line = '', '""', line))"""
    )
