"""Read CSV files of any size in a single plan, as record-aligned chunks that are decoded like small files."""

import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame

from rxassay.functions.sql import with_columns
from rxassay.functions.text import NULL_TOKENS
from rxassay.sources.csv_files import decode_csv
from rxassay.sources.splits import (
    BYTE_ORDER_MARK,
    FileSystemCache,
    plan_byte_splits,
    flat_map_files,
    flat_map_rows,
)

# Parser states. The position after a closing quote counts as a field start, since a quote there re-enters quoted text.
_AT_FIELD, _IN_PLAIN, _IN_QUOTES = range(3)
# For each state, a prefix that puts the parser in that state.
_STATE_PREFIXES = (b",", b"x", b'"')
# A record must fit in one task. Without this limit, a file with no line breaks would be loaded as a single record.
_MAX_CHUNK_BYTES = 256 << 20

_QUOTES_PATTERN = rb'(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])"'
_BALANCED_QUOTES_RE = re.compile(rb'(?:[^"]++|%s)*+' % _QUOTES_PATTERN)
_RECORD_RE = re.compile(rb'(?:[^"\n]++|%s)*+\n' % _QUOTES_PATTERN)
_NO_BARE_CR_RE = re.compile(rb'(?:[^"\r]++|\r\n|%s)*+' % _QUOTES_PATTERN)
_EMPTY_LINES_RE = re.compile(rb"(?:\r?\n)*+")
_UTF8_CONTINUATION_RE = re.compile(rb"[\x80-\xbf]{0,3}")

_FILE_DDL = "file_path string, modified_at timestamp_ntz"
_RANGE_DDL = "location string, start bigint, stop bigint"
_CHUNK_DDL = f"{_FILE_DDL}, run_no bigint, refusal string, is_utf8 boolean"
_CONTENT_DDL = "file_bytes binary, by_column array<array<string>>"
_NULL_COLUMNS = pa.nulls(1, pa.list_(pa.list_(pa.string())))


def _get_final_parser_state(content: bytes) -> int:
    if not _BALANCED_QUOTES_RE.fullmatch(content):
        return _IN_QUOTES
    ends_with_closing_quote = content.endswith(
        b'"'
    ) and not _BALANCED_QUOTES_RE.fullmatch(content + b'"')
    return (
        _AT_FIELD
        if ends_with_closing_quote or content.endswith((b",", b"\n"))
        else _IN_PLAIN
    )


def _is_utf8(content: bytes) -> bool:
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True


def _scan_split(storage: FileSystemCache, split: dict) -> Iterator[dict]:
    """Find the split's first record boundary and final parser state for each possible initial state.

    A multibyte character that spans two splits is validated with the first.
    """
    start = split["start"]
    size = split["stop"] - split["start"]
    buffer = storage.read(split["location"], start, split["stop"] + 3)
    aligned_bytes = buffer[
        (
            _UTF8_CONTINUATION_RE.match(buffer).end() if start else 0
        ) : _UTF8_CONTINUATION_RE.match(buffer, size).end()
    ]
    bom_length = (
        len(BYTE_ORDER_MARK) if start == 0 and buffer.startswith(BYTE_ORDER_MARK) else 0
    )
    content, transitions = buffer[bom_length:size], []
    final_state_from = cache(
        lambda line_end: _get_final_parser_state(content[line_end:])
    )
    for prefix in _STATE_PREFIXES:
        if first_record := _RECORD_RE.match(prefix + content):
            transitions.append(
                {
                    "cut": start + bom_length + first_record.end() - 1,
                    "state": final_state_from(first_record.end() - 2),
                }
            )
        else:
            transitions.append(
                {"cut": None, "state": _get_final_parser_state(prefix + content)}
            )
    yield split | {
        "is_utf8": _is_utf8(aligned_bytes),
        "mark": bom_length,
        "ways": transitions,
    }


def _compute_record_ranges(
    parts: list[list[dict]], is_utf8: bool
) -> Iterator[tuple[str, int, int]]:
    for splits in parts:
        bom_length = splits[0]["mark"]
        strip_bom = is_utf8 and splits is parts[0]
        state = _IN_PLAIN if bom_length and not strip_bom else _AT_FIELD
        boundaries = [bom_length if strip_bom else 0]
        for split in splits:
            boundary, state = split["ways"][state].values()
            boundaries += [boundary] if boundary else []
        if state == _IN_QUOTES:
            raise ValueError("unclosed quote")
        for start, stop in pairwise([*boundaries, splits[-1]["stop"]]):
            if stop - start > _MAX_CHUNK_BYTES + splits[0]["stop"]:
                raise ValueError("record too large to read")
            yield splits[0]["location"], start, stop


def _plan_chunks(storage: FileSystemCache, parts: list[list[dict]]) -> Iterator[dict]:
    """Yield a file's record-aligned byte ranges, each with the header, or one row with the error in ``refusal``."""
    file_info = parts[0][0] | {
        "is_utf8": all(split["is_utf8"] for splits in parts for split in splits)
    }
    try:
        ranges = list(_compute_record_ranges(parts, file_info["is_utf8"]))
    except ValueError as error:
        yield file_info | {"refusal": str(error)}
        return
    header = None
    for chunk_no, (location, start, stop) in enumerate(ranges):
        if header is None:
            content = storage.read(location, start, stop)
            header_start = _EMPTY_LINES_RE.match(content).end()
            if header_start == len(content):
                continue
            header = content[
                header_start : _RECORD_RE.match(content + b"\n", header_start).end()
            ]
            start += header_start + len(header)
        yield file_info | {
            "run_no": chunk_no,
            "header": header,
            "location": location,
            "start": start,
            "stop": stop,
        }
    if header is None:
        yield file_info | {"refusal": "no header"}


def _parse_columns_with_arrow(
    content: bytes, header: bytes, is_utf8: bool
) -> pa.Array | None:
    """Parse a chunk that starts with its header into a one-element array holding its cells in column-major order.

    Arrow is many times faster than the regex parser. Returns None if a record's field count differs from the header's,
    or if Arrow might parse the chunk differently: it treats a bare carriage return as a line break, strips a leading
    BOM, and can ignore data after a NUL byte.
    """
    utf8_bytes = content if is_utf8 else content.decode("latin-1").encode()
    if (
        utf8_bytes.startswith(BYTE_ORDER_MARK)
        or b"\0" in utf8_bytes
        or (b"\r" in utf8_bytes and not _NO_BARE_CR_RE.fullmatch(utf8_bytes))
    ):
        return None
    column_names = list(
        map(str, range(re.sub(_QUOTES_PATTERN, b"", header).count(b",") + 1))
    )
    try:
        records = csv.read_csv(
            pa.BufferReader(utf8_bytes),
            csv.ReadOptions(
                column_names=column_names,
                block_size=len(utf8_bytes) + 1,
                use_threads=False,
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                column_types=dict.fromkeys(column_names, pa.string()),
                null_values=NULL_TOKENS,
                strings_can_be_null=True,
            ),
        ).slice(1)
    except pa.ArrowInvalid:
        return None
    cells = pa.concat_arrays([column.combine_chunks() for column in records.columns])
    columns = pa.ListArray.from_arrays(
        [i * len(records) for i in range(len(column_names) + 1)], cells
    )
    return pa.ListArray.from_arrays([0, len(column_names)], columns)


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each chunk into ``file_bytes``, which holds only the header if Arrow parsed the cells into ``by_column``."""
    storage = FileSystemCache()
    for batch in batches:
        for i, chunk in enumerate(batch.to_pylist()):
            content, columns = b"", None
            if not chunk["refusal"]:
                content = chunk["header"] + storage.read(
                    chunk["location"], chunk["start"], chunk["stop"]
                )
                columns = _parse_columns_with_arrow(
                    content, chunk["header"], chunk["is_utf8"]
                )
            # The decoder strips one leading BOM, so prepend one to preserve any BOM that is part of the data.
            file_bytes = BYTE_ORDER_MARK * chunk["is_utf8"] + (
                chunk["header"] if columns else content
            )
            output_batch = batch.slice(i, 1).append_column(
                "file_bytes", pa.array([file_bytes], pa.binary())
            )
            yield output_batch.append_column("by_column", columns or _NULL_COLUMNS)


def decode_in_splits(listing: DataFrame, num_tasks: int) -> DataFrame:
    """Decode the listed files like ``decode_csv``, returning one row per chunk with its position in ``run_no``.

    Each part of a file must end on a record boundary. The encoding is detected for the whole file, and an ``error`` in
    any chunk makes the whole file unreadable. Chunks parsed by Arrow have their cells in ``by_column`` instead of
    ``records``.
    """
    scan_ddl = "is_utf8 boolean, mark int, ways array<struct<cut bigint, state int>>"
    scanned = flat_map_rows(
        plan_byte_splits(listing, num_tasks),
        _scan_split,
        f"{_FILE_DDL}, {_RANGE_DDL}, {scan_ddl}",
    )
    planned = flat_map_files(
        scanned, _plan_chunks, f"{_CHUNK_DDL}, header binary, {_RANGE_DDL}"
    )
    chunks = planned.repartition(num_tasks).mapInArrow(
        _read_chunks, f"{_CHUNK_DDL}, header binary, {_RANGE_DDL}, {_CONTENT_DDL}"
    )
    passthrough_columns = {name: name for name in ("run_no", "refusal", "by_column")}
    decoded = decode_csv(
        chunks, is_utf8="is_utf8", skipped="bigint(NULL)", **passthrough_columns
    )
    return with_columns(decoded, error="coalesce(refusal, error)").drop("refusal")
