"""Represent all delivered files in a zone as one DataFrame, regardless of their headers and sizes.

Each row is a block of consecutive records from one file, in columnar layout. Jobs aggregate each block locally and
shuffle only the aggregates. A small file is decoded by a single task. A large file is decoded in chunks of records,
which the ``runs`` module then merges.
"""

from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import Self

from pyspark.sql import DataFrame

from rxassay.functions.decimals import canonicalize_number, exceeds_double_precision
from rxassay.functions.numbers import finite_or_null
from rxassay.functions.paths import IS_CSV, IS_WORKBOOK
from rxassay.functions.sql import with_columns, is_in, project, named_struct
from rxassay.functions.text import collapse_whitespace
from rxassay.functions.types import NUMERIC_TYPES, infer_type
from rxassay.session import run_concurrently
from rxassay.settings import BLOCK_RECORDS, SPLIT_BYTES, TASK_ROWS
from rxassay.sources.csv_files import decode_csv
from rxassay.sources.csv_splits import decode_in_splits
from rxassay.sources.folders import load_file_bytes
from rxassay.sources.packing import pack_blocks, unpack_blocks, unpack_segments
from rxassay.sources.runs import merge_chunks, with_type_stats
from rxassay.sources.scratch import checkpoint, measured_blocks, measured_checkpoint
from rxassay.sources.splits import get_read_task_count
from rxassay.sources.tables import repartition_if_small
from rxassay.sources.workbooks import decode_workbooks

FILE_COLUMN_KEY = ("file_path", "column_sequence", "column_name")


def is_numeric_type(data_type: str) -> str:
    return is_in(data_type, NUMERIC_TYPES)


def is_text_type(data_type: str) -> str:
    """Return a SQL predicate for text types. This includes dates, which files store as text."""
    return is_in(data_type, ("string", "date"))


IS_NUMERIC = is_numeric_type("data_type")
IS_TEXT = is_text_type("data_type")
# The value of a ``cell`` in a numeric column, rounded to the nearest double.
CELL_AS_DOUBLE = finite_or_null("try_cast(cell AS double)")
# A segment's cells, normalized so that equal values have identical text. Shared by the catalog, checks and repair.
COMPARABLE_CELLS = f"""CASE
    WHEN {IS_NUMERIC} THEN transform(cells, cell -> {canonicalize_number('cell')})
    WHEN data_type = 'boolean' THEN transform(cells, cell -> lower(trim(cell)))
    ELSE cells
END"""
# A decoded file's ``clean_names``, and whether the column at index ``at`` is the first with its clean name.
CLEAN_NAMES = f"transform(header, name -> {collapse_whitespace('name')})"
IS_KEPT = "array_position(clean_names, clean_names[at]) = at + 1"
# Whether a block belongs to a file with more than one block.
IS_MULTI_BLOCK = "coalesce(size(get(columns, 0).cells) < total_rows, false)"

_FILE_FIELDS = ("file_path", "modified_at", "error", "run_no")


def _union_decoded(decoded_dfs: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), decoded_dfs)


def decode_files(files: DataFrame, workbooks: bool = False) -> DataFrame:
    """Decode each CSV file in a table, and optionally each workbook, into ``error``, ``header`` and ``records``.

    A large workbook produces one row per chunk, each with a ``run_no`` and the number of records ``skipped`` before it.
    """
    files = repartition_if_small(files, "file_path")
    return _union_decoded(
        [
            decode_csv(files.where(IS_CSV)),
            *([decode_workbooks(files)] if workbooks else []),
        ]
    )


def _decode_listing(listing: DataFrame, workbooks: bool) -> tuple[DataFrame, bool]:
    """Like ``decode_files``, for a listing. Also return whether any CSV file is read in splits, based on its size."""
    spark = listing.sparkSession
    csv_files = listing.where(IS_CSV)
    is_large = f"(is_part OR byte_count > {SPLIT_BYTES.of(spark)}) IS TRUE"

    def decode_large_csv_files() -> list[DataFrame]:
        num_tasks = get_read_task_count(csv_files.where(is_large))
        return (
            [decode_in_splits(csv_files.where(is_large), num_tasks)]
            if num_tasks
            else []
        )

    def decode_workbook_files() -> list[DataFrame]:
        num_tasks = workbooks and get_read_task_count(listing.where(IS_WORKBOOK))
        return (
            [decode_workbooks(listing.where(IS_WORKBOOK).repartition(num_tasks))]
            if num_tasks
            else []
        )

    decoders = [
        lambda: [decode_csv(load_file_bytes(csv_files.where(f"NOT ({is_large})")))],
        decode_large_csv_files,
        decode_workbook_files,
    ]
    small_csv_dfs, large_csv_dfs, workbook_dfs = run_concurrently(spark, decoders)
    return _union_decoded([*small_csv_dfs, *large_csv_dfs, *workbook_dfs]), bool(
        large_csv_dfs
    )


def _infer_data_types(decoded: DataFrame) -> DataFrame:
    cells = "transform(records, record -> record[at])"
    row_count = "array_size(records)"
    if "by_column" in decoded.columns:
        cells = f"coalesce(by_column[at], {cells})"
        row_count = f"coalesce(array_size(by_column[0]), {row_count})"
    column_struct = named_struct(
        column_sequence="at + 1L",
        column_name="name",
        clean_name="clean_names[at]",
        kept=IS_KEPT,
        cells=cells,
    )
    columnar_df = project(
        with_columns(decoded, clean_names=CLEAN_NAMES),
        *_FILE_FIELDS,
        "native_dates",
        total_rows=f"bigint({row_count})",
        wholes=f"transform(header, (name, at) -> {column_struct})",
    )
    data_type = infer_type("whole.cells", "native_dates[at] >= total_rows")
    return with_columns(
        columnar_df, data_types=f"transform(wholes, (whole, at) -> {data_type})"
    )


@dataclass(frozen=True)
class Sheets:
    """Decoded files, split into blocks of typed columns.

    ``blocks`` has ``file_path``, ``modified_at``, ``error``, ``total_rows``, ``first_record`` and ``columns``. Each
    column has its ``column_sequence``, its original ``column_name``, its ``clean_name``, ``kept`` (whether it is the
    first with that clean name), its ``data_type``, ``is_wide`` (whether any value exceeds double precision), its
    ``cells`` in the block and, if it is numeric, the ``previous`` cell. Every file has at least one block. An
    unreadable file's block has no columns.

    The ``has_*`` flags let jobs skip unnecessary work, and each is true until metrics show otherwise. A long file has
    multiple blocks, a tall file exceeds the per-task row limit, and a split file was decoded in chunks. Sheets that
    include a large CSV file are stored compressed, in which case ``held`` contains packed blocks.
    """

    held: DataFrame
    has_long_files: bool = True
    has_tall_files: bool = True
    has_split_files: bool = True
    has_wide_numbers: bool = True
    is_compressed: bool = False

    @classmethod
    def read(cls, files: DataFrame, workbooks: bool = False) -> Self:
        """Decode and materialize the CSV files, and optionally the workbooks, in a table of files or a listing."""
        if "file_bytes" in files.columns:
            return cls.of(decode_files(files, workbooks)).stored()
        decoded, has_large_files = _decode_listing(files, workbooks)
        return cls.of(decoded).stored(compressed=has_large_files)

    @classmethod
    def of(cls, decoded: DataFrame) -> Self:
        """Infer column types and split decoded files into blocks. Chunks are not merged until ``stored`` is called."""
        block_records = BLOCK_RECORDS.of(decoded.sparkSession)
        is_wide_flags = f"""zip_with(wholes, data_types, (whole, data_type) ->
            {IS_NUMERIC} AND exists(whole.cells, cell -> {exceeds_double_precision('cell')}) IS TRUE)"""
        column_struct = f"""struct(
            whole.column_sequence, whole.column_name, whole.clean_name, whole.kept,
            data_types[at] AS data_type,
            widths[at] AS is_wide,
            get(whole.cells, skipped - 1) AS previous,
            if(total_rows > {block_records}, slice(whole.cells, skipped + 1, {block_records}), whole.cells) AS cells)"""
        block_struct = named_struct(
            first_record="skipped + 1L",
            columns=f"transform(wholes, (whole, at) -> {column_struct})",
        )
        block_offsets = (
            f"sequence(0, int(greatest(total_rows - 1, 0)), {block_records})"
        )
        blocks = f"inline(transform({block_offsets}, skipped -> {block_struct}))"
        return cls(
            project(
                with_columns(_infer_data_types(decoded), widths=is_wide_flags),
                *_FILE_FIELDS,
                "total_rows",
                blocks,
            )
        )

    @cached_property
    def blocks(self) -> DataFrame:
        return self.unpacked(self.held)

    def unpacked(self, held: DataFrame, needed: str = "true") -> DataFrame:
        """Unpack rows derived from ``held``, restoring at least each column ``part`` that matches ``needed``."""
        return unpack_blocks(held, needed) if self.is_compressed else held

    @property
    def is_tall(self) -> str:
        return f"(total_rows > {TASK_ROWS.of(self.held.sparkSession)})"

    def stored(self, compressed: bool = False) -> Self:
        """Materialize the blocks for reuse, rebalance large files decoded by a single task, and merge chunks."""
        task_limit = TASK_ROWS.of(self.blocks.sparkSession)
        materialize = measured_blocks if compressed else measured_checkpoint
        needs_rebalance = f"if(run_no IS NULL, {IS_MULTI_BLOCK} AND total_rows * array_size(columns) > {task_limit}, {IS_WORKBOOK})"
        # Each block to rebalance counts as a fraction of one task's workload, capped at 1.
        task_fraction = f"if({needs_rebalance}, least(size(columns[0].cells) * array_size(columns) / {task_limit}, 1), 0)"
        flag_conditions = {
            "has_long_files": IS_MULTI_BLOCK,
            "has_tall_files": self.is_tall,
            "has_split_files": "run_no IS NOT NULL",
            "has_wide_numbers": "array_contains(columns.is_wide, true)",
        }
        count_exprs = {
            flag: f"count_if({condition})"
            for flag, condition in flag_conditions.items()
        }
        blocks = (
            pack_blocks(with_type_stats(self.blocks)) if compressed else self.blocks
        )
        blocks, metrics = materialize(
            blocks, tasks=f"coalesce(ceil(sum({task_fraction})), 0)", **count_exprs
        )
        if metrics["tasks"]:
            rebalanced = blocks.where(needs_rebalance).repartition(
                metrics["tasks"], "file_path", "run_no", "first_record"
            )
            blocks = blocks.where(f"NOT ({needs_rebalance})").unionByName(
                checkpoint(rebalanced)
            )
        if metrics["has_split_files"]:
            merged, merged_metrics = materialize(
                merge_chunks(blocks.where("run_no IS NOT NULL"), compressed),
                **count_exprs,
            )
            blocks = blocks.where("run_no IS NULL").drop("evidence").unionByName(merged)
            metrics = {
                flag: metrics[flag] + merged_metrics[flag] for flag in flag_conditions
            }
        flags = {flag: metrics[flag] > 0 for flag in flag_conditions}
        return type(self)(blocks.drop("evidence"), **flags, is_compressed=compressed)

    def where(self, condition: str) -> Self:
        """Filter the blocks. The condition may only use the first column's cells, as the others may be packed."""
        return replace(self, held=self.held.where(condition))

    def renamed(self, file_path_expr: str) -> Self:
        return replace(self, held=with_columns(self.held, file_path=file_path_expr))

    def files(self) -> DataFrame:
        """Return the first block of each file."""
        return self.blocks.where("first_record = 1")

    def failures(self) -> DataFrame:
        return failures(self.held)

    def segments(self) -> DataFrame:
        """Return one row per block and column."""
        segments = project(self.held, "* EXCEPT (columns)", "inline(columns)")
        return unpack_segments(segments) if self.is_compressed else segments

    def columns(self) -> DataFrame:
        """Return one row per column of every readable file."""
        return (
            self.segments()
            .where("first_record = 1")
            .drop("first_record", "previous", "cells")
        )


def failures(decoded: DataFrame) -> DataFrame:
    """Return the path and error of each file that could not be read."""
    return project(decoded.where("error IS NOT NULL"), "file_path", "error")
