"""Merge the chunks of a file that were decoded and type-inferred independently.

Each block emits a small summary. The summaries determine the file's column types, its error and each block's record
offset, which are then joined back to the blocks without shuffling their cells.
"""

from pyspark.sql import DataFrame

from rxassay.functions.dates import (
    DATE_FORMATS,
    matches_date_format,
    date_format_bitmask,
)
from rxassay.functions.sql import (
    with_columns,
    evaluate_once,
    is_in,
    project,
    named_struct,
    aggregate_by,
)
from rxassay.functions.types import NUMERIC_TYPES
from rxassay.operators.skew import Lookup, collect_ordered_expr
from rxassay.sources.scratch import checkpoint

_BLOCK_KEY = ["file_path", "run_no", "first_record"]

_LAYOUT_BITMASK_EXPR = " + ".join(
    f"if(forall(part.cells, cell -> {matches_date_format('cell', name)}), {1 << bit}, 0)"
    for bit, name in enumerate(DATE_FORMATS)
)
_TYPE_STATS_EXPR = named_struct(
    data_type="part.data_type",
    is_wide="part.is_wide",
    is_void="forall(part.cells, cell -> cell IS NULL)",
    first_layouts=date_format_bitmask("get(part.cells, 0)"),
    shared_layouts=_LAYOUT_BITMASK_EXPR,
    last_number=f"if({is_in('part.data_type', NUMERIC_TYPES)}, try_element_at(part.cells, -1), NULL)",
)
_FIRST_LAYOUTS_EXPR = "min(struct(run_no, first_record, first_layouts)).first_layouts"
_DATA_TYPE_EXPR = f"""CASE
    WHEN bool_or(data_type = 'datetime') AND bool_and(data_type = 'datetime' OR is_void) THEN 'datetime'
    WHEN bool_and(data_type = 'int') THEN 'int'
    WHEN bool_and({is_in('data_type', NUMERIC_TYPES)}) THEN 'float'
    WHEN bool_and(data_type = 'boolean') THEN 'boolean'
    WHEN (bit_and(shared_layouts) & {_FIRST_LAYOUTS_EXPR} & -{_FIRST_LAYOUTS_EXPR}) != 0 THEN 'date'
    ELSE 'string'
END"""


def _merge_column_types(block_stats: DataFrame) -> DataFrame:
    """Resolve each column's ``data_type`` and ``is_wide`` flag across the blocks of every non-empty file."""
    column_stats = project(
        block_stats.where("size > 0"), *_BLOCK_KEY, "posexplode(evidence) AS (at, part)"
    )
    merged_type = named_struct(
        data_type=_DATA_TYPE_EXPR,
        is_wide=f"bool_or(is_wide) AND bool_and({is_in('data_type', NUMERIC_TYPES)})",
    )
    column_types = aggregate_by(
        project(column_stats, *_BLOCK_KEY, "at", "part.*"),
        ["file_path", "at"],
        whole=merged_type,
    )
    return aggregate_by(
        column_types, ["file_path"], wholes=collect_ordered_expr("whole", "at")
    )


def _select_retained_blocks(block_stats: DataFrame) -> DataFrame:
    """Keep the non-empty blocks of each file, or only the first block if the file is empty or unreadable."""
    window_prefix = "PARTITION BY file_path ORDER BY run_no, first_record ROWS BETWEEN UNBOUNDED PRECEDING AND"
    over_preceding = f"OVER ({window_prefix} 1 PRECEDING)"
    over_file = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    with_offsets = project(
        block_stats,
        *_BLOCK_KEY,
        "size",
        is_first=f"count(*) {over_preceding} = 0",
        records_before=f"coalesce(sum(size) {over_preceding}, 0)",
        cells_before=f"last(if(size > 0, evidence.last_number, NULL), true) {over_preceding}",
        file_rows=f"sum(size) {over_file}",
        file_error=f"first(error, true) {over_file}",
    )
    return with_offsets.where(
        "if(file_error IS NULL AND file_rows > 0, size > 0, is_first)"
    )


def with_type_stats(blocks: DataFrame) -> DataFrame:
    """Add the per-column type statistics (``evidence``) that ``merge_chunks`` needs to each block of a chunk."""
    return with_columns(
        blocks,
        evidence=f"if(run_no IS NULL, NULL, transform(columns, part -> {_TYPE_STATS_EXPR}))",
    )


def merge_chunks(blocks: DataFrame, is_packed: bool = False) -> DataFrame:
    """Convert chunk-level blocks to file-level ``Sheets`` blocks. Apply ``with_type_stats`` before any packing."""
    row_count = "coalesce(array_size(get(columns, 0).cells), 0)"
    with_stats = blocks if is_packed else with_type_stats(blocks)
    blocks = blocks.drop("evidence")
    block_stats = checkpoint(
        project(with_stats, *_BLOCK_KEY, "error", "evidence", size=row_count)
    )
    metadata = Lookup(
        _select_retained_blocks(block_stats).join(
            _merge_column_types(block_stats).hint("merge"), "file_path", "left"
        ),
        *_BLOCK_KEY,
    )
    column_struct = f"""struct(
        part.column_sequence, part.column_name, part.clean_name, part.kept,
        coalesce(get(wholes, at).data_type, 'string') AS data_type,
        coalesce(get(wholes, at).is_wide, false) AS is_wide,
        get(cells_before, at) AS previous,
        {"part.cells, part.joined" if is_packed else "part.cells"})"""
    columns = f"if(file_error IS NULL, transform(columns, (part, at) -> {column_struct}), NULL)"
    with_metadata = with_columns(metadata.join(blocks), columns=evaluate_once(columns))
    merged = with_columns(
        with_metadata,
        error="file_error",
        total_rows="if(file_error IS NULL, file_rows, NULL)",
        first_record="records_before + 1",
        run_no="bigint(NULL)",
    )
    return merged.select(blocks.columns)
