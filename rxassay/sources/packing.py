"""Pack the cells of each column in a block into a single delimited ``joined`` string.

Serialization has a per-value cost. A packed column is a single value, so only operations that need its cells pay to
unpack them. The first column is left unpacked because it provides the block's row count. Columns that would not
round-trip are also left unpacked.
"""

from pyspark.sql import DataFrame

from rxassay.functions.sql import with_columns, literal, evaluate_once

_SEPARATOR = literal("\x1f")
_COLUMN_METADATA_FIELDS = """part.column_sequence, part.column_name, part.clean_name, part.kept,
    part.data_type, part.is_wide, part.previous"""
_IS_PACKABLE = f"""size(part.cells) > 0
    AND array_contains(part.cells, '') IS NOT TRUE
    AND NOT contains(array_join(part.cells, ''), {_SEPARATOR})"""


def pack_blocks(blocks: DataFrame) -> DataFrame:
    packed_fields = f"cast(NULL AS array<string>) AS cells, array_join(part.cells, {_SEPARATOR}, '') AS joined"
    column_struct = f"""if(
        at > 0 AND {_IS_PACKABLE},
        struct({_COLUMN_METADATA_FIELDS}, {packed_fields}),
        struct({_COLUMN_METADATA_FIELDS}, part.cells, string(NULL) AS joined))"""
    return with_columns(
        blocks, columns=f"transform(columns, (part, at) -> {column_struct})"
    )


def _split_packed_cells(packed_expr: str) -> str:
    has_nulls = f"contains(concat({_SEPARATOR}, {packed_expr}, {_SEPARATOR}), repeat({_SEPARATOR}, 2))"
    cells = f"split({packed_expr}, {_SEPARATOR})"
    return f"if({has_nulls}, transform({cells}, cell -> if(cell = '', NULL, cell)), {cells})"


def unpack_blocks(blocks: DataFrame, column_predicate: str) -> DataFrame:
    """Restore the ``cells`` of each column that matches ``column_predicate``, a SQL condition on ``part``."""
    cells = f"coalesce(part.cells, if({column_predicate}, {_split_packed_cells('part.joined')}, NULL))"
    return with_columns(
        blocks,
        columns=evaluate_once(
            f"transform(columns, part -> struct({_COLUMN_METADATA_FIELDS}, {cells} AS cells))"
        ),
    )


def unpack_segments(segments: DataFrame) -> DataFrame:
    """Like ``unpack_blocks``, for rows of one column each. Spark pushes filters on other fields below the unpacking."""
    return with_columns(
        segments,
        cells=evaluate_once(f"coalesce(cells, {_split_packed_cells('joined')})"),
    ).drop("joined")
