"""Subtractable document fingerprints, built as invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each digest is added to one cell in each of three tables. Subtracting two sketches cancels the paragraphs that both
versions share. A pure cell, one left with a single digest, reveals that digest, and removing it can make further cells
pure (Goodrich and Mitzenmacher, 2011; Eppstein et al., SIGCOMM 2011). A fixed-size sketch therefore recovers exactly
which paragraphs differ, regardless of text length, as long as the difference is small.

Everything runs as per-row Spark SQL expressions. A sketch is stored as a sorted array of its non-empty cells, which
keeps every step at ``n log n`` in the number of paragraphs.
"""

from pyspark.sql import DataFrame

from rxassay.functions.sql import with_columns, let, quoted, named_struct
from rxassay.llm.rows import pack_columns, unpacked

# Cells per table. The default width usually decodes a difference of up to ten digests.
DEFAULT_SKETCH_WIDTH = 8

_NUM_TABLES = 3
# Peeling that needs more rounds counts as a failure; a wider sketch needs fewer.
_PEELING_ROUNDS = 12
# Each retry quadruples the width, so the last has far more cells than a text can have paragraphs.
_MAX_RETRIES = 16
_EMPTY_DIGESTS = "cast(array() AS array<bigint>)"


def _map_sorted_groups(array_expr: str, key_path: str, template: str) -> str:
    """Sort an array and evaluate ``template`` for each run of equal keys. It can reference ``sorted`` and ``{run}``."""
    group_starts = f"""filter(sequence(0, size(sorted)),
        at -> at = 0 OR at = size(sorted) OR sorted[at]{key_path} != sorted[at - 1]{key_path})"""
    group_expr = template.format(run="sequence(starts[run_no], stop - 1)")
    mapped_groups = (
        f"transform(slice(starts, 2, size(starts) - 1), (stop, run_no) -> {group_expr})"
    )
    return let(
        "sorted",
        f"sort_array({array_expr})",
        let("starts", group_starts, mapped_groups),
    )


def paragraph_digests(text: str) -> str:
    """Hash each trimmed, non-blank line with ``xxhash64``. The n-th repeat is XORed with n so duplicates don't cancel."""
    paragraphs = (
        rf"transform(split(coalesce({text}, ''), '\n'), line -> btrim(line, ' \t\r'))"
    )
    hashes = (
        f"transform(array_remove({paragraphs}, ''), paragraph -> xxhash64(paragraph))"
    )
    return f"flatten({_map_sorted_groups(hashes, '', 'transform({run}, (at, repeat) -> sorted[at] ^ bigint(repeat))')})"


def _checksum(digest: str) -> str:
    return f"shiftrightunsigned(xxhash64({digest}), 32)"


def _cell_struct(slot: str, count: str, digests: str, checksums: str) -> str:
    return named_struct(slot=slot, count=count, digests=digests, checksums=checksums)


def _entries(digests: str, sign: int, width: str) -> str:
    """Build the cell updates that insert (+1) or delete (-1) the given digests."""
    slots = (
        f"{table}L * {width} + pmod(xxhash64(digest, {table}, {width}), {width})"
        for table in range(_NUM_TABLES)
    )
    cells = ", ".join(
        _cell_struct(slot, f"{sign}L", "digest", _checksum("digest")) for slot in slots
    )
    return f"flatten(transform({digests}, digest -> array({cells})))"


def _sum_cells(*cell_arrays: str) -> str:
    merge_expr = _cell_struct(
        "sorted[at].slot",
        "total.count + sorted[at].count",
        "total.digests ^ sorted[at].digests",
        "total.checksums ^ sorted[at].checksums",
    )
    sum_template = f"aggregate({{run}}, {_cell_struct('0L', '0L', '0L', '0L')}, (total, at) -> {merge_expr})"
    cells = _map_sorted_groups(
        f"concat({', '.join(cell_arrays)})", ".slot", sum_template
    )
    return f"filter({cells}, cell -> cell.count != 0L OR cell.digests != 0L OR cell.checksums != 0L)"


def build_sketch(text: str, width: int = DEFAULT_SKETCH_WIDTH) -> str:
    """Build a text's ``cells`` at the given ``width``, keeping its ``digests`` so it can be widened without the text."""
    cells = _sum_cells(_entries("paragraphs", 1, f"{width}L"))
    return let(
        "paragraphs",
        paragraph_digests(text),
        named_struct(cells=cells, width=f"{width}L", digests="paragraphs"),
    )


def _serialize_sketch(cells: str) -> str:
    """Serialise a sketch as a string with four hexadecimal fields per non-empty cell."""
    serialized_cell = "concat_ws(':', hex(cell.slot), hex(cell.count), hex(cell.digests), hex(cell.checksums))"
    return f"lower(array_join(transform({cells}, cell -> {serialized_cell}), ','))"


def _deserialize_sketch(fingerprint: str) -> str:
    fields = (f"bigint(conv(fields[{i}], 16, -10))" for i in range(4))
    cells = f"transform(array_remove(split(coalesce({fingerprint}, ''), ','), ''), cell -> split(cell, ':'))"
    return f"transform({cells}, fields -> {_cell_struct(*fields)})"


def _peel_sketch(difference: str, width: str) -> str:
    """Decode a sketch difference into ``removed`` and ``added`` digests. Any remaining ``cells`` mean peeling failed."""

    def state_struct(cells: str, removed: str, added: str, is_stuck: str) -> str:
        return named_struct(
            cells=cells, removed=removed, added=added, is_stuck=is_stuck, width=width
        )

    def pure_digests(sign: int) -> str:
        is_pure = (
            f"cell.count = {sign}L AND cell.checksums = {_checksum('cell.digests')}"
        )
        return f"array_distinct(filter(state.cells, cell -> {is_pure}).digests)"

    remaining_cells = _sum_cells(
        "state.cells",
        _entries("pure.removed", -1, width),
        _entries("pure.added", 1, width),
    )
    next_state = state_struct(
        remaining_cells,
        "concat(state.removed, pure.removed)",
        "concat(state.added, pure.added)",
        "false",
    )
    stuck_state = state_struct("state.cells", "state.removed", "state.added", "true")
    peel_step = let(
        "pure",
        named_struct(removed=pure_digests(1), added=pure_digests(-1)),
        f"if(size(pure.removed) + size(pure.added) = 0, {stuck_state}, {next_state})",
    )
    return f"""aggregate(sequence(1, {_PEELING_ROUNDS}), {state_struct(difference, _EMPTY_DIGESTS, _EMPTY_DIGESTS, "false")},
        (state, unused) -> if(state.is_stuck OR size(state.cells) = 0, state, {peel_step}))"""


def _subtract_sketches(old_cells: str, new_cells: str) -> str:
    negated = _cell_struct("cell.slot", "-cell.count", "cell.digests", "cell.checksums")
    return _sum_cells(old_cells, f"transform({new_cells}, cell -> {negated})")


def _diff_columns(old_paragraph_count: str) -> dict[str, str]:
    """Build the diff column expressions from the ``outcome`` of peeling ``old`` minus ``new``."""
    intersection_size = f"{old_paragraph_count} - size(outcome.removed)"
    union_size = f"{old_paragraph_count} + size(outcome.added)"
    column_exprs = {
        "removed": "sort_array(outcome.removed)",
        "added": "sort_array(outcome.added)",
        "likeness": f"coalesce(try_divide({intersection_size}, {union_size}), 1D)",
    }
    is_decoded = "size(outcome.cells) = 0 AND old IS NOT NULL AND new IS NOT NULL"
    return {
        name: f"if({is_decoded}, {expr}, NULL)" for name, expr in column_exprs.items()
    }


def fingerprint_documents(
    documents: DataFrame, width: int = DEFAULT_SKETCH_WIDTH
) -> DataFrame:
    """Add or replace the ``fingerprint`` of each document's full ``text``. Its maximum size depends only on ``width``.

    Texts with the same paragraphs, in any order, have the same fingerprint. A null or blank text has an empty one.
    """
    return unpacked(
        pack_columns(documents, sketch=build_sketch("text", width)),
        fingerprint=_serialize_sketch("sketch.cells"),
    )


def compare_fingerprints(
    pairs: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_SKETCH_WIDTH
) -> DataFrame:
    """Add the ``removed`` and ``added`` digests and the ``likeness``, using only two fingerprint columns.

    All three are null if either fingerprint is null or the difference is too large to decode at this width.
    """
    packed_df = pack_columns(pairs, old=quoted(old_col), new=quoted(new_col))
    cells_df = with_columns(
        packed_df,
        old_cells=_deserialize_sketch("old"),
        new_cells=_deserialize_sketch("new"),
    )
    peeled_df = with_columns(
        cells_df,
        outcome=_peel_sketch(_subtract_sketches("old_cells", "new_cells"), f"{width}L"),
    )
    old_paragraph_count = f"aggregate(old_cells, 0L, (total, cell) -> total + cell.count) div {_NUM_TABLES}"
    return unpacked(peeled_df, **_diff_columns(old_paragraph_count))


def _compare_packed_sketches(packed_df: DataFrame) -> DataFrame:
    """Compare the ``old`` and ``new`` sketches of packed rows."""
    first_attempt_df = with_columns(
        packed_df,
        outcome=_peel_sketch(_subtract_sketches("old.cells", "new.cells"), "old.width"),
    )
    retry_widths = ", ".join(
        f"{4**retry}L * old.width" for retry in range(1, _MAX_RETRIES + 1)
    )
    retry_expr = _peel_sketch(
        _sum_cells(
            _entries("old.digests", 1, "wider"), _entries("new.digests", -1, "wider")
        ),
        "wider",
    )
    is_decoded = (
        "size(tried.cells) = 0 AND (old.width = new.width OR tried.width > old.width)"
    )
    final_outcome = f"aggregate(array({retry_widths}), outcome, (tried, wider) -> if({is_decoded}, tried, {retry_expr}))"
    return unpacked(
        with_columns(
            first_attempt_df,
            outcome=f"if(old IS NULL OR new IS NULL, NULL, {final_outcome})",
        ),
        old_fingerprint=_serialize_sketch("old.cells"),
        new_fingerprint=_serialize_sketch("new.cells"),
        **_diff_columns("size(old.digests)"),
        sketch_width="outcome.width",
    )


def compare_sketches(pairs: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Like ``compare_versions``, but for two ``build_sketch`` columns, so a text in many pairs is sketched only once.

    The sketches may differ in width. If one is null, its fingerprint and all comparison results are null.
    """
    return _compare_packed_sketches(
        pack_columns(pairs, old=quoted(old_col), new=quoted(new_col))
    )


def compare_versions(
    pairs: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_SKETCH_WIDTH
) -> DataFrame:
    """Fingerprint and diff two columns of full texts, retrying with wider sketches when peeling fails.

    Adds ``old_fingerprint``, ``new_fingerprint``, the ``removed`` and ``added`` paragraph digests, the
    ``sketch_width`` that decoded them, and ``likeness``: the Jaccard similarity of the two versions' paragraphs.

    A null text is treated as empty, and two empty texts have a likeness of 1. Rows are processed independently, so
    duplicate rows get the same result. Existing columns with the same names as the output columns are overwritten.
    Empty input produces empty output.
    """
    return _compare_packed_sketches(
        pack_columns(
            pairs,
            old=build_sketch(quoted(old_col), width),
            new=build_sketch(quoted(new_col), width),
        )
    )
