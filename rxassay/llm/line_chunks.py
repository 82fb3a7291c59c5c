"""Deduplicate passages across a corpus using content-defined chunking of lines.

Chunk boundaries are placed at the local minima of a rolling hash over line hashes (Bjørner, Blass and Gurevich, 2010).
A boundary depends only on the few lines around it, so a passage is chunked the same way regardless of its position or
the preceding text. Short passages and the ends of long ones contain no complete chunk, so they are detected as runs of
duplicate line pairs instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rxassay.functions.sql import (
    with_columns,
    let,
    literal,
    project,
    named_struct,
    aggregate_by,
)
from rxassay.llm.rows import pack_columns, unpacked
from rxassay.operators.skew import Lookup
from rxassay.sources.scratch import TempTables

_LINES = r"split(row.text, '\n')"
_WORD_PATTERN = r"(?U)\S+"
# Orders documents by id and distinguishes different texts that share an id.
_DOCUMENT_KEY = "struct(doc_id, xxhash64(text) AS version)"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. Chunks have at least ``min_lines`` lines, and ``2 * min_lines - 1`` on average."""

    window: int = 2
    min_lines: int = 2
    # Shorter chunks, such as a few blank lines or closing brackets, repeat by chance.
    min_chars: int = 20
    # A run of duplicate lines with more words than this is removed entirely, regardless of chunk boundaries.
    run_words: int = 50

    def _rolling_hashes(self) -> str:
        """Build SQL for the cyclic polynomial hash of the ``window`` line hashes around the start of each line."""

        def rotate_left(bits: int) -> str:
            line_hash = f"coalesce(get(hashes, gap + {bits - self.window // 2}), 0L)"
            return f"(shiftleft({line_hash}, {bits}) | shiftrightunsigned({line_hash}, {-bits % 64}))"

        rolling_hashes = f"transform(hashes, (unused, gap) -> {' ^ '.join(map(rotate_left, range(self.window)))})"
        return let("hashes", "transform(lines, line -> xxhash64(line))", rolling_hashes)

    def _cuts(self) -> str:
        """Build SQL for the chunk boundaries: the index of each chunk's first line, followed by the line count."""
        offsets = [
            offset for offset in range(1 - self.min_lines, self.min_lines) if offset
        ]
        in_bounds = f"gap BETWEEN {self.min_lines} AND size(lines) - {self.min_lines}"
        is_local_min = " AND ".join(
            [
                in_bounds,
                *(f"rolled[gap] < rolled[gap + {offset}]" for offset in offsets),
            ]
        )
        boundaries = f"filter(sequence(0, size(lines)), gap -> gap IN (0, size(lines)) OR {is_local_min})"
        return let("rolled", self._rolling_hashes(), boundaries)

    def chunks(self, lines: str) -> str:
        """Build SQL that groups an array of lines into chunks. Joining the chunks with newlines restores the text."""
        chunk_text = r"array_join(slice(lines, cuts[at] + 1, stop - cuts[at]), '\n')"
        chunk_texts = (
            f"transform(slice(cuts, 2, size(cuts) - 1), (stop, at) -> {chunk_text})"
        )
        return let("lines", lines, let("cuts", self._cuts(), chunk_texts))

    def spans(self) -> str:
        """Build SQL for the ``start`` and ``size`` of each chunk of ``lines`` and of each pair of adjacent lines."""
        chunk_span = named_struct(
            is_pair="false", start="cuts[at]", size="stop - cuts[at]"
        )
        chunk_spans = let(
            "cuts",
            self._cuts(),
            f"transform(slice(cuts, 2, size(cuts) - 1), (stop, at) -> {chunk_span})",
        )
        pair_span = named_struct(is_pair="true", start="at", size="2")
        return f"concat({chunk_spans}, transform(slice(lines, 2, size(lines) - 1), (unused, at) -> {pair_span}))"

    def repeated_lines(self) -> str:
        """Build SQL for the indices of ``lines`` covered by a chunk or long run of pairs in the sorted ``repeats``."""
        run_starts = (
            "filter(pairs, (start, at) -> NOT get(pairs, at - 1) <=> start - 1)"
        )
        run_ends = "filter(pairs, (start, at) -> NOT get(pairs, at + 1) <=> start + 1)"
        run_indices = f"zip_with({run_starts}, {run_ends}, (opening, closing) -> sequence(opening, closing + 1))"
        runs = let("pairs", "filter(repeats, span -> span.is_pair).start", run_indices)
        word_count = f"regexp_count(array_join(slice(lines, run[0] + 1, size(run)), ' '), {literal(_WORD_PATTERN)})"
        span_indices = "sequence(span.start, span.start + span.size - 1)"
        chunk_indices = f"transform(filter(repeats, span -> NOT span.is_pair), span -> {span_indices})"
        return f"flatten(concat({chunk_indices}, filter({runs}, run -> {word_count} > {self.run_words})))"

    def chunks_holding(self, line_indices: str) -> str:
        """Build SQL that counts the chunks of ``lines`` containing any of ``line_indices``."""
        chunk_ids = "flatten(transform(slice(cuts, 2, size(cuts) - 1), (stop, at) -> array_repeat(at, stop - cuts[at])))"
        chunk_count = (
            f"size(array_distinct(transform({line_indices}, at -> numbers[at])))"
        )
        return let("numbers", let("cuts", self._cuts(), chunk_ids), chunk_count)


def _chunk_digest(chunk: str) -> str:
    return f"xxhash64({chunk})"


def _find_duplicate_spans(
    rows: DataFrame, config: ChunkingConfig, temp_tables: TempTables
) -> DataFrame:
    """Return the sorted ``repeats`` per ``document``: chunks and line pairs that exactly match an earlier occurrence.

    Digests are counted first, so only spans with a duplicate digest are compared by text. Both steps are aggregations,
    so map-side combining emits one row per distinct span text per task, however often it occurs.
    """
    span_struct = named_struct(
        span="span", chunk=r"array_join(slice(lines, span.start + 1, span.size), '\n')"
    )
    span_texts = let(
        "lines", _LINES, f"transform({config.spans()}, span -> {span_struct})"
    )
    spans_df = project(rows, "document", f"inline({span_texts})")
    removable_df = spans_df.where(
        f"span.is_pair OR span.size > 1 AND length(chunk) >= {config.min_chars}"
    )
    hashed_df = project(
        removable_df,
        "chunk",
        "span.is_pair",
        place="struct(document, span)",
        digest=_chunk_digest("chunk"),
    )
    keys = ["digest", "is_pair"]
    duplicate_digests = Lookup(
        hashed_df.groupBy(*keys).count().where("count > 1").drop("count"), *keys
    )
    candidates_df = temp_tables.stored(duplicate_digests.join(hashed_df, "semi"))
    first_seen_df = aggregate_by(candidates_df, [*keys, "chunk"], place="min(place)")
    duplicates_df = project(candidates_df, "place").join(
        project(first_seen_df, "place").hint("merge"), "place", "anti"
    )
    return aggregate_by(
        project(duplicates_df, "place.*"),
        ["document"],
        repeats="sort_array(collect_set(span))",
    )


def remove_repeated_chunks(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove from each ``text`` the multi-line chunks and passages that occur earlier in the corpus.

    The first occurrence in the document with the lowest ``doc_id`` is kept (nulls sort first). An exact duplicate of a
    document loses all its chunks. A run of two or more lines with more than ``run_words`` words is removed entirely if
    every pair of adjacent lines in it occurs earlier, not necessarily in the same place. A shorter passage loses only
    the chunks it fully contains. Single lines are never removed, and chunks shorter than ``min_chars`` characters,
    such as blank lines or closing brackets, are removed only as part of a run. ``removed_chunks`` counts the chunks
    that were fully or partially removed.

    All rows and columns are returned, and an existing ``removed_chunks`` column is overwritten. Null and empty texts
    are unchanged. Rows with the same id and text are treated as one document and get the same result. Texts are never
    truncated before chunking. Empty input produces empty output.
    """
    packed_df = pack_columns(documents, document=_DOCUMENT_KEY)
    with TempTables(documents.sparkSession) as temp_tables:
        duplicate_lookup = Lookup(
            _find_duplicate_spans(packed_df, config, temp_tables), "document"
        )
    remaining_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), gone), at -> lines[at])"
    )
    result_struct = named_struct(
        text=rf"array_join({remaining_lines}, '\n')",
        chunks=config.chunks_holding("gone"),
    )
    deduplicate_expr = let(
        "lines", _LINES, let("gone", config.repeated_lines(), result_struct)
    )
    return unpacked(
        with_columns(
            duplicate_lookup.join(packed_df, "left"),
            shortened=f"if(repeats IS NULL, NULL, {deduplicate_expr})",
        ),
        text="coalesce(shortened.text, row.text)",
        removed_chunks="coalesce(shortened.chunks, 0)",
    )
