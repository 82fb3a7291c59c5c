"""Detect benchmark contamination in documents using approximate string matching.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so any match contains at least one piece unchanged. A
single Aho-Corasick pass finds exact piece matches in a document, and the text around each is then verified with the
bit-parallel edit distance of Myers (JACM 1999). There are no false negatives or false positives for the edit budget.
An item too short to allow edits is a single piece and must match on word boundaries.
"""

import logging
import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rxassay.functions.sql import with_columns, evaluate_once, project, aggregate_by
from rxassay.llm.rows import apply_text_udf, pack_columns, unpacked
from rxassay.sources.scratch import checkpoint, new_scratch_path
from rxassay.sources.splits import FileSystemCache, list_file_parts

logger = logging.getLogger(__name__)

ERROR_RATE = 0.1
BLOCK_CHARS = 1 << 21
# Each task buffers this many blocks' worth of documents per pass over the blocks, to amortise the cost of indexing them.
_BLOCKS_PER_BATCH = 16
_BYTES_PER_BUFFERED_TEXT = 128

# (item ID, normalised text, edit budget, half pieces). The half pieces split the text into twice as many parts as
# are searched for. An item with a zero edit budget has none.
BenchmarkItem = tuple[object, str, int, list[str]]


@dataclass(frozen=True)
class CommonPhraseThresholds:
    """Maximum length and minimum document count and share for treating a benchmark item as a common phrase.

    Matching a common phrase is not evidence of contamination. Longer items always count, however frequent they are.
    """

    max_chars: int = 19
    min_documents: int = 10
    min_share: float = 0.01


def _normalise_text(text: str) -> str:
    return " ".join(text.casefold().split())


def _cut(text: str, num_pieces: int) -> list[str]:
    return [
        text[start:end]
        for start, end in pairwise(
            i * len(text) // num_pieces for i in range(num_pieces + 1)
        )
    ]


def _splits_word(text: str, offset: int) -> bool:
    """Return whether ``offset`` is inside a word. Wide scripts such as Chinese are exempt, as they use no spaces."""
    return 0 < offset < len(text) and all(
        unicodedata.category(character)[0] in "LMN"
        and unicodedata.east_asian_width(character) != "W"
        for character in text[offset - 1 : offset + 1]
    )


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Each column of the distance matrix is stored as two bit vectors: the rows with a vertical delta of +1 and of -1.
    """
    char_masks = defaultdict(int)
    for i, character in enumerate(pattern):
        char_masks[character] |= 1 << i
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for character in text:
        match_mask = char_masks[character] | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
    return min_distance


def _index(
    rows: Iterable[Sequence], error_rate: float
) -> tuple[list[BenchmarkItem], ahocorasick.Automaton]:
    """Build the item list and an automaton that maps each piece to its ``(item index, end offset)`` postings."""
    items = []
    postings_by_piece = defaultdict(list)
    automaton = ahocorasick.Automaton()
    for item_id, text in ((item_id, _normalise_text(text)) for item_id, text in rows):
        if max_edits := int(error_rate * len(text)):
            end = -1
            for piece in _cut(text, max_edits + 1):
                end += len(piece)
                postings_by_piece[piece].append((len(items), end))
            items.append((item_id, text, max_edits, _cut(text, 2 * max_edits + 2)))
        elif text:
            postings_by_piece[text].append((len(items), len(text) - 1))
            items.append((item_id, text, 0, []))
    for piece, postings in postings_by_piece.items():
        automaton.add_word(piece, postings)
    automaton.make_automaton()
    return items, automaton


def _find_matches(
    items: Sequence[BenchmarkItem], automaton: ahocorasick.Automaton, text: str
) -> list[tuple[object, int]]:
    """Return the ID and minimum edit distance of each item found in a normalised text.

    Hits that imply nearly the same start offset share one window. Most hits are just a common phrase. An edit changes
    at most one half piece, so counting the intact half pieces prunes those hits before any distance is computed.
    """
    min_edits, checked_windows = {}, set()
    for hit_end, postings in automaton.iter(text) if items else ():
        for item_index, piece_end in postings:
            _, pattern, max_edits, half_pieces = items[item_index]
            if not half_pieces:
                if not (
                    _splits_word(text, hit_end - piece_end)
                    or _splits_word(text, hit_end + 1)
                ):
                    min_edits[item_index] = 0
                continue
            start = (hit_end - piece_end) // (max_edits + 1) * (max_edits + 1)
            if (item_index, start) in checked_windows or min_edits.get(item_index) == 0:
                continue
            checked_windows.add((item_index, start))
            window = text[
                max(0, start - max_edits) : max(0, start + len(pattern) + 2 * max_edits)
            ]
            if (
                len(window) >= len(pattern) - max_edits
                and sum(map(window.__contains__, half_pieces))
                >= len(half_pieces) - max_edits
            ):
                edits = substring_edit_distance(pattern, window)
                if edits <= min_edits.get(item_index, max_edits):
                    min_edits[item_index] = edits
    return [(items[item_index][0], edits) for item_index, edits in min_edits.items()]


def _batch_texts(batches: Iterable[pa.Array], batch_bytes: int) -> Iterator[list[str]]:
    """Yield a task's normalised texts in lists of about ``batch_bytes``."""
    buffer, size = [], 0
    for text in (
        _normalise_text(value.as_py() or "") for batch in batches for value in batch
    ):
        buffer.append(text)
        size += len(text) + _BYTES_PER_BUFFERED_TEXT
        if size >= batch_bytes:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _write_item_blocks(items_df: DataFrame, num_blocks: int) -> list[str]:
    """Write the items to shared scratch storage, one Parquet file per block, and return the file paths."""
    output_dir = new_scratch_path(items_df.sparkSession, "benchmark")
    items_df.repartition(num_blocks, "item_id", "text").write.parquet(output_dir)
    return [path for path, _ in list_file_parts(items_df.sparkSession, output_dir)]


def _find_matches_in_blocks(
    fs_cache: FileSystemCache,
    block_paths: Sequence[str],
    error_rate: float,
    texts: Sequence[str],
) -> list[list]:
    """Return the matches for each text, loading one block's index at a time."""
    matches_per_text = [[] for _ in texts]
    for path in block_paths:
        with fs_cache.open(path) as stream:
            block = pq.ParquetFile(stream).read(use_threads=False).to_pydict()
        index = _index(zip(block["item_id"], block["text"]), error_rate)
        for matches, text in zip(matches_per_text, texts):
            matches += _find_matches(*index, text)
    return matches_per_text


def _add_matches(
    documents: DataFrame, items_df: DataFrame, error_rate: float, block_chars: int
) -> DataFrame:
    """Add ``matches`` in one scan. A single block is broadcast; multiple blocks are read from shared scratch storage."""
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    packed_df = pack_columns(documents)
    items_df = items_df.select("item_id", "text")
    num_blocks = math.ceil(
        (project(items_df, "sum(length(text))").first()[0] or 1) / block_chars
    )
    matches_type = f"array<struct<item_id: {items_df.schema['item_id'].dataType.simpleString()}, edits: int>>"
    if num_blocks == 1:
        broadcast_index = items_df.sparkSession.sparkContext.broadcast(
            _index(items_df.collect(), error_rate)
        )
        result_ddl = f"matches {matches_type}"
        return apply_text_udf(
            packed_df,
            "row.text",
            lambda text: _find_matches(*broadcast_index.value, _normalise_text(text)),
            result_ddl,
        )
    block_paths = _write_item_blocks(items_df, num_blocks)
    arrow_type = to_arrow_type(DataType.fromDDL(matches_type))

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs_cache = FileSystemCache()
        for texts in _batch_texts(batches, _BLOCKS_PER_BATCH * block_chars):
            yield pa.array(
                _find_matches_in_blocks(fs_cache, block_paths, error_rate, texts),
                arrow_type,
            )

    input_df = with_columns(packed_df, text=evaluate_once("make_valid_utf8(row.text)"))
    return input_df.withColumn(
        "matches", arrow_udf(match_batches, matches_type)("text")
    ).drop("text")


def find_common_phrases(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    thresholds: CommonPhraseThresholds = CommonPhraseThresholds(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the ``text`` of each item that meets ``thresholds``, with the number of ``documents`` containing it."""
    short_items_df = project(
        benchmark.where(f"length(text) BETWEEN 1 AND {thresholds.max_chars}"),
        "text",
        item_id="text",
    )
    hits_df = project(
        _add_matches(documents, short_items_df.distinct(), error_rate, block_chars),
        text="explode(matches.item_id)",
    )
    min_count = max(thresholds.min_documents, thresholds.min_share * documents.count())
    return checkpoint(
        aggregate_by(hits_df, ["text"], documents="count(*)").where(
            f"documents >= {min_count}"
        )
    )


def _exclude_common_phrases(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float,
    thresholds: CommonPhraseThresholds,
    block_chars: int,
) -> DataFrame:
    items_df = project(benchmark, "item_id", "text").where("text != ''")
    if items_df.where(f"length(text) <= {thresholds.max_chars}").isEmpty():
        return items_df.distinct()
    common_df = find_common_phrases(
        documents, benchmark, error_rate, thresholds, block_chars
    )
    if count := common_df.count():
        examples = dict(common_df.orderBy("documents", ascending=False).take(5))
        logger.warning(
            "%d benchmark items are too common to show a leak and are ignored, such as %s",
            count,
            examples,
        )
    return items_df.join(common_df, "text", "anti").select(items_df.columns).distinct()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    thresholds: CommonPhraseThresholds = CommonPhraseThresholds(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``contaminated`` flag and the sorted ``matches`` (``item_id``, ``edits``) for each document's full ``text``.

    An item of any length matches if a substring of the text is within ``error_rate`` edits per item character, ignoring
    case and whitespace differences. Null and blank items are ignored, and items returned by ``find_common_phrases`` are
    skipped with a warning. The benchmark is sized and searched in blocks of about ``block_chars``, so each task holds
    one bounded index. Regardless of benchmark size, the documents are matched in one scan with no shuffle.

    Null or empty texts and an empty benchmark produce no matches. Duplicate items count once, duplicate documents get
    the same result, and existing columns with the same names as the output columns are overwritten.
    """
    items_df = _exclude_common_phrases(
        documents, benchmark, error_rate, thresholds, block_chars
    )
    matched_df = _add_matches(documents, items_df, error_rate, block_chars)
    return unpacked(
        matched_df,
        contaminated="size(matches) > 0",
        matches="sort_array(array_distinct(matches))",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    thresholds: CommonPhraseThresholds = CommonPhraseThresholds(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    items_df = _exclude_common_phrases(
        documents, benchmark, error_rate, thresholds, block_chars
    )
    return unpacked(
        _add_matches(documents, items_df, error_rate, block_chars).where(
            "size(matches) = 0"
        )
    )
