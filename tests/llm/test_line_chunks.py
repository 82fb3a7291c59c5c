"""Tests for line-level deduplication using content-defined chunking."""

from functools import reduce
from itertools import groupby, pairwise
from operator import xor

import pytest
from xxhash import xxh64_intdigest

from rxassay.llm import line_chunks
from rxassay.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_lines,
    make_sentence,
    with_conflicting_columns,
)
from tests.support import TINY_LIMITS, assert_same_rows, settings

PASSAGE = make_lines("passage", 40)
ROWS = [
    *(
        (
            doc_id,
            "\n".join(
                [
                    *make_lines(f"before {doc_id}", doc_id),
                    *PASSAGE,
                    *make_lines(f"after {doc_id}", 3),
                ]
            ),
        )
        for doc_id in range(1, 40)
    ),
    (50, "\n".join(make_lines("copied", 7))),
    (51, "\n".join(make_lines("copied", 7))),
    *[(52, "\n".join(make_lines("delivered twice", 7)))] * 2,
    (52, "\n".join(make_lines("same id", 5))),
    (53, "\n".join(make_lines("loop", 9) * 5)),
    (54, "\n".join(make_lines("long", 20_000))),
    *((doc_id, make_lines("single", 1)[0]) for doc_id in (55, 56)),
    *((doc_id, "\n\n}\n") for doc_id in (57, 58)),
    (59, ""),
    (60, None),
    (None, "\n".join(make_lines("no id", 4))),
]


def collect_chunks(spark, rows, chunking=ChunkingConfig()):
    return (
        make_documents_df(spark, rows)
        .selectExpr("doc_id", "text", chunking.chunks(r"split(text, '\n')"))
        .collect()
    )


def reference_chunks(text, window=2, min_lines=2):
    """Split the text at line boundaries where the signed rolling hash is a strict local minimum."""
    lines = text.split("\n")
    line_hashes = {
        i: xxh64_intdigest(line.encode(), seed=42) for i, line in enumerate(lines)
    }

    def rolling_hash(boundary):
        window_hashes = (
            (line_hashes.get(boundary + shift - window // 2, 0), shift)
            for shift in range(window)
        )
        return (
            reduce(
                xor,
                (
                    value << shift | value >> (64 - shift)
                    for value, shift in window_hashes
                ),
            )
            + 2**63
        ) % 2**64

    boundaries = range(min_lines, len(lines) - min_lines + 1)
    neighbor_offsets = [offset for offset in range(1 - min_lines, min_lines) if offset]
    cut_points = [
        boundary
        for boundary in boundaries
        if all(
            rolling_hash(boundary) < rolling_hash(boundary + offset)
            for offset in neighbor_offsets
        )
    ]
    return [
        "\n".join(lines[start:stop])
        for start, stop in pairwise([0, *cut_points, len(lines)])
    ]


def find_long_repeated_runs(lines, seen):
    """Yield line indexes in runs of over 50 words whose adjacent line pairs were all seen before. Adds each pair to ``seen``."""
    repeated_indexes = []
    for i, pair in enumerate(pairwise(lines)):
        repeated_indexes += [i] * (pair in seen)
        seen.add(pair)
    for _, group in groupby(
        enumerate(repeated_indexes), lambda entry: entry[1] - entry[0]
    ):
        run = {i + offset for _, i in group for offset in (0, 1)}
        if sum(len(lines[i].split()) for i in run) > 50:
            yield from run


@pytest.fixture(scope="module")
def expected():
    seen, results = set(), {}
    for doc_id, text in sorted(set(ROWS), key=lambda row: row[0] or -1):
        lines, chunk_index_by_line = (text or "").split("\n"), []
        removed_indexes = set(find_long_repeated_runs(lines, seen))
        for chunk_index, chunk in enumerate(reference_chunks(text or "")):
            start = len(chunk_index_by_line)
            chunk_index_by_line += [chunk_index] * (chunk.count("\n") + 1)
            if chunk in seen and "\n" in chunk and len(chunk) >= 20:
                removed_indexes.update(range(start, len(chunk_index_by_line)))
            seen.add(chunk)
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indexes
        ]
        results[doc_id, text] = (
            text and "\n".join(retained_lines),
            len({chunk_index_by_line[i] for i in removed_indexes}),
        )
    return [(doc_id, *results[doc_id, text]) for doc_id, text in ROWS]


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, min_lines=4)]
)
def test_chunks_reconstruct_text_and_respect_min_lines(spark, chunking):
    for _, text, chunks in collect_chunks(
        spark, [row for row in ROWS if row[1]], chunking
    ):
        assert "\n".join(chunks) == text and chunks == reference_chunks(
            text, chunking.window, chunking.min_lines
        )
        assert len(chunks) == 1 or all(
            chunk.count("\n") + 1 >= chunking.min_lines for chunk in chunks
        )


def test_removes_later_duplicates_regardless_of_line_offset(spark, expected):
    result = remove_repeated_chunks(
        with_conflicting_columns(make_documents_df(spark, ROWS), "removed_chunks")
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.removed_chunks) for row in result], expected
    )
    assert_extra_columns_preserved(result)
    texts = {row.doc_id: row.text for row in result}
    assert texts[1] == ROWS[0][1] and texts[51] == "" and texts[53].count("\n") < 20
    for doc_id in range(2, 40):
        assert not any(line in texts[doc_id] for line in PASSAGE)
        assert all(
            line in texts[doc_id] for line in make_lines(f"before {doc_id}", doc_id)
        )


def test_chunk_matching_alone_removes_interior_of_shifted_passage(spark):
    chunks_only_config = ChunkingConfig(run_words=10**9)
    result = (
        remove_repeated_chunks(make_documents_df(spark, ROWS[:39]), chunks_only_config)
        .where("doc_id > 1")
        .collect()
    )
    assert not any(line in row.text for row in result for line in PASSAGE[8:-8])


def test_fully_removes_duplicate_passages_of_two_to_eight_lines_over_fifty_words(spark):
    rows, expected_by_doc = [], {}
    for num_lines in range(2, 9):
        passage = [
            make_sentence(f"shared {num_lines}/{i}", (51 + i) // num_lines)
            for i in range(num_lines)
        ]
        for copy_index in range(6):
            doc_id = 10 * num_lines + copy_index
            before = make_lines(f"before {doc_id}", (copy_index + 1) % 4)
            after = make_lines(f"after {doc_id}", (copy_index + 1) % 3)
            rows.append((doc_id, "\n".join(before + passage + after)))
            expected_by_doc[doc_id] = (
                ("\n".join(before + after), True)
                if copy_index
                else (rows[-1][1], False)
            )
    result = remove_repeated_chunks(make_documents_df(spark, rows)).collect()
    assert {
        row.doc_id: (row.text, row.removed_chunks > 0) for row in result
    } == expected_by_doc


def test_keeps_fifty_word_or_single_line_duplicates_within_a_chunk(spark):
    passages = [
        f"{make_sentence('first', 25)}\n{make_sentence('second', 25)}",
        make_sentence("alone", 80),
    ] * 2
    rows = [(i, f"{make_sentence(i)}\n{passage}") for i, passage in enumerate(passages)]
    assert_same_rows(
        remove_repeated_chunks(make_documents_df(spark, rows)).collect(),
        [(*row, 0) for row in rows],
    )


def test_hash_collisions_cause_no_false_positives_with_salted_joins(
    spark, expected, monkeypatch
):
    monkeypatch.setattr(
        line_chunks, "_chunk_digest", lambda chunk: f"xxhash64({chunk}) % 3"
    )
    with settings(spark, TINY_LIMITS):
        assert_same_rows(
            remove_repeated_chunks(make_documents_df(spark, ROWS)).collect(), expected
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).collect() == []
