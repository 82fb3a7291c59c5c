"""Tests for fuzzy benchmark decontamination against a dynamic-programming edit distance reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, strategies

from rxassay.llm.decontamination import (
    find_common_phrases,
    drop_contaminated,
    substring_edit_distance,
    find_contamination,
)
from rxassay.llm.jobs import benchmark_overlap
from rxassay.sources.scratch import stored_table
from rxassay.sources.tables import load
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_sentence,
    with_conflicting_columns,
)
from tests.support import get_query_plan

ITEM_DDL = "item_id bigint, text string"
BENCHMARK_ITEMS = [(i, make_sentence(f"item {i}", 5 + 3 * i)) for i in range(5)]
SHORT_ITEM = (9, "a")


def reference_edit_distance(pattern, text):
    positions = np.arange(len(text) + 1)
    code_points = np.array(list(map(ord, text)))
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.r_[
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        ]
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def reference_matches(text):
    def normalize(value):
        return " ".join((value or "").casefold().split())

    distances = (
        (
            item_id,
            normalize(item),
            reference_edit_distance(normalize(item), normalize(text)),
        )
        for item_id, item in BENCHMARK_ITEMS
    )
    short_item_matches = [(SHORT_ITEM[0], 0)] * (
        SHORT_ITEM[1] in re.findall(r"\w+", normalize(text))
    )
    return [
        (item_id, edits)
        for item_id, item, edits in distances
        if edits <= len(item) // 10
    ] + short_item_matches


def add_typos(text, seed, num_edits):
    """Return the text with random single-character deletions, substitutions and insertions."""
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(("", "#", "#" + text[pos])) + text[pos + 1 :]
    return text


@given(
    strategies.text("abé", min_size=1, max_size=90),
    strategies.text("abé", max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("block_chars", [1 << 21, 150])
def test_finds_exactly_the_matches_within_max_edit_distance(spark, block_chars):
    texts = [
        f"{make_sentence(seed, seed % 5)} {add_typos(item, seed, seed % 14)} {make_sentence(-seed, seed % 3)}"
        for _, item in BENCHMARK_ITEMS
        for seed in range(60)
    ]
    texts += [f"{make_sentence('long', 20_000)} {BENCHMARK_ITEMS[0][1]}"]
    texts += [
        BENCHMARK_ITEMS[1][1].upper().replace(" ", "\n ") + BENCHMARK_ITEMS[2][1],
        "",
        None,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "a")]
    benchmark_df = make_documents_df(
        spark,
        [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], (7, None), (8, " "), SHORT_ITEM],
        ITEM_DDL,
    )
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, rows), "matches", "further"
    )
    result = find_contamination(
        corpus_df, with_conflicting_columns(benchmark_df), block_chars=block_chars
    ).collect()
    assert (
        len(result) == len(rows) and 100 < sum(row.contaminated for row in result) < 250
    )
    expected = [reference_matches(row.text) for row in result]
    # The typos leave the one-letter item in so many documents that it counts as a common phrase.
    doc_frequency = sum((SHORT_ITEM[0], 0) in matches for matches in expected)
    assert find_common_phrases(corpus_df, benchmark_df).collect() == [
        (SHORT_ITEM[1], doc_frequency)
    ]
    for row, matches in zip(result, expected):
        assert row.matches == [match for match in matches if match[0] != SHORT_ITEM[0]]
        assert row.contaminated == bool(row.matches)
    assert_extra_columns_preserved(result)


def test_multi_block_benchmark_uses_single_scan_and_no_shuffle(spark):
    items = [(f"item {i}", make_sentence(f"many {i}", 12)) for i in range(200)]
    rows = [
        (i, f"{make_sentence(i)} {add_typos(items[i][1], i, 2) * (i % 2)}")
        for i in range(200)
    ]
    corpus_df = stored_table(make_documents_df(spark, rows))
    benchmark_df = make_documents_df(spark, items, "item_id string, text string")
    result_df = find_contamination(corpus_df, benchmark_df, block_chars=500)
    plan = get_query_plan(result_df)
    assert (
        len(re.findall(r"(?m)^\(\d+\) Scan parquet", plan)) == 1
        and "Exchange" not in plan
    )
    item_ids_by_doc = {
        row.doc_id: [match.item_id for match in row.matches]
        for row in result_df.collect()
    }
    assert item_ids_by_doc == {i: [f"item {i}"] * (i % 2) for i in range(200)}
    assert drop_contaminated(corpus_df, benchmark_df, block_chars=500).count() == 100
    assert (
        drop_contaminated(
            make_documents_df(spark, []), benchmark_df, block_chars=500
        ).collect()
        == []
    )


def test_job_finds_all_verbatim_items_regardless_of_block_size(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    corpus_df = load(spark, data_dir, "documents")
    benchmark_df = load(spark, data_dir, "benchmark")
    matches_by_doc = {
        row.doc_id: row.matches for row in benchmark_overlap(spark, data_dir).collect()
    }
    multi_block_rows = find_contamination(
        corpus_df, benchmark_df, block_chars=4000
    ).collect()
    items = benchmark_df.collect()
    assert {row.doc_id: row.matches for row in multi_block_rows} == matches_by_doc
    verbatim_matches = [
        (row.doc_id, item.item_id)
        for row in multi_block_rows
        for item in items
        if item.text in row.text
    ]
    assert verbatim_matches and all(
        (item_id, 0) in matches_by_doc[doc_id] for doc_id, item_id in verbatim_matches
    )


def test_short_items_use_same_edit_ratio_and_match_whole_words_when_no_edits_allowed(
    spark,
):
    benchmark_df = make_documents_df(
        spark, [(1, "Who wrote Emma"), (2, "7 * 8 = ?"), (3, "水的沸点")], ITEM_DDL
    )
    expected = {
        "Who wrote Emma": [(1, 0)],
        "Tell me: WHO\n wrote Emma?": [(1, 0)],
        "who wrote Emmanuel, and who wrote Emma": [(1, 0)],
        "who wrote Emmy": [(1, 1)],
        "who wrote Amy": [],
        "so 7 * 8 = ?56": [(2, 0)],
        "so 17 * 8 = ?": [],
        "请问水的沸点是多少": [(3, 0)],
    }
    corpus_df = make_documents_df(spark, list(enumerate(expected)))
    assert {
        row.text: row.matches
        for row in find_contamination(corpus_df, benchmark_df).collect()
    } == expected
    assert drop_contaminated(corpus_df, benchmark_df).count() == 2


def test_common_phrase_is_logged_and_ignored_but_frequent_long_item_drops_documents(
    spark, caplog
):
    benchmark_df = make_documents_df(spark, [(8, "the"), BENCHMARK_ITEMS[3]], ITEM_DDL)
    corpus_df = make_documents_df(
        spark,
        [
            (i, f"{make_sentence(i)} the {BENCHMARK_ITEMS[3][1] * (i < 30)}")
            for i in range(50)
        ],
    )
    assert find_common_phrases(corpus_df, benchmark_df).collect() == [("the", 50)]
    assert sorted(
        row.doc_id for row in drop_contaminated(corpus_df, benchmark_df).collect()
    ) == list(range(30, 50))
    assert "{'the': 50}" in caplog.text


def test_handles_empty_corpus_or_benchmark(spark):
    assert drop_contaminated(
        make_documents_df(spark, BENCHMARK_ITEMS),
        make_documents_df(spark, [], ITEM_DDL),
    ).count() == len(BENCHMARK_ITEMS)
    assert (
        drop_contaminated(
            make_documents_df(spark, []),
            make_documents_df(spark, BENCHMARK_ITEMS, ITEM_DDL),
        ).collect()
        == []
    )
