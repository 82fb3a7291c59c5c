"""Tests for DartMinHash signatures and near-duplicate clustering against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rxassay.llm import near_duplicates
from rxassay.llm.darts import dart_signature, weighted_shingles
from rxassay.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    label_near_duplicates,
)
from rxassay.llm.set_search import SetSearch
from rxassay.operators import graphs
from rxassay.sources.scratch import stored_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_sentence,
    with_conflicting_columns,
    words,
)
from tests.support import TINY_LIMITS, assert_same_rows, get_query_plan, settings


def weights(text):
    tokens = re.findall(r"\w+", text.lower())
    shingle_counts = Counter(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )
    return Counter(
        {shingle: count.bit_length() for shingle, count in shingle_counts.items()}
    )


def multiset_jaccard(left, right):
    return (left & right).total() / max(1, (left | right).total())


def reference_cluster_ids(rows):
    """Map each text to the lowest document ID in its connected component of similar texts."""
    weights_by_text = {text: weights(text) for _, text in rows if text is not None}
    clusters = {text: {text} for text in weights_by_text}
    for left, right in combinations(weights_by_text, 2):
        if (
            clusters[left] is not clusters[right]
            and 0.7 < (len(left) + 1) / (len(right) + 1) < 1.43
        ):
            if multiset_jaccard(weights_by_text[left], weights_by_text[right]) >= 0.8:
                clusters.update(
                    dict.fromkeys(merged := clusters[left] | clusters[right], merged)
                )
    return {
        text: min(
            doc_id
            for doc_id, doc_text in rows
            if doc_text in cluster and doc_id is not None
        )
        for text, cluster in clusters.items()
    }


def apply_random_edits(base_tokens, seed, num_edits):
    rng = random.Random(seed)
    tokens = list(base_tokens)
    for pos in rng.sample(range(len(base_tokens)), num_edits):
        tokens[pos] = rng.choice(("one", "two", make_sentence(f"{seed}/{pos}", 1)))
    return " ".join(tokens)


def make_corpus():
    base_tokens = words("base", 100)
    chain_tokens = words("chain", 400)
    long_tokens = words("long", 30_000)
    texts = [
        *(apply_random_edits(base_tokens, seed, 1 + seed % 4) for seed in range(150)),
        *(" ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 10)),
        *(
            f"{make_sentence('passage', 60)} {make_sentence(seed, 2 + seed)}"
            for seed in range(30)
        ),
        *[make_sentence("copied", 30)] * 120,
        *(make_sentence(f"clean {seed}", 50) for seed in range(30)),
        *(" ".join(words("at the threshold", count)) for count in (24, 20, 19)),
        *(apply_random_edits(long_tokens, seed, 100) for seed in (1, 2)),
        *("Hello, World!", "hello world", "", "", "?!", None, None),
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *[(1000, make_sentence("twice", 20))] * 2,
        (None, make_sentence("twice", 20)),
    ]


@pytest.mark.parametrize("length, edits", [(12, 1), (100, 2), (100, 10), (5000, 100)])
def test_signature_match_rate_estimates_weighted_jaccard(length, edits):
    base_tokens = words("estimate", length)
    left = " ".join(base_tokens * 4)
    right = " ".join([apply_random_edits(base_tokens, 1, edits)] * 2)
    match_rate = np.mean(
        np.equal(
            *(
                dart_signature(weighted_shingles(text, 5), 4000)
                for text in (left, right)
            )
        )
    )
    assert match_rate == pytest.approx(
        multiset_jaccard(weights(left), weights(right)), abs=0.03
    )


def test_clusters_match_brute_force(spark):
    rows = make_corpus()
    expected = reference_cluster_ids(rows)
    result = label_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows), "class_id", "is_kept")
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.class_id, row.is_kept) for row in result],
        [
            (doc_id, expected.get(text, doc_id), doc_id == expected.get(text, doc_id))
            for doc_id, text in rows
        ],
    )
    cluster_sizes = Counter(row.class_id for row in result)
    assert all(row.class_size == cluster_sizes[row.class_id] for row in result)
    assert_extra_columns_preserved(result)


def test_keeps_one_row_per_cluster_when_groups_are_split_across_tasks(spark):
    rows = make_corpus()
    expected = reference_cluster_ids(rows)
    with settings(spark, {**TINY_LIMITS, "spark.rxassay.taskRows": "100"}):
        result = drop_near_duplicates(make_documents_df(spark, rows)).collect()
    assert_same_rows(
        result,
        {
            (doc_id, text)
            for doc_id, text in rows
            if doc_id == expected.get(text, doc_id)
        },
    )


def test_rows_with_unique_ids_are_filtered_with_single_scan_and_no_shuffle(spark):
    rows = sorted({row for row in make_corpus() if row[0] is not None})
    expected = reference_cluster_ids(rows)
    deduplicated_df = drop_near_duplicates(stored_table(make_documents_df(spark, rows)))
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+ ?\w*)", get_query_plan(deduplicated_df), re.MULTILINE
    )
    assert plan_nodes.count("Scan parquet") == 1 and "Exchange" not in plan_nodes
    assert_same_rows(
        deduplicated_df.collect(),
        [
            (doc_id, text)
            for doc_id, text in rows
            if doc_id == expected.get(text, doc_id)
        ],
    )


def test_small_similarity_graph_is_partitioned_across_tasks(spark, monkeypatch):
    if spark.sparkContext.defaultParallelism == 1:
        pytest.skip("needs several cores")
    full_graph_task_count = spark.sparkContext.accumulator(0)
    original_contract = graphs._contract

    def contract_spy(batches):
        batches = list(batches)
        full_graph_task_count.add(int(sum(map(len, batches)) >= 40))
        return original_contract(batches)

    monkeypatch.setattr(graphs, "_contract", contract_spy)
    rows = [(i, f"{make_sentence(i // 2, 200)} end{i}") for i in range(80)]
    result = label_near_duplicates(make_documents_df(spark, rows)).collect()
    assert {row.doc_id: row.class_id for row in result} == {
        i: i - i % 2 for i in range(80)
    }
    assert full_graph_task_count.value == 0


def test_templated_documents_cluster_exactly_without_shuffling_all_pairs(
    spark, monkeypatch
):
    """Use a synthetic 400-word template with 16 variable fields, so all pairs are similar but few reach the threshold."""
    field_values = np.random.default_rng(0).integers(0, 12, (1_500, 16))
    template_tokens = words("form", 400)
    input_row_counts = []
    rows = [
        (
            doc_id,
            " ".join(
                f"value{values[pos // 25]}" if pos % 25 == 12 else word
                for pos, word in enumerate(template_tokens)
            ),
        )
        for doc_id, values in enumerate(field_values)
    ]
    # Each differing field changes 5 of the 396 shingles, so at most 8 fields may differ.
    is_near_duplicate = (field_values[:, None] != field_values).sum(axis=2) <= 8
    expected = np.arange(len(rows))
    while (
        (
            min_neighbor_labels := np.where(is_near_duplicate, expected, len(rows)).min(
                axis=1
            )
        )
        != expected
    ).any():
        expected = min_neighbor_labels

    def record_input_rows(func, df_arg_index):
        return lambda *args: input_row_counts.append(
            args[df_arg_index].count()
        ) or func(*args)

    monkeypatch.setattr(
        near_duplicates, "_links", record_input_rows(near_duplicates._links, 0)
    )
    monkeypatch.setattr(SetSearch, "_links", record_input_rows(SetSearch._links, 1))
    result = (
        label_near_duplicates(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .select("class_id")
        .collect()
    )
    assert (
        [row.class_id for row in result] == expected.tolist() != list(range(len(rows)))
    )
    assert sum(input_row_counts) < 25 * len(rows)


def test_drops_near_duplicates_by_original_text_after_shared_content_is_removed(spark):
    first_text = make_sentence("one", 200)
    second_text = make_sentence("other", 200)
    original_rows = [
        (0, second_text),
        (1, first_text),
        (2, f"{first_text} a b"),
        (3, f"{second_text} c"),
        (4, f"{second_text} a b"),
        (5, make_sentence(5, 99)),
    ]
    trimmed_rows = [
        (1, first_text),
        (2, "a b"),
        (3, f"{second_text} c"),
        (4, "a b"),
        (5, make_sentence(5, 97)),
        (6, "new"),
        (None, "no id"),
    ]
    result = drop_near_duplicates(
        make_documents_df(spark, trimmed_rows),
        originals=make_documents_df(spark, original_rows),
    ).collect()
    assert_same_rows(result, [row for row in trimmed_rows if row[0] not in (2, 4)])


def test_empty_input_returns_no_rows(spark):
    assert (
        label_near_duplicates(
            make_documents_df(spark, []), NearDuplicateConfig()
        ).collect()
        == []
    )
