import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rxassay.llm import divide_skip
from rxassay.llm.divide_skip import (
    ScanCountIndex,
    InvertedIndex,
    merge_skip,
    find_spanning_pairs,
)
from rxassay.llm.jaccard_join import ShingleConfig, jaccard_components, jaccard_join
from rxassay.llm.jobs import similar_document_components
from rxassay.llm.set_search import CELL_SHINGLES
from rxassay.sources.tables import load
from tests.llm.corpus import (
    make_documents_df,
    make_sentence,
    with_conflicting_columns,
    words,
)
from tests.support import TINY_LIMITS, assert_same_rows, settings


def shingle_set(text, shingle_size=3):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def meets_jaccard_threshold(left, right, threshold):
    overlap = len(left & right)
    return overlap > 0 and overlap * threshold.denominator >= threshold.numerator * (
        len(left) + len(right) - overlap
    )


def reference_components(rows, shingle_size=3, threshold=Fraction(9, 10)):
    """Compute the expected output of ``jaccard_components`` by brute-force comparison of all pairs."""
    shingle_sets, components = [shingle_set(text, shingle_size) for _, text in rows], [
        {i} for i in range(len(rows))
    ]
    for left, right in combinations(range(len(rows)), 2):
        if components[left] is not components[right] and meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], threshold
        ):
            merged = components[left] | components[right]
            components = [
                merged if i in merged else component
                for i, component in enumerate(components)
            ]
    return [
        (
            doc_id,
            len(shingles),
            min(
                (rows[i][0] for i in component if rows[i][0] is not None), default=None
            ),
            len(component),
        )
        for (doc_id, _), shingles, component in zip(rows, shingle_sets, components)
    ]


def apply_random_edits(base_tokens, seed, num_edits, vocab_size=10**9):
    rng = random.Random(seed)
    tokens = list(base_tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 2)] = [f"w{rng.randrange(vocab_size)}"]
    return " ".join(tokens)


def make_edge_case_corpus():
    """Build synthetic rows: near duplicates on both sides of the threshold, a transitive chain, boilerplate and edge cases."""
    base_tokens = words("crowd", 120)
    chain_tokens = words("chain", 400)
    boilerplate = make_sentence("passage", 150)
    texts = [apply_random_edits(base_tokens, i, 1 + i % 4) for i in range(150)]
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 4)]
    texts += [f"{boilerplate} {make_sentence(i // 2, 20)} {i}" for i in range(60)]
    texts += [make_sentence("exact", 30)] * 120 + [
        make_sentence("edge", count) for count in (12, 11, 9)
    ]
    texts += [
        None,
        None,
        "",
        " \t",
        "a",
        "A",
        "a b",
        "A\vb",
        "b a",
        "É x y",
        "é x y",
        "a\xa0b",
        "a a a a",
        "a a a",
    ]
    texts += [" ".join(map(str, range(count))) for count in (2_000, 1_900)]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (0, "another text, same id"),
        (None, texts[1]),
        (None, "no id"),
    ]


@given(
    st.lists(st.sets(st.integers(0, 30), min_size=1), max_size=12),
    st.integers(1, 5),
    st.integers(8, 40),
)
def test_merge_skip_omits_only_ids_below_min_count(
    posting_lists, min_count, ids_per_step
):
    postings = [x for posting_list in posting_lists for x in sorted(posting_list)]
    spans = pairwise(accumulate(map(len, posting_lists), initial=0))
    actual = merge_skip(
        postings,
        spans,
        lambda set_id: min_count + set_id // ids_per_step,
        lambda start: start,
    )
    assert dict(actual) == {
        x: count
        for x, count in Counter(postings).items()
        if count >= min_count + x // ids_per_step
    }


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(3, 4), Fraction(1)])
@pytest.mark.parametrize("count, vocabulary", [(40, 10**9), (200, 10**9), (200, 2)])
@pytest.mark.parametrize("lists", [InvertedIndex, ScanCountIndex])
def test_index_search_finds_exactly_the_similar_pairs(
    lists, count, vocabulary, threshold
):
    texts = [
        apply_random_edits(words(i % 8 == 0, 80), i, i % 5, vocabulary)
        for i in range(count)
    ]
    index = lists([ShingleConfig().shingles(text) for text in texts], threshold)
    shingle_sets = [shingle_set(texts[i]) for i in index.order]
    actual = [
        (match_id, probe_id)
        for probe_id in range(count)
        for match_id in index.partners(probe_id, lambda start: start)
    ]
    expected = [
        pair
        for pair in combinations(range(count), 2)
        if meets_jaccard_threshold(
            shingle_sets[pair[0]], shingle_sets[pair[1]], threshold
        )
    ]
    assert expected and sorted(actual) == expected


def test_search_scales_roughly_linearly_on_near_duplicate_cluster(monkeypatch):
    pop_counts = Counter()
    original_heappop = divide_skip.heappop
    base_tokens = words("crowd", 200)

    def counting_heappop(heap):
        pop_counts[num_docs] += 1
        return original_heappop(heap)

    monkeypatch.setattr(divide_skip, "heappop", counting_heappop)
    for num_docs in (500, 4000):
        shingle_sets = [
            ShingleConfig().shingles(apply_random_edits(base_tokens, i, 1 + i % 2))
            for i in range(num_docs)
        ]
        assert (
            len(
                list(
                    find_spanning_pairs(
                        InvertedIndex(shingle_sets, Fraction(9, 10)), range(num_docs)
                    )
                )
            )
            > 0.99 * num_docs
        )
    assert pop_counts[4000] <= 16 * max(pop_counts[500], 500)


@pytest.mark.parametrize("threshold", [0.5, 0.9, 1.0])
def test_sets_at_threshold_share_a_blocking_key_and_unrelated_sets_do_not(threshold):
    config = ShingleConfig(threshold=threshold)
    rng = np.random.default_rng(1)
    for union_size in [*range(1, 300), 5000] * 3:
        hashes, num_differing = rng.integers(0, 2**64, union_size, np.uint64), int(
            union_size * (1 - config.ratio)
        )
        num_right_only = rng.integers(0, num_differing + 1)
        left_keys, right_keys = (
            config.part_keys(np.sort(subset))
            for subset in (
                hashes[num_right_only:],
                hashes[: union_size - num_differing + num_right_only],
            )
        )
        assert set(left_keys) & set(right_keys)
    keys = np.concatenate(
        [ShingleConfig().outline(make_sentence(seed, 60))[2] for seed in range(500)]
    )
    assert len(set(keys)) == len(keys)


@pytest.mark.parametrize(
    "cell_shingles, limits", [(CELL_SHINGLES, {}), (1500, TINY_LIMITS)]
)
def test_components_match_brute_force_regardless_of_task_size(
    spark, cell_shingles, limits
):
    rows = make_edge_case_corpus()
    input_df = with_conflicting_columns(
        make_documents_df(spark, rows), "name", "outline", "component_id"
    )
    with settings(spark, limits):
        assert_same_rows(
            jaccard_components(input_df, cell_shingles=cell_shingles).collect(),
            reference_components(rows),
        )


@pytest.mark.parametrize(
    "rows, cell_shingles",
    [(make_edge_case_corpus(), 1500), ([], CELL_SHINGLES)],
    ids=["crowd", "empty"],
)
def test_join_returns_and_counts_all_similar_pairs(spark, rows, cell_shingles):
    shingle_sets = [frozenset(shingle_set(text)) for _, text in rows]
    threshold = Fraction(9, 10)
    ids_by_set = {
        shingles: [
            row[0]
            for row, row_shingles in zip(rows, shingle_sets)
            if row_shingles == shingles and row[0] is not None
        ]
        for shingles in shingle_sets
    }
    expected_links = [
        (
            *sorted([min(ids_by_set[left]), min(ids_by_set[right])]),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(ids_by_set, 2)
        if meets_jaccard_threshold(left, right, threshold)
    ]
    expected_counts = [
        sum(meets_jaccard_threshold(left, right, threshold) for right in shingle_sets)
        - bool(left)
        for left in shingle_sets
    ]

    result = jaccard_join(
        with_conflicting_columns(make_documents_df(spark, rows), "set_key", "jaccard"),
        cell_shingles=cell_shingles,
    )
    members = result.members.collect()
    links = result.links.collect()
    assert_same_rows([link[2:] for link in links], expected_links)
    assert_same_rows(
        [(member.doc_id, member.n_shingles, member.n_links) for member in members],
        [
            (doc_id, len(shingles), count)
            for (doc_id, _), shingles, count in zip(rows, shingle_sets, expected_counts)
        ],
    )
    endpoints = {
        endpoint
        for link in links
        for endpoint in (
            (link.doc_id, link.set_key),
            (link.other_doc_id, link.other_set_key),
        )
    }
    assert endpoints <= {(member.doc_id, member.set_key) for member in members}


def test_supports_custom_config_and_very_long_texts(spark):
    tokens = list(map(str, range(200_000)))
    rows = [
        *make_edge_case_corpus()[100:260],
        (900, " ".join(tokens)),
        (901, " ".join(tokens[50_000:])),
        (902, "0 1 2 3 4"),
    ]
    result_df = jaccard_components(
        make_documents_df(spark, rows), ShingleConfig(words=5, threshold=0.7)
    )
    assert_same_rows(
        result_df.collect(), reference_components(rows, 5, Fraction(7, 10))
    )


def test_job_matches_brute_force_on_documents_table(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = load(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        similar_document_components(spark, data_dir).collect(),
        reference_components(rows),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=len)
def test_handles_empty_table_and_null_or_empty_text(spark, rows):
    assert_same_rows(
        jaccard_components(make_documents_df(spark, rows)).collect(),
        reference_components(rows),
    )
