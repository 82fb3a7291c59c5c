"""Tests for set-reconciliation fingerprints against a multiset difference reference."""

import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from rxassay.functions.sql import with_columns
from rxassay.llm.fingerprints import (
    DEFAULT_SKETCH_WIDTH,
    compare_fingerprints,
    compare_sketches,
    compare_versions,
    fingerprint_documents,
    build_sketch,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_lines,
    with_conflicting_columns,
)
from tests.support import get_query_plan

PAIR_DDL = "before string, after string"
LONG_LINES = make_lines("long", 20_000)


def compute_digests(text):
    line_counts = Counter(
        filter(None, (line.strip(" \t\r") for line in (text or "").split("\n")))
    )
    unsigned_digests = (
        xxh64_intdigest(line.encode(), 42) ^ occurrence
        for line, count in line_counts.items()
        for occurrence in range(count)
    )
    return {digest - (digest >> 63 << 64) for digest in unsigned_digests}


def reference_diff(before, after):
    old = compute_digests(before)
    new = compute_digests(after)
    return (
        sorted(old - new),
        sorted(new - old),
        len(old & new) / len(old | new) if old | new else 1.0,
    )


def make_version_pairs():
    rng = random.Random(0)
    line_pool = make_lines("pool", 60)
    sizes = [4] * 200 + [12] * 200 + [80] * 200
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(0, size))) for size in sizes
    ]
    edge_cases = [
        (None, ""),
        (None, "a"),
        ("a\na\na", "a"),
        ("a\r\n\n b ", "b\na"),
        ("\n".join(LONG_LINES), "\n".join(LONG_LINES[5000:])),
    ]
    return [*zip(texts[::2], texts[1::2]), *edge_cases, *edge_cases[:2]]


@pytest.fixture(scope="module")
def compared(spark):
    return compare_versions(
        with_conflicting_columns(
            make_documents_df(spark, make_version_pairs(), PAIR_DDL), "likeness"
        ),
        "before",
        "after",
    )


def test_recovers_exact_diffs_by_retrying_with_wider_sketches(compared):
    result = compared.collect()
    assert len(result) == len(make_version_pairs())
    assert all(
        (row.removed, row.added, row.likeness) == reference_diff(row.before, row.after)
        for row in result
    )
    assert {row.sketch_width for row in result} >= {
        DEFAULT_SKETCH_WIDTH,
        4 * DEFAULT_SKETCH_WIDTH,
    }
    assert max(row.sketch_width for row in result) > 5000 / 3
    assert all(
        (row.old_fingerprint == row.new_fingerprint) == (row.likeness == 1)
        for row in result
    )
    assert_extra_columns_preserved(result)


def test_query_plan_has_no_python_udfs(compared):
    assert "Python" not in get_query_plan(compared)


def test_compact_fingerprints_recover_small_edit_in_long_text(spark):
    texts = [
        "\n".join(LONG_LINES),
        "\n".join([*LONG_LINES[:7000], "new", *LONG_LINES[7001:]]),
        "\n".join(LONG_LINES[500:]),
        None,
    ]
    fingerprinted_df = fingerprint_documents(
        with_conflicting_columns(
            make_documents_df(spark, list(enumerate(texts))), "fingerprint"
        )
    )
    fingerprints = dict(fingerprinted_df.select("doc_id", "fingerprint").collect())
    assert len(fingerprints[0]) < 1000 and fingerprints[3] == ""
    pairs_df = make_documents_df(
        spark,
        [(doc_id, fingerprints[0], fingerprints.get(doc_id)) for doc_id in (1, 2, 9)],
        f"at int, {PAIR_DDL}",
    )
    result = compare_fingerprints(pairs_df, "before", "after").collect()
    assert {row.at: (row.removed, row.added, row.likeness) for row in result} == {
        1: reference_diff(*texts[:2]),
        2: (None, None, None),
        9: (None, None, None),
    }


@pytest.mark.parametrize("new_width", [DEFAULT_SKETCH_WIDTH, 3])
def test_persisted_sketches_recover_diffs_without_source_text(
    spark, tmp_path, new_width
):
    pairs = [*make_version_pairs()[:300:3], ("a", None), (None, "a"), ("", "")]
    versions_df = make_documents_df(
        spark, [(i, *pair) for i, pair in enumerate(pairs)], f"at int, {PAIR_DDL}"
    )
    sketches_df = with_columns(
        versions_df,
        old=build_sketch("before"),
        new=f"if(after IS NULL, NULL, {build_sketch('after', new_width)})",
    )
    sketches_df.drop("before", "after").write.parquet(f"{tmp_path}/sketches")
    result = compare_sketches(
        spark.read.parquet(f"{tmp_path}/sketches"), "old", "new"
    ).collect()
    expected = {
        i: (None, None, None) if pair[1] is None else reference_diff(*pair)
        for i, pair in enumerate(pairs)
    }
    assert {
        row.at: (row.removed, row.added, row.likeness) for row in result
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        compare_versions(
            make_documents_df(spark, [], PAIR_DDL), "before", "after"
        ).collect()
        == []
    )
