"""Tests for two-stage language identification (language family, then language)."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rxassay.llm.jobs import document_languages
from rxassay.llm.languages import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from rxassay.settings import BROADCAST_BYTES
from rxassay.sources.tables import load
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support import get_query_plan

LABELLED_DDL = "text string, lang string"
# Synthetic syllables. Related languages share most of theirs, and the last language has no listed family.
SYLLABLES = {
    "es": "la de que ra mi ción ño",
    "pt": "la de que ra mi ção nho",
    "it": "la de que ra mi zione gli",
    "de": "ein sch ber ung ach keit",
    "nl": "ein sch ber ung ijk heid",
    "xx": "ко ма ри ту ва",
}


def generate_text(language, seed, num_words=30):
    rng = random.Random(f"{language}/{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    rows += [
        *((generate_text("es", seed), "es") for seed in range(1000, 3000)),
        (None, "es"),
        ("123", "zz"),
        ("abc", None),
    ]
    return fit_language_model(
        with_conflicting_columns(make_documents_df(spark, rows, LABELLED_DDL), "turn"),
        max_examples=280,
    )


def test_trains_pairwise_classifiers_per_family_despite_class_imbalance(model):
    summary_by_family = {
        family: (classifier.labels, len(classifier.machines))
        for family, classifier in model.members.items()
    }
    assert summary_by_family == {
        "Romance": (("es", "it", "pt"), 3),
        "Germanic": (("de", "nl"), 1),
        "xx": (("xx",), 0),
    }


def test_distinguishes_related_languages_on_unseen_text(spark, model):
    rows = [
        (generate_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(100, 130)
    ]
    result = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows, LABELLED_DDL), "score"),
        model,
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in result)
    assert_extra_columns_preserved(result)


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    long_text = f"{generate_text('de', 0, 2000)} {generate_text('it', 0, 100_000)}"
    df = make_documents_df(
        spark,
        [(1, None), (2, ""), (3, "12 + ½ 😀"), (None, long_text), (None, long_text)],
    )
    result = [
        (row.doc_id, row.lang_pred, row.score > 0)
        for row in identify_languages(df, model).collect()
    ]
    assert (
        sorted(result, key=str)
        == [(doc_id, "und", False) for doc_id in (1, 2, 3)] + [(None, "it", True)] * 2
    )
    assert [row.doc_id for row in filter_by_language_score(df, model).collect()] == [
        None,
        None,
    ]


def reference_features(text):
    padded_text = f" {' '.join(''.join(char if char.isalpha() else ' ' for char in text.lower()).split())} "
    counts = Counter()
    for ngram in (
        padded_text[i : i + size]
        for size in range(1, 5)
        for i in range(len(padded_text) - size + 1)
    ):
        digest = 0
        for char in ngram:
            digest = (digest + ord(char)) * 0x9E3779B1 % 2**32
        counts[digest >> 14] += 1
    return {
        feature_index: math.sqrt(count / counts.total())
        for feature_index, count in counts.items()
    }


def reference_prediction(classifier, features):
    label_pairs = list(combinations(classifier.labels, 2))
    pair_scores = Counter()
    for feature_index, value in features.items() if label_pairs else ():
        for i in range(
            classifier.starts[feature_index], classifier.starts[feature_index + 1]
        ):
            pair_scores[label_pairs[classifier.owners[i]]] += value * float(
                classifier.weights[i]
            )

    def get_votes_and_min_margin(label):
        margins = [
            pair_scores[label, other] - pair_scores[other, label]
            for other in classifier.labels
            if other != label
        ]
        return sum(margin > 0 for margin in margins), min(margins, default=math.inf)

    best_label = max(classifier.labels, key=get_votes_and_min_margin)
    return best_label, 1 / (1 + math.exp(-4 * get_votes_and_min_margin(best_label)[1]))


def test_predictions_match_reference_one_vs_one_voting_on_mixed_text(model):
    for seed, (first_language, second_language) in enumerate(
        [*combinations(SYLLABLES, 2)] * 4
    ):
        text = f"{generate_text(first_language, seed, 1 + seed % 5).upper()}, 42! {generate_text(second_language, seed, seed % 4)}"
        family, family_confidence = reference_prediction(
            model.families, reference_features(text)
        )
        language, confidence = reference_prediction(
            model.members[family], reference_features(text)
        )
        assert model.predict(text) == (
            family,
            language,
            pytest.approx(family_confidence * confidence, abs=1e-5),
        )


def test_tie_resolves_to_first_label(model):
    classifier = model.members["Romance"]
    unused_feature = np.flatnonzero(np.diff(classifier.starts) == 0)[:1]
    assert classifier.vote((unused_feature, np.ones(1, np.float32))) == ("es", 0.5)


def test_model_stays_bounded_and_accurate_with_fifty_unrelated_languages(spark):
    def make_examples(seeds):
        return [
            (
                " ".join(random.Random(f"{i}/{seed}").choices(words(i, 60), k=40)),
                f"l{i}",
            )
            for i in range(50)
            for seed in seeds
        ]

    train_df = make_documents_df(spark, make_examples(range(4)), LABELLED_DDL)
    full_model = fit_language_model(train_df)
    pruned_model = fit_language_model(train_df, max_weights=400_000)
    assert (
        pruned_model.byte_count
        < 3 << 20
        < full_model.byte_count
        < BROADCAST_BYTES.default / 4
    )
    test_examples = make_examples(range(10, 13))
    assert all(
        full_model.predict(text)[1] == language for text, language in test_examples
    )
    # The pruned model keeps only a seventh of the weights.
    assert sum(
        pruned_model.predict(text)[1] == language for text, language in test_examples
    ) >= 0.99 * len(test_examples)
    with pytest.raises(ValueError, match="1225 pairs"):
        fit_language_model(train_df, max_weights=1000)


def test_model_without_training_data_predicts_undetermined(spark):
    model = fit_language_model(make_documents_df(spark, [], LABELLED_DDL))
    assert model.predict("some words") == (None, "und", 0.0)
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_documents_and_avoids_shuffle(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    true_labels = dict(
        load(spark, data_dir, "documents").select("doc_id", "lang").collect()
    )
    result_df = document_languages(spark, data_dir)
    rows = result_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and sum(is_correct) >= 0.99 * len(is_correct)
    assert "Exchange" not in get_query_plan(result_df)
