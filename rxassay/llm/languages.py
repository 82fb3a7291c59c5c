"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams. The SVM for two closely
related languages is trained on only those two, so all of its weights go to the features that distinguish them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from rxassay.functions.sql import with_columns, project
from rxassay.llm.rows import apply_text_udf, pack_columns, unpacked
from rxassay.operators.skew import Lookup

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are easily confused. Any other language is treated as its own family.
FAMILIES = {
    "Germanic": ("en", "de", "nl", "af", "lb", "sv", "da", "no", "nb", "nn", "is"),
    "Romance": ("fr", "es", "pt", "gl", "ca", "oc", "it", "ro"),
    "Slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "bs", "sr", "bg", "mk"),
    "Baltic": ("lt", "lv"),
    "Finnic": ("fi", "et"),
    "Turkic": ("tr", "az", "kk", "uz"),
    "Indo-Aryan": ("hi", "mr", "ne", "bn"),
    "Malayic": ("id", "ms"),
}

_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EPOCHS = 8
# Sigmoid slope: a margin of 1 maps to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4
# Each example is augmented with an excerpt of up to this many words, so that short texts also get wide margins.
_EXCERPT_WORDS = 12

Features = tuple[np.ndarray, np.ndarray]


def _extract_features(text: str) -> Features | None:
    """Return the indices and L2-normalized values of a text's hashed character n-grams; None if it has no letters."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    if not is_letter.any():
        return None
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[
        np.r_[True, is_letter[1:] | is_letter[:-1]]
    ]
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        )
    indices, counts = np.unique(
        np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS), return_counts=True
    )
    values = np.sqrt(counts, dtype=np.float32)
    return indices, values / np.sqrt(counts.sum(), dtype=np.float32)


def _fit_svm(examples: Sequence[tuple[Features, int]], cost: float) -> np.ndarray:
    """Fit the weights of a squared-hinge SVM on +1/-1 labels by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    ridge = 1 / (2 * cost)
    for epoch in range(_EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            (indices, values), sign = examples[i]
            gradient = (
                sign * float(weights.take(indices) @ values) - 1 + ridge * duals[i]
            )
            if step := max(-duals[i], -gradient / (1 + ridge)):
                duals[i] += step
                weights[indices] += step * sign * values
    return weights


def _top_weights(weights: np.ndarray, max_count: int) -> Features:
    """Return the indices and values of up to ``max_count`` nonzero weights with the largest magnitude."""
    indices = np.flatnonzero(weights != 0)
    if len(indices) > max_count:
        indices = indices[
            np.argsort(-np.abs(weights[indices]), kind="stable")[:max_count]
        ]
    return indices.astype(np.int32), weights[indices].astype(np.float16)


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """One SVM per label pair, indexed in ``combinations`` order and stored as a single sparse matrix.

    The layout is CSR: the weights of feature ``i`` are ``weights[starts[i]:starts[i + 1]]``, and ``owners`` holds the
    SVM index of each weight.
    """

    labels: tuple[str, ...]
    machines: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Mapping[str, Sequence[Features]],
        cost: float,
        weights_per_svm: int,
    ) -> Self:
        labels = tuple(sorted(examples))
        if len(labels) < 2:
            return cls(labels, *[np.empty(0)] * 4)
        training_sets = (
            [
                (features, sign)
                for label, sign in zip(pair, (1, -1))
                for features in examples[label]
            ]
            for pair in combinations(labels, 2)
        )
        pruned_svms = [
            _top_weights(_fit_svm(training_set, cost), weights_per_svm)
            for training_set in training_sets
        ]
        indices, weights = map(np.concatenate, zip(*pruned_svms))
        svm_ids = np.arange(
            len(pruned_svms), dtype=np.min_scalar_type(len(pruned_svms))
        ).repeat([len(svm_indices) for svm_indices, _ in pruned_svms])
        starts = np.r_[
            0, np.bincount(indices, minlength=1 << _FEATURE_BITS).cumsum()
        ].astype(np.int32)
        label_pairs = np.array(list(combinations(range(len(labels)), 2)))
        sort_order = np.argsort(indices, kind="stable")
        return cls(
            labels, label_pairs, starts, svm_ids[sort_order], weights[sort_order]
        )

    @property
    def byte_count(self) -> int:
        return sum(
            array.nbytes
            for array in (self.machines, self.starts, self.owners, self.weights)
        )

    def margins(self, features: Features) -> np.ndarray:
        """Compute all SVM margins with one sparse product. A positive margin favours the pair's first label."""
        indices, values = features
        stops = self.starts.take(indices + 1)
        counts = stops - self.starts.take(indices)
        cumulative_counts = counts.cumsum()
        positions = np.arange(cumulative_counts[-1]) + (
            stops - cumulative_counts
        ).repeat(counts)
        terms = self.weights.take(positions) * values.repeat(counts)
        return np.bincount(self.owners.take(positions), terms, len(self.machines))

    def vote(self, features: Features) -> tuple[str, float]:
        """Return the label with the most pairwise votes and the confidence of its minimum margin, which breaks ties."""
        if len(self.labels) == 1:
            return self.labels[0], 1.0
        margins, (first_labels, second_labels) = self.margins(features), self.machines.T
        margin_matrix = np.full((len(self.labels), len(self.labels)), np.inf)
        (
            margin_matrix[first_labels, second_labels],
            margin_matrix[second_labels, first_labels],
        ) = (margins, -margins)
        min_margins = margin_matrix.min(axis=1)
        best_index = np.lexsort((-min_margins, -(margin_matrix > 0).sum(axis=1)))[0]
        return (
            self.labels[best_index],
            float(1 + np.tanh(_CONFIDENCE_SLOPE * min_margins[best_index] / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    families: _OneVsOneClassifier
    members: Mapping[str, _OneVsOneClassifier]

    @property
    def languages(self) -> list[str]:
        return sorted(
            language
            for classifier in self.members.values()
            for language in classifier.labels
        )

    @property
    def byte_count(self) -> int:
        """Size in bytes of the model sent to each task."""
        return sum(
            classifier.byte_count
            for classifier in (self.families, *self.members.values())
        )

    def predict(self, text: str) -> tuple[str | None, str, float]:
        """Return the family, the language, and the product of the two stages' confidences."""
        features = _extract_features(text)
        if features is None or not self.members:
            return None, UNDETERMINED, 0.0
        family, family_confidence = self.families.vote(features)
        language, confidence = self.members[family].vote(features)
        return family, language, family_confidence * confidence


def _sample_examples(
    labelled_df: DataFrame, max_examples: int
) -> list[tuple[str, str]]:
    """Sample distinct labelled texts, roughly balanced by language. Sampling is hash-based, so it is deterministic."""
    examples_df = project(labelled_df.where("lang IS NOT NULL"), "lang", "text")
    count_lookup = Lookup(examples_df.groupBy("lang").count(), "lang")
    ranked_df = with_columns(
        count_lookup.join(examples_df),
        turn=f"shiftrightunsigned(xxhash64(text), 11) / {1 << 53}D * count",
    )
    sampled_df = ranked_df.where(
        f"text IS NOT NULL AND turn < {max_examples / max(1, count_lookup.table.count())}"
    ).distinct()
    return [
        (row.lang, row.text)
        for row in sampled_df.orderBy("turn", "lang").limit(max_examples).collect()
    ]


def _random_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    length = rng.integers(1, _EXCERPT_WORDS, endpoint=True)
    start = rng.integers(max(1, len(words) - length + 1))
    return " ".join(words[start : start + length])


def fit_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = 4000,
    cost: float = 1.0,
    max_weights: int = 8_000_000,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_examples`` rows; only these are collected to the driver.

    ``max_weights`` is split evenly across the SVMs, and each keeps its largest weights by magnitude. This bounds the
    size of the model sent to tasks: at most six bytes per weight, plus one megabyte per multi-language family.

    Rows with no label or no letters are ignored, and duplicate rows count once.
    """
    language_to_family = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    rng, examples = np.random.default_rng(0), {}
    for language, text in _sample_examples(labelled_df, max_examples):
        for features in filter(
            None, map(_extract_features, (text, _random_excerpt(text, rng)))
        ):
            examples.setdefault(
                language_to_family.get(language, language), {}
            ).setdefault(language, []).append(features)
    family_examples = {
        family: [vector for vectors in by_language.values() for vector in vectors]
        for family, by_language in examples.items()
    }
    num_svms = sum(
        comb(len(labels), 2) for labels in (family_examples, *examples.values())
    )
    if num_svms > max_weights:
        raise ValueError(
            f"{num_svms} pairs of labels need more than {max_weights} weights"
        )
    weights_per_svm = max_weights // max(num_svms, 1)
    language_classifiers = {
        family: _OneVsOneClassifier.fit(by_language, cost, weights_per_svm)
        for family, by_language in examples.items()
    }
    return LanguageModel(
        _OneVsOneClassifier.fit(family_examples, cost, weights_per_svm),
        language_classifiers,
    )


def _add_predictions(documents: DataFrame, model: LanguageModel) -> DataFrame:
    prediction_schema = "guess struct<family string, language string, score double>"
    return apply_text_udf(
        pack_columns(documents), "row.text", model.predict, prediction_schema
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_family``, ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full ``text``.

    Requires no shuffle. The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model
    had no training examples. Exact ties resolve to the first label in sort order. Duplicate rows get the same result,
    and existing columns with the output names are overwritten.
    """
    return unpacked(
        _add_predictions(documents, model),
        lang_family="guess.family",
        lang_pred="guess.language",
        score="guess.score",
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the unmodified rows whose language ``identify_languages`` detects with at least ``min_score``."""
    return unpacked(
        _add_predictions(documents, model).where(
            f"guess.family IS NOT NULL AND guess.score >= {min_score}"
        )
    )
