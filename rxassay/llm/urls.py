"""Filter pages by URL using hand-written rules, falling back to logistic regression when no rule matches."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from rxassay.functions.names import substrings
from rxassay.functions.sql import (
    with_columns,
    literal,
    evaluate_once,
    project,
    aggregate_by,
)
from rxassay.llm.rows import pack_columns, unpacked
from rxassay.operators.skew import Lookup

ALLOW, BLOCK = "allow", "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NGRAM_LENGTHS = {"shortest": 3, "longest": 5}
_NUM_FEATURES = 1 << 18
_TRAINING_STEPS = 600


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> str:
        return f"endswith(concat('.', host), {literal('.' + self.host)}) AND startswith(path, {literal(self.path)})"


def url_host(url: str) -> str:
    """Build SQL for the ASCII-lowercased text from the first ``://`` to the path, query or fragment; empty if none."""
    host = f"regexp_extract({url}, '://([^/?#]*)', 1)"
    return f"coalesce(translate({host}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}'), '')"


def url_path(url: str) -> str:
    """Build SQL for the text between the host and the query or fragment; empty if there is no host."""
    return f"coalesce(regexp_extract({url}, '://[^/?#]*([^?#]*)', 1), '')"


def _with_url_parts(df: DataFrame, url: str) -> DataFrame:
    return with_columns(df, host=url_host(url), path=url_path(url))


def _with_hashed_features(df: DataFrame) -> DataFrame:
    """Add ``slots``, the hashed n-gram indices of ``host`` and ``path``. All punctuation becomes a word boundary."""

    def hash_ngrams(column: str) -> str:
        normalised = f"regexp_replace(lower(concat('.', {column}, '.')), {literal(r'[^\p{L}\p{N}]+')}, '.')"
        return f"transform({substrings(normalised, **_NGRAM_LENGTHS)}, gram -> int(pmod(xxhash64('{column}', gram), {_NUM_FEATURES})))"

    return with_columns(
        df,
        slots=evaluate_once(
            f"array_union({hash_ngrams('host')}, {hash_ngrams('path')})"
        ),
    )


class _FeatureMatrix:
    """A sparse matrix with L2-normalised rows, built from lists of feature indices."""

    def __init__(self, slots: pa.ListArray):
        counts = pc.list_value_length(slots).to_numpy()
        self.height = len(slots)
        self.columns = slots.flatten().to_numpy()
        self.rows = np.repeat(np.arange(self.height), counts)
        self.values = 1 / np.sqrt(counts[self.rows])

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each row's weighted sum. The last weight is the intercept."""
        logits = (
            np.bincount(self.rows, weights[self.columns] * self.values, self.height)
            + weights[-1]
        )
        return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class UrlModel:
    weights: np.ndarray

    def block_probabilities(self, slots: pa.Array) -> pa.Array:
        return pa.array(_FeatureMatrix(slots).probabilities(self.weights))


def fit_url_model(
    labelled: DataFrame, max_examples: int = 20_000, l2_penalty: float = 1e-4
) -> UrlModel | None:
    """Train a model to predict boolean ``blocked`` from ``url``, on up to ``max_examples`` hash-sampled distinct rows.

    Minimises mean log loss plus an L2 penalty using Nesterov's accelerated gradient descent. Rows with a null in
    either column are dropped. Returns ``None`` if no rows remain.
    """
    valid_rows = project(labelled, "url", label="double(blocked)").dropna().distinct()
    sampled = (
        with_columns(valid_rows, lot="xxhash64(url, label)")
        .orderBy("lot")
        .limit(max_examples)
    )
    examples = (
        _with_hashed_features(_with_url_parts(sampled, "url"))
        .select("slots", "label")
        .toArrow()
    )
    if not examples.num_rows:
        return None
    features = _FeatureMatrix(examples["slots"].combine_chunks())
    labels = examples["label"].to_numpy()
    active_features, features.columns = np.unique(features.columns, return_inverse=True)
    # With unit-norm rows and an intercept, the loss's curvature is at most 1/2, which makes this step size safe.
    step_size = 1 / (0.5 + l2_penalty)
    coefficients = np.zeros(len(active_features) + 1)
    lookahead = coefficients
    for iteration in range(_TRAINING_STEPS):
        errors = (features.probabilities(lookahead) - labels) / len(labels)
        gradient = (
            np.bincount(features.columns, errors[features.rows] * features.values)
            + l2_penalty * lookahead[:-1]
        )
        previous = coefficients
        coefficients = lookahead - step_size * np.append(gradient, errors.sum())
        lookahead = coefficients + iteration / (iteration + 3) * (
            coefficients - previous
        )
    weights = np.zeros(_NUM_FEATURES + 1, np.float32)
    weights[np.append(active_features, _NUM_FEATURES)] = coefficients
    return UrlModel(weights)


def _apply_rules_inline(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``ruling``, the matching rule's name and verdict, using a single SQL expression."""
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    branches = [
        f"if({rule.fits()}, {literal((rule.name, rule.verdict))}, NULL)"
        for rule in longest_first
    ]
    return with_columns(
        urls, ruling=f"coalesce({', '.join([*branches, 'array(string(NULL), NULL)'])})"
    )


def _apply_rules_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``ruling`` using equi-joins: first on host suffixes, then on path prefixes of the lengths that host uses.

    A URL joins to at most one rule per suffix and prefix length, however many rules its site has.
    """
    valid_rules = rules.where(f"host IS NOT NULL AND verdict IN ('{ALLOW}', '{BLOCK}')")
    keyed_rules = project(
        valid_rules, "verdict", suffix="host", prefix="coalesce(path, '/')"
    )
    verdicts = Lookup(
        aggregate_by(keyed_rules, ["suffix", "prefix"], verdict="max(verdict)"),
        "suffix",
        "prefix",
    )
    prefix_lengths = Lookup(
        aggregate_by(verdicts.table, ["suffix"], lengths="collect_set(length(prefix))"),
        "suffix",
    )
    depths = project(
        prefix_lengths.table, "collect_set(size(split(suffix, '[.]')))"
    ).first()[0] or [1]
    suffixes = f"array_distinct(transform({literal(depths)}, depth -> substring_index(host, '.', -depth)))"
    host_matches = prefix_lengths.join(
        project(urls, "host", "path", suffix=f"explode({suffixes})")
    )
    prefixes = "transform(filter(lengths, size -> size <= length(path)), size -> left(path, size))"
    rule_matches = verdicts.join(
        project(host_matches, "host", "path", "suffix", prefix=f"explode({prefixes})")
    )
    longest_match = "max_by(array(suffix || prefix, verdict), struct(length(suffix || prefix), length(suffix)))"
    return Lookup(
        aggregate_by(rule_matches, ["host", "path"], ruling=longest_match),
        "host",
        "path",
    ).join(urls, "left")


def classify_urls(
    pages: DataFrame,
    model: UrlModel | None,
    rules: Sequence[UrlRule] | DataFrame = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability`` for each ``url``.

    The longest matching rule takes precedence. If none matches, a URL is blocked when its probability exceeds
    ``threshold``. URLs are never truncated. Pass small rule sets as a list to avoid a shuffle; ties in length then go
    to the first rule.

    Pass a blocklist of any size as a DataFrame of ``verdict``, ``host`` and ``path`` (null means ``/``). Ties in length
    then go to the rule with the longer host, and a rule listed with both verdicts blocks. Rows with a null host or an
    unknown verdict are ignored.

    A URL that is null or lacks ``://`` has an empty host and path and a null probability, and is allowed. Without a
    model, every URL that matches no rule is allowed. Duplicate rows get the same result, and existing columns with the
    same names as the outputs are replaced.
    """
    probability = (
        arrow_udf(model.block_probabilities, "double")("slots")
        if model
        else expr("double(NULL)")
    )
    urls = _with_url_parts(pack_columns(pages), "row.url")
    urls_with_rules = (
        _apply_rules_by_join(urls, rules)
        if isinstance(rules, DataFrame)
        else _apply_rules_inline(urls, rules)
    )
    scored = with_columns(
        _with_hashed_features(urls_with_rules).withColumn("risk", probability),
        risk="if(host = '' AND path = '', NULL, risk)",
    )
    return unpacked(
        scored,
        host="host",
        path="path",
        rule="ruling[0]",
        verdict=f"coalesce(ruling[1], if(risk > {literal(threshold)}, '{BLOCK}', '{ALLOW}'))",
        block_probability="risk",
    )
