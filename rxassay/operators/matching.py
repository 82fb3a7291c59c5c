"""Fuzzy-match names against a dictionary using a similarity join.

Candidate pairs come only from an equi-join on blocking keys that any close pair must share. Each candidate pair is
then scored on its full text.

- If a name is within ``k`` edits of an entry, at least one of any ``k + 1`` of its segments is unchanged, so entries
  are indexed by substring and names probe the index by segment (Li et al., "Pass-Join", VLDB 2012).
- If one name is a substring of the other, the longer one contains the shorter one's prefix.

Key frequencies are counted over the dictionary, and each name probes with its rarest keys. A first pass over a few of
them usually finds the match, which makes ``k`` small enough that the exact search never probes with a word shared by
many entries.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rxassay.functions.names import (
    SUBSTRING_LENGTH_RATIOS,
    SUBSTRING_MATCH_SCORE,
    clean_value,
    deletion_variants,
    char_bitmask,
    name_similarity,
    name_prefix,
    bigram_bitmask,
    split_into_segments,
    similarity_upper_bound,
    sorted_words,
    substrings,
)
from rxassay.functions.sql import (
    with_columns,
    literal,
    evaluate_once,
    project,
    quoted,
    aggregate_by,
)
from rxassay.operators.skew import Lookup, first_per_key, repartition_across_cores
from rxassay.sources.scratch import checkpoint

MATCH_THRESHOLD = 80

# A score above 80 allows fewer than one edit per four characters, so segments never need to be longer than this.
_MAX_NGRAM_LENGTH = 4
# Smaller than the difference between any two distinct scores.
_SCORE_TOLERANCE = 1e-11

_SIGNATURE_COLUMNS = ("size", "letters", "pairs")
_FEATURE_COLUMNS = ("name", "clean", "words", *_SIGNATURE_COLUMNS)
_NO_MATCH = (
    "cast(NULL AS struct<shortfall double, entry_no bigint, matched_name string>)"
)
_NO_KEYS = "cast(array() AS array<bigint>)"


def _hash_keys_expr(key_type: str, texts: str) -> str:
    return f"transform({texts}, part -> xxhash64('{key_type}', part))"


def _word_order_keys_expr(keys: Callable[[str], str]) -> str:
    """Build SQL for one key array per word order of a name: the original and, if different, the sorted order."""
    return f"transform(array_distinct(array(clean, words)), text -> {_hash_keys_expr('piece', keys('text'))})"


def _length_buckets_expr(min_length: str, max_length: str) -> str:
    """Build SQL for the keys of the log-scale buckets covering a length range, with four buckets per doubling."""
    first_bucket, last_bucket = (
        f"int(4 * log2(greatest(least({length}, 1e10), 1)))"
        for length in (min_length, max_length)
    )
    return _hash_keys_expr("length", f"sequence({first_bucket}, {last_bucket})")


_SUBSTRING_PREFIX_KEYS = _hash_keys_expr(
    "opening", substrings("clean", _MAX_NGRAM_LENGTH)
)


def _with_clean_name(names: DataFrame) -> DataFrame:
    return with_columns(names, clean=evaluate_once(clean_value("name"))).where(
        "clean IS NOT NULL"
    )


def _with_match_features(cleaned_names: DataFrame) -> DataFrame:
    """Add the feature columns used for matching. ``id`` is a hash, so its size is fixed regardless of name length."""
    partitioned = repartition_across_cores(
        with_columns(cleaned_names, id="unhex(sha2(name, 256))"), "id"
    )
    signature_exprs = {
        "size": "length(clean)",
        "letters": char_bitmask("clean"),
        "pairs": bigram_bitmask("clean"),
    }
    return with_columns(partitioned, words=sorted_words("clean"), **signature_exprs)


def get_matchable_names(names: DataFrame) -> DataFrame:
    """Return the distinct ``name`` values that have a non-null ``clean`` form, along with that form."""
    return _with_clean_name(project(names, "name").distinct())


def _with_min_score(names: DataFrame, min_score: float) -> DataFrame:
    """Add the score cutoff ``floor``: the score needed to tie the current ``best``, and at least ``min_score``."""
    return with_columns(
        names,
        floor=f"greatest(-best.shortfall - {literal(_SCORE_TOLERANCE)}, {literal(float(min_score))})",
    )


def _select_best_matches(names: DataFrame) -> DataFrame:
    matched = names.where("best IS NOT NULL")
    return project(
        matched,
        "name",
        "best.entry_no",
        "best.matched_name",
        score="0 - best.shortfall",
    )


class NameMatcher:
    """Find each name's highest-scoring entry in a dictionary that has ``entry_no`` and a name column.

    The search is exact, and ties go to the lowest ``entry_no``. The public methods take a DataFrame with a ``name``
    column and return ``entry_no``, ``matched_name`` and ``score`` per distinct name. Missing values and names without
    letters or digits are ignored on both sides. If the dictionary is broadcast, a name's entire search runs within its
    own partition.
    """

    # Maximum number of index rows that a name may join to in the first pass.
    _FIRST_LOOK = "32"

    def __init__(self, dictionary: DataFrame, name_column: str = "drug_name"):
        cleaned_entries = _with_clean_name(
            project(dictionary, entry_no="bigint(entry_no)", name=quoted(name_column))
        )
        entries = _with_match_features(
            first_per_key(cleaned_entries, ["clean"], "entry_no")
        )
        self._entries = Lookup(
            project(
                entries, "entry_no", entry=f"struct({', '.join(_FEATURE_COLUMNS)})"
            ),
            "entry_no",
        )
        keys = project(
            project(self._entries.table, "entry_no", "entry.*"),
            "entry_no",
            key=f"explode(array_distinct({self._offered_keys()}))",
            **{f"entry_{name}": name for name in _SIGNATURE_COLUMNS},
        )
        self._index = Lookup(keys, "key")
        self._counts = Lookup(
            aggregate_by(self._index.table, ["key"], holders="count(*)"), "key"
        )

    def _offered_keys(self) -> str:
        ngram_keys = _word_order_keys_expr(
            lambda text: substrings(text, _MAX_NGRAM_LENGTH, shortest=2)
        )
        # Only single-character names probe with a unigram, and their substring matches count only in short entries.
        unigram_keys = f"if(size <= {SUBSTRING_LENGTH_RATIOS[1]}, {_hash_keys_expr('piece', substrings('clean', 1))}, {_NO_KEYS})"
        prefix_keys = _hash_keys_expr(
            "opening", name_prefix("clean", _MAX_NGRAM_LENGTH)
        )
        return f"concat(flatten({ngram_keys}), {unigram_keys}, {prefix_keys}, {_length_buckets_expr('size', 'size')})"

    def _telling_keys(self) -> str:
        """Build SQL for the candidate probe keys of the first pass."""
        return _hash_keys_expr(
            "piece", substrings("clean", _MAX_NGRAM_LENGTH, shortest=_MAX_NGRAM_LENGTH)
        )

    def _counted(self, names: DataFrame, key_lists: str) -> DataFrame:
        """Add ``keys``: each ``key`` in ``key_lists`` with its ``list_no`` and frequency (``holders``), rarest first."""
        state = (
            f"struct({', '.join(column for column in names.columns if column != 'id')})"
        )
        flattened_keys = f"flatten(transform({key_lists}, (list, list_no) -> transform(list, key -> struct(list_no, key))))"
        probes = project(
            names, "id", f"posexplode({flattened_keys}) AS (at, asked)", state=state
        )
        with_frequencies = self._counts.join(
            project(probes, "id", "asked.*", state="if(at = 0, state, NULL)"), "left"
        )
        keys = "sort_array(collect_list(struct(coalesce(holders, 0) AS holders, list_no, key)))"
        return project(
            aggregate_by(
                with_frequencies, ["id"], state="any_value(state, true)", keys=keys
            ),
            "id",
            "state.*",
            "keys",
        )

    def _improved(self, names: DataFrame, probe_keys: str) -> DataFrame:
        """Update each name's ``best`` from entries matching its probe keys. A null key retains names with no candidates."""
        passthrough_columns = ("id", *_FEATURE_COLUMNS, "floor", "best")
        probes = project(
            names,
            *passthrough_columns,
            key=f"explode(array_union({probe_keys}, array(bigint(NULL))))",
        )
        upper_bound = similarity_upper_bound(
            _SIGNATURE_COLUMNS, [f"entry_{name}" for name in _SIGNATURE_COLUMNS]
        )
        candidates = self._index.join(probes, "left")
        viable_candidates = candidates.where(
            f"key IS NULL OR (entry_no IS NOT NULL AND {upper_bound} >= floor)"
        )
        pairs = self._entries.join(
            project(viable_candidates, *passthrough_columns, "entry_no").distinct(),
            "left",
        )
        scored = with_columns(
            pairs,
            score=evaluate_once(
                name_similarity("clean", "entry.clean", "words", "entry.words", "floor")
            ),
        )
        match_expr = (
            "struct(0 - score AS shortfall, entry_no, entry.name AS matched_name)"
        )
        best_expr = f"min(least(best, if(entry_no IS NOT NULL AND score >= floor, {match_expr}, NULL)))"
        return aggregate_by(scored, ["id", *_FEATURE_COLUMNS], best=best_expr)

    def _first_look(self, names: DataFrame, min_score: float) -> DataFrame:
        """Run the first pass: find each name's ``best`` among the entries that share its rarest keys."""
        initial = with_columns(
            _with_match_features(get_matchable_names(names)), best=_NO_MATCH
        )
        indexed_keys = "filter(keys, item -> item.holders > 0)"
        keys_within_budget = f"filter({indexed_keys}, (item, at) -> item.holders * (at + 1) <= {self._FIRST_LOOK}).key"
        with_frequencies = self._counted(
            _with_min_score(initial, min_score),
            f"array(array_distinct({self._telling_keys()}))",
        )
        return self._improved(with_frequencies, keys_within_budget)

    def _settled(self, names: DataFrame, min_score: float) -> DataFrame:
        """Run the exact search: set ``best`` to the top match in the whole dictionary if it reaches ``min_score``.

        A name that allows too many edits to guarantee an unchanged two-character segment is joined to entries of a
        compatible length instead. These are pruned by shared character and bigram counts before scoring.
        """
        max_edits = f"floor(size * (100 - floor) / greatest(floor, 1) + {literal(_SCORE_TOLERANCE)})"
        with_bounds = with_columns(
            _with_min_score(names, min_score),
            needed=f"if(2 * ({max_edits} + 1) <= size, int({max_edits}) + 1, NULL)",
        )
        segment_keys = _word_order_keys_expr(
            lambda text: split_into_segments(
                text, f"greatest(needed, int(ceil(size / {_MAX_NGRAM_LENGTH})))"
            )
        )
        length_keys = _length_buckets_expr(
            "floor(size * floor / 100)", "ceil(size * 100D / greatest(floor, 1e-6))"
        )
        required_keys = f"""concat(
            if(floor <= {SUBSTRING_MATCH_SCORE}, array_distinct({_SUBSTRING_PREFIX_KEYS}), {_NO_KEYS}),
            if(needed IS NULL, {length_keys}, {_NO_KEYS}))"""
        rarest_keys = (
            f"slice(filter(keys, item -> item.list_no = {list_no}), 1, coalesce(needed, 1))"
            for list_no in (1, 2)
        )
        probe_keys = (
            f"concat(filter(keys, item -> item.list_no = 0), {', '.join(rarest_keys)})"
        )
        with_frequencies = self._counted(
            with_bounds, f"concat(array({required_keys}), {segment_keys})"
        )
        return self._improved(
            with_frequencies, f"filter({probe_keys}, item -> item.holders > 0).key"
        )

    def close_matches(
        self, names: DataFrame, threshold: float = MATCH_THRESHOLD
    ) -> DataFrame:
        """Return the best match for each name whose best score is strictly above the threshold."""
        return _select_best_matches(
            self._settled(
                self._first_look(names, threshold + _SCORE_TOLERANCE),
                threshold + _SCORE_TOLERANCE,
            )
        )

    def best_matches(self, names: DataFrame) -> DataFrame:
        """Return every name's best match regardless of score. Only names without a close match get a wider search."""
        initial_matches = checkpoint(
            self._settled(
                self._first_look(names, 0), MATCH_THRESHOLD + _SCORE_TOLERANCE
            )
        )
        is_close = f"(-best.shortfall > {MATCH_THRESHOLD}) IS TRUE"
        return _select_best_matches(
            initial_matches.where(is_close).unionByName(
                self._settled(initial_matches.where(f"NOT ({is_close})"), 0)
            )
        )


class _FirstPassMatcher(NameMatcher):
    """Run only the first pass, with a larger budget and keys long enough to stay selective in a very large dictionary."""

    _FIRST_LOOK = "2000 + 8 * size"
    _PIECE_LENGTHS = (3, 5, 8)

    def _shared_keys(self) -> str:
        def ngrams_expr(text: str) -> str:
            return f"concat({', '.join(substrings(text, length, length) for length in self._PIECE_LENGTHS)})"

        # One typo can change all the longest n-grams of a short name, but the pair still shares a deletion variant.
        variants_expr = f"if(size <= {2 * self._PIECE_LENGTHS[-1]}, {deletion_variants('clean')}, array(clean))"
        return f"concat(flatten({_word_order_keys_expr(ngrams_expr)}), {_hash_keys_expr('near', variants_expr)})"

    def _offered_keys(self) -> str:
        return f"concat({self._shared_keys()}, {_hash_keys_expr('opening', name_prefix('clean', _MAX_NGRAM_LENGTH))})"

    def _telling_keys(self) -> str:
        return f"concat({self._shared_keys()}, {_SUBSTRING_PREFIX_KEYS})"

    def _settled(self, names: DataFrame, min_score: float) -> DataFrame:
        return names


def likely_matches(
    names: DataFrame, dictionary: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Approximate ``NameMatcher.close_matches`` with bounded work per name, regardless of dictionary size.

    Scores are exact, and a name identical to an entry always matches it. A name misses its best entry only if every
    key they share is frequent in the dictionary.
    """
    return _FirstPassMatcher(dictionary).close_matches(names, threshold)
