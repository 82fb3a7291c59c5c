"""Fuzzy name matching: similarity scores and blocking keys for candidate generation."""

from collections.abc import Sequence

from rxassay.functions.sql import literal
from rxassay.functions.text import nullify

MAX_TOKEN_SORT_SCORE = 95
SUBSTRING_MATCH_SCORE = 90
SUBSTRING_LENGTH_RATIOS = (1.5, 8)

_CODE_POINT_COUNT = "int(length(units) div 4)"


def clean_name(name: str) -> str:
    """Normalize a name to lowercase alphanumeric tokens separated by single spaces, or null if none remain."""
    normalized = f"regexp_replace(lower({name}), {literal(r'[^\p{L}\p{N}]+')}, ' ')"
    return f"nullif(trim({normalized}), '')"


def clean_value(name: str) -> str:
    """Apply ``clean_name``, also mapping null tokens to null."""
    return clean_name(nullify(name))


def sorted_words(clean: str) -> str:
    return f"array_join(sort_array(split({clean}, ' ')), ' ')"


def in_substring_length_ratio(length: str, other_length: str) -> str:
    """Check whether the ratio of two lengths is in the range allowed for a substring match."""
    min_ratio, max_ratio = SUBSTRING_LENGTH_RATIOS
    return f"(greatest({length}, {other_length}) / least({length}, {other_length}) BETWEEN {min_ratio}D AND {max_ratio}D)"


def name_similarity(
    clean: str,
    other: str,
    words: str | None = None,
    other_words: str | None = None,
    score_cutoff: str = "0D",
) -> str:
    """Score the similarity of two cleaned names from 0 to 100. Pass their ``sorted_words`` if already computed.

    The score is the maximum of Levenshtein similarity, token-sort similarity (at most 95) and 90 for a substring
    match. Each similarity is one division of whole numbers, so equal fractions give equal doubles and ties are exact.
    Edit distances are only computed up to the limit implied by ``score_cutoff``, so lower scores may be underestimated.
    """
    words = words or sorted_words(clean)
    other_words = other_words or sorted_words(other)
    max_length = f"greatest(length({clean}), length({other}))"

    def edit_similarity(max_score: int, left: str, right: str) -> str:
        distance = f"levenshtein({left}, {right}, int(ceil({max_length} * (100 - {score_cutoff}) / 100)))"
        # levenshtein returns -1 above its threshold; pmod maps that to the full length, giving a score of 0.
        return f"{max_score}D * ({max_length} - pmod({distance}, {max_length} + 1)) / {max_length}"

    is_substring = f"(contains({clean}, {other}) OR contains({other}, {clean}))"
    return f"""greatest(
        {edit_similarity(100, clean, other)},
        if({words} = {clean} AND {other_words} = {other}, 0D, {edit_similarity(MAX_TOKEN_SORT_SCORE, words, other_words)}),
        if({in_substring_length_ratio(f'length({clean})', f'length({other})')} AND {is_substring}, {SUBSTRING_MATCH_SCORE}D, 0D))"""


def char_bitmask(clean: str) -> str:
    """Hash a name's characters into 32 buckets. High bits mark buckets hit at least once, low bits at least twice."""
    seen_bit = "shiftleft(1L, 32 + ascii(letter) % 32)"
    repeat_bit = f"shiftrightunsigned(bits & {seen_bit}, 32)"
    return f"aggregate(split({clean}, ''), 0L, (bits, letter) -> bits | {seen_bit} | {repeat_bit})"


def bigram_bitmask(clean: str) -> str:
    """Hash a name's character bigrams into a 64-bit mask. Padding with spaces makes it independent of word order."""
    bigram_bit = f"shiftleft(1L, hash({_cut('place', '2')}))"
    bitmask = f"aggregate(sequence(0, {_CODE_POINT_COUNT} - 2), 0L, (bits, place) -> bits | {bigram_bit})"
    return _with_code_points(f"concat(' ', {clean}, ' ')", bitmask)


def similarity_upper_bound(left: Sequence[str], right: Sequence[str]) -> str:
    """Return an upper bound on ``name_similarity`` from each name's length, ``char_bitmask`` and ``bigram_bitmask``.

    Each unmatched character requires one edit, and each edit accounts for at most two unmatched bigrams.
    """

    def count_unmatched_bits(
        index: int, features: Sequence[str], other_features: Sequence[str]
    ) -> str:
        return f"bit_count({features[index]} & ~{other_features[index]})"

    left_length, right_length = left[0], right[0]
    unmatched_bigrams = f"greatest({count_unmatched_bits(2, left, right)}, {count_unmatched_bits(2, right, left)})"
    bigram_bound = (
        f"greatest({left_length}, {right_length}) - ({unmatched_bigrams} + 1) div 2"
    )
    char_bound = f"least({left_length} - {count_unmatched_bits(1, left, right)}, {right_length} - {count_unmatched_bits(1, right, left)})"
    may_be_substring = f"""{in_substring_length_ratio(left_length, right_length)} AND {char_bound} = least({left_length}, {right_length})
        AND if({left_length} < {right_length}, {count_unmatched_bits(2, left, right)}, {count_unmatched_bits(2, right, left)}) <= 2"""
    max_matching_chars = f"least({char_bound}, {bigram_bound})"
    return f"greatest(100D * {max_matching_chars} / greatest({left_length}, {right_length}), if({may_be_substring}, {SUBSTRING_MATCH_SCORE}D, 0D))"


def _with_code_points(clean: str, body: str) -> str:
    """Evaluate ``body`` with ``units`` bound to the name in UTF-32, whose fixed width allows slicing without a scan."""
    return f"transform(array(encode({clean}, 'UTF-32')), units -> {body})[0]"


def _cut(start: str, length: str) -> str:
    return f"substr(units, 4 * ({start}) + 1, 4 * ({length}))"


def name_prefix(clean: str, length: int) -> str:
    """Return the name's prefix as a one-element array, encoded like ``substrings`` and ``split_into_segments``."""
    return _with_code_points(clean, f"array({_cut('0', str(length))})")


def substrings(clean: str, longest: int, shortest: int = 1) -> str:
    """Return all substrings of length ``shortest`` to ``longest``, plus any shorter suffixes."""
    slices = ", ".join(
        _cut("place", str(size)) for size in range(shortest, longest + 1)
    )
    return _with_code_points(
        clean,
        f"flatten(transform(sequence(0, {_CODE_POINT_COUNT} - 1), place -> array({slices})))",
    )


def split_into_segments(clean: str, num_segments: str) -> str:
    """Split the name into ``num_segments`` segments of nearly equal length."""
    start, end = (
        f"int((piece + {offset}L) * {_CODE_POINT_COUNT} div {num_segments})"
        for offset in (0, 1)
    )
    return _with_code_points(
        clean,
        f"transform(sequence(0, {num_segments} - 1), piece -> {_cut(start, f'{end} - {start}')})",
    )


def deletion_variants(clean: str) -> str:
    """Return the name and all of its single-character deletions."""
    variant = f"concat(left({clean}, place), substr({clean}, place + 2))"
    return f"transform(sequence(0, length({clean})), place -> {variant})"


def one_edit_keys(clean: str) -> str:
    """Return join keys that hash the prefix and suffix around each character and each insertion point of the name.

    Two distinct names share a key if and only if their edit distance is 1, barring 64-bit hash collisions.
    """

    def build_keys(skip_length: int) -> str:
        prefix = _cut("0", "place")
        suffix = _cut(f"place + {skip_length}", _CODE_POINT_COUNT)
        key = (
            f"struct(xxhash64({prefix}) AS left_part, xxhash64({suffix}) AS right_part)"
        )
        return f"transform(sequence(0, {_CODE_POINT_COUNT} - {skip_length}), place -> {key})"

    return _with_code_points(clean, f"concat({build_keys(1)}, {build_keys(0)})")
