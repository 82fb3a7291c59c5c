"""Reference implementations of value-level and column-level rules, using exact arithmetic where it matters."""

import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_EVEN, Context, Decimal, localcontext
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import regex

NULL_TOKENS = {
    "",
    "NA",
    "NaN",
    "null",
    "NULL",
    "None",
    "N/A",
    "n/a",
    "nan",
    "-nan",
    "-NaN",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
}
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
DATE_LAYOUTS = (
    "yyyy-M-d",
    "M-d-yyyy",
    "M/d/yyyy",
    "d-M-yyyy",
    "d/M/yyyy",
    "d MMM yyyy",
    "MMM d, yyyy",
)
WHITESPACE = "".join(
    regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x3001))))
)
HIGH_PRECISION_CONTEXT = Context(prec=1_000)


class InMemoryTables:
    """Load and cache the Parquet tables in a folder as lists of dicts."""

    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def arrow(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet")

    @cache
    def __getitem__(self, name):
        table = self.arrow(name)
        return table.sort_by(table.column_names[0]).to_pylist()


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def strip(text):
    return None if text is None else text.strip(WHITESPACE)


def normalize_case(text):
    return None if text is None else strip(text).lower()


def collapse_whitespace(text):
    return None if text is None else re.sub(f"[{WHITESPACE}]+", " ", strip(text))


def is_truthy(flag):
    return flag is not None and strip(flag).upper() in ("YES", "Y", "TRUE", "1")


def is_yes(flag):
    return flag is not None and flag.upper() == "YES"


def finite(value):
    return (
        None
        if isinstance(value, (float, Decimal)) and not math.isfinite(value)
        else value
    )


def is_missing(value):
    return finite(value) is None or (
        isinstance(value, str) and (not strip(value) or value in ("NA", "NaN", "None"))
    )


def round_half_even(number, places=2):
    if number is None:
        return None
    return float(
        Decimal(repr(round(float(number), 8))).quantize(
            Decimal(10) ** -places, ROUND_HALF_EVEN, HIGH_PRECISION_CONTEXT
        )
    )


def percent(hits, total):
    return float(round(Fraction(100 * hits, total), 2)) if total else 0.0


def plain(number):
    text = format(Decimal(repr(number)), "f") if math.isfinite(number) else repr(number)
    return text if "." in text or not math.isfinite(number) else text + ".0"


def as_integer(text):
    if (
        text is not None
        and re.fullmatch("[+-]?[0-9]+", text.strip(" "))
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    return None


def is_decimal(text):
    return bool(
        re.fullmatch(
            r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(" ")
        )
    )


@cache
def _compile_layout_pattern(layout):
    token_patterns = {
        "yyyy": "(?P<y>[0-9]{4})",
        "MMM": "(?P<m>[A-Za-z]{3})",
        "M": "(?P<m>[0-9]{1,2})",
        "d": "(?P<d>[0-9]{1,2})",
    }
    return re.compile(
        re.sub("yyyy|MMM|M|d", lambda match: token_patterns[match[0]], layout)
        + "(?: (?P<t>[0-9]{2}:[0-9]{2}:[0-9]{2}))?"
    )


def parse_date(text, layout):
    match = _compile_layout_pattern(layout).fullmatch(text.strip(" "))
    if not match or int(match["y"]) < 1000:
        return None
    if any(
        int(part) >= limit
        for part, limit in zip((match["t"] or "0").split(":"), (24, 60, 60))
    ):
        return None
    try:
        month = (
            MONTHS.index(match["m"].lower()) + 1 if "MMM" in layout else int(match["m"])
        )
        return date(int(match["y"]), month, int(match["d"]))
    except ValueError:
        return None


@cache
def layout_of(text):
    return next(
        (
            layout
            for layout in DATE_LAYOUTS
            if text is not None and parse_date(text, layout)
        ),
        None,
    )


def as_date(text):
    return parse_date(text, layout_of(text)) if layout_of(text) else None


def us_date(text):
    return as_date(text).strftime("%m/%d/%Y") if layout_of(text) else text


def is_date_column(values):
    return (
        bool(values)
        and None not in values
        and bool(layout_of(values[0]))
        and all(parse_date(value, layout_of(values[0])) for value in values)
    )


def is_valid_amount(text):
    return text is None or bool(
        re.fullmatch(
            r"[0-9]{1,3}(,[0-9]{3})*(\.[0-9]{2})?", re.sub("[$€£₹]", "", strip(text))
        )
    )


def content_flags(texts):
    texts = set(texts) - {None}
    lowercase_texts = {text.lower() for text in texts}
    email_pattern = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b"
    pii_pattern = (
        email_pattern + r"|\(?\d{3}\)?[\s.-]?\d{3}[\s.-]?\d{4}|\b\d{3}-\d{2}-\d{4}\b"
    )
    currency_words = "usd|eur|gbp|inr|dollars?|euros?|rupees?|cents?"
    return (
        bool(lowercase_texts & {"yes", "no", "true", "false", "1", "0"}),
        any(re.search(pii_pattern, text) for text in texts),
        any(re.fullmatch("[A-Za-z0-9+/=]{8,}", text) for text in texts),
        any(
            re.search(
                rf"[$€£¥₹]|\d[ ]?({currency_words})\b|\b({currency_words})[ ]?\d", text
            )
            for text in lowercase_texts
        ),
        any(
            re.search(r"\b(kg|lbs|m|cm|inches|ft|meter|km|mile)\b", text)
            for text in lowercase_texts
        ),
    )


def steps(numbers):
    """Return the number of adjacent non-null pairs of decimals and how many of them increase by exactly 1."""
    differences = [
        HIGH_PRECISION_CONTEXT.subtract(b, a)
        for a, b in zip(numbers, numbers[1:])
        if a is not None and b is not None
    ]
    return len(differences), differences.count(1)


def count_duplicates(values):
    duplicate_counts = {
        value: count for value, count in Counter(values).items() if count > 1
    }
    return sum(duplicate_counts.values()), len(duplicate_counts.keys() - {None})


def _count_pattern_matches(values, match_fn, patterns):
    text_counts = Counter(value for value in values if isinstance(value, str))
    return [
        sum(count for text, count in text_counts.items() if match_fn(pattern, text))
        for pattern in patterns
    ]


def count_sensitive(values):
    email_pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}"
    return _count_pattern_matches(
        values,
        re.search,
        (
            email_pattern,
            r"\b\d{4}[- ]?\d{4}[- ]?\d{4}[- ]?\d{4}\b",
            r"\b\d{3}[-.]?\d{3}[-.]?\d{4}\b",
        ),
    )


def count_encrypted(values):
    return _count_pattern_matches(
        values, re.fullmatch, ("[A-Fa-f0-9]{32,}", "[A-Za-z0-9+/]{32,}={0,2}")
    )


def quantile(sorted_values, q):
    position = q * (len(sorted_values) - 1)
    low = sorted_values[math.floor(position)]
    high = sorted_values[math.ceil(position)]
    return low + (position - math.floor(position)) * (high - low)


def iqr_fences(values):
    sorted_values = sorted(float(value) for value in values if value is not None)
    if not sorted_values:
        return None, None
    q1 = quantile(sorted_values, 0.25)
    q3 = quantile(sorted_values, 0.75)
    return round(q1 - 1.5 * (q3 - q1), 8), round(q3 + 1.5 * (q3 - q1), 8)


def exact_iqr_fences(values):
    """Return the IQR fences of a file's Decimal values, computed in exact arithmetic."""
    sorted_values = sorted(value for value in values if value is not None)
    if not sorted_values:
        return None, None
    with localcontext(HIGH_PRECISION_CONTEXT):
        q1 = quantile(sorted_values, Decimal("0.25"))
        q3 = quantile(sorted_values, Decimal("0.75"))
        return round(q1 - 3 * (q3 - q1) / 2, 8), round(q3 + 3 * (q3 - q1) / 2, 8)


def _with_fences(values):
    """Return the values and their IQR fences: exact for Decimals from files, as doubles for numbers from tables."""
    if any(isinstance(value, Decimal) for value in values):
        return values, *exact_iqr_fences(values)
    return [None if value is None else float(value) for value in values], *iqr_fences(
        values
    )


def capped_at_scale(values, scale=0):
    """Cap exact numbers at their IQR fences, rounding the fences inward to ``scale`` decimal places."""
    with localcontext(prec=100):
        low, high = exact_iqr_fences(
            [None if value is None else Decimal(value) for value in values]
        )
        if low is None:
            return values
        low, high = (
            Decimal(math.ceil(low * 10**scale)) / 10**scale,
            Decimal(math.floor(high * 10**scale)) / 10**scale,
        )
    return [
        None if value is None else type(value)(min(max(value, low), high))
        for value in values
    ]


def capped_keeping_type(values):
    return (
        capped_at_scale(values)
        if any(isinstance(value, int) for value in values)
        else capped(values)
    )


def capped(values):
    numbers, low, high = _with_fences(values)
    return [
        None if number is None else min(max(number, low), high) for number in numbers
    ]


def describe_values(values):
    numbers, low, high = _with_fences(values)
    outlier_count = sum(
        not low <= number <= high for number in numbers if number is not None
    )
    sorted_values = sorted(float(value) for value in values if value is not None)
    stats = dict.fromkeys(("mean", "median", "std", "min", "max", "q1", "q3"))
    if sorted_values:
        quartiles = {
            name: quantile(sorted_values, q)
            for name, q in (("median", 0.5), ("q1", 0.25), ("q3", 0.75))
        }
        std = statistics.stdev(sorted_values) if len(sorted_values) > 1 else None
        stats.update(
            quartiles,
            mean=statistics.mean(sorted_values),
            std=std,
            min=sorted_values[0],
            max=sorted_values[-1],
        )
    stats.update(
        hits=outlier_count,
        pct=100 * outlier_count / len(values),
        lower_bound=low,
        upper_bound=high,
    )
    return {
        name: value if name == "hits" else round_half_even(value)
        for name, value in stats.items()
    }


def clean_name(name):
    return " ".join(regex.findall(r"[\p{L}\p{N}]+", name.lower()))


def is_valid_name(name):
    return name is not None and name not in NULL_TOKENS and bool(clean_name(name))


def _sort_tokens(cleaned):
    return " ".join(sorted(cleaned.split(" ")))


class EditDistanceScorer:
    """Compute the Levenshtein distance from a query to each stored text using standard dynamic programming."""

    def __init__(self, texts):
        self.lengths = np.array([len(text) for text in texts], dtype=int)
        self.letters = np.zeros(
            (self.lengths.max(initial=0), len(texts)), dtype=np.int32
        )
        for i, text in enumerate(texts):
            self.letters[: len(text), i] = list(map(ord, text))

    def distances(self, text):
        offsets = np.arange(len(self.letters) + 1, dtype=np.int32)[:, None]
        row = np.tile(offsets, len(self.lengths))
        for character in text:
            costs = row + 1
            costs[1:] = np.minimum(
                costs[1:], row[:-1] + (self.letters != ord(character))
            )
            row = np.minimum.accumulate(costs - offsets) + offsets
        return row[self.lengths, np.arange(len(self.lengths))]


class FuzzyMatcher:
    """Score a name against every dictionary entry. Entries are (entry number, name) pairs in order of precedence."""

    def __init__(self, entries):
        self.entries = list(entries)
        self.cleans = [clean_name(name) for _, name in self.entries]
        self.lengths = np.array([len(cleaned) for cleaned in self.cleans])
        self.plain, self.reordered = EditDistanceScorer(
            self.cleans
        ), EditDistanceScorer([_sort_tokens(cleaned) for cleaned in self.cleans])

    def scores(self, name):
        cleaned = clean_name(name)
        max_len = np.maximum(self.lengths, len(cleaned))
        min_len = np.minimum(self.lengths, len(cleaned))
        is_partial_match = (
            np.array(
                [
                    cleaned in candidate or candidate in cleaned
                    for candidate in self.cleans
                ]
            )
            & (2 * max_len >= 3 * min_len)
            & (max_len <= 8 * min_len)
        )
        similarity = max_len - self.plain.distances(cleaned)
        token_sort_similarity = max_len - self.reordered.distances(
            _sort_tokens(cleaned)
        )
        return (
            np.max(
                [
                    100 * similarity,
                    95 * token_sort_similarity,
                    90 * max_len * is_partial_match,
                ],
                axis=0,
            )
            / max_len
        )

    @cache
    def best(self, name):
        """Return the entry number, name and score of the best match."""
        if not self.entries:
            return None, None, 0
        scores = self.scores(name)
        return *self.entries[scores.argmax()], float(scores.max())

    def match(self, name):
        return (
            self.best(name)[1]
            if is_valid_name(name) and self.best(name)[2] > 80
            else None
        )

    def correct(self, name):
        return self.match(name) or name


@cache
def saved_dictionary(data):
    return FuzzyMatcher(
        (row["entry_no"], row["drug_name"])
        for row in data["drug_dictionary"]
        if is_valid_name(row["drug_name"])
    )


def components(nodes, edges):
    """Map each node to its connected component. An edge may connect any number of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for first, *others in edges:
        for other in others:
            smaller, larger = sorted(
                (component_by_node[first], component_by_node[other]), key=len
            )
            if smaller is not larger:
                larger |= smaller
                component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node
