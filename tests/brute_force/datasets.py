"""Reference profiling and repair for a single dataset, given as a dict of column names to lists of typed values."""

import statistics
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

from tests.brute_force import values as v

CHECKS = ("mandatory", "unique", "sensitive", "encrypted")
LABEL_KEYWORDS = "id code num reference zip postal year month day phone mobile fax index seq version revision batch".split()


def bind_checks(rules, column_names):
    enabled_checks = {
        (check, v.collapse_whitespace(rule["column_name"]))
        for rule in rules
        for check in CHECKS
        if v.is_truthy(rule[f"is_{check}"])
    }
    return {(check, name) for check, name in enabled_checks if name in column_names}


def diff_columns(rules, column_names):
    expected = {v.collapse_whitespace(rule["column_name"]) for rule in rules} - {None}
    return sorted(expected - set(column_names)), sorted(set(column_names) - expected)


def run_check(check, values):
    """Return the hit count and detail message for a single check."""
    if check == "mandatory":
        hits = sum(map(v.is_missing, values))
        return hits, f"({hits} null values)"
    if check == "unique":
        hits, duplicate_count = v.count_duplicates(values)
        return hits, f"({duplicate_count} duplicate values)"
    return (
        sum(
            v.count_sensitive(values)
            if check == "sensitive"
            else v.count_encrypted(values)
        ),
        f"({check} values)",
    )


def _measure_findings(column_name, stats):
    exact_stats = {
        key: None if value is None else Fraction(Decimal(repr(value)))
        for key, value in stats.items()
    }
    mean, median, std, min_value, max_value, q1, q3, _, outlier_pct, _, _ = (
        exact_stats.values()
    )
    if mean is None:
        return []
    is_price = column_name.lower().endswith("price") or "($)" in column_name
    conditions = {
        "constant": std == 0,
        "negative_quantity": column_name in ("Quantity", "quantity") and min_value < 0,
        "negative_price": is_price and min_value < 0,
        "zero_price": is_price and max_value == 0,
        "invalid_age": column_name in ("Age", "age")
        and (min_value < 0 or max_value > 120),
        "mean_equals_median": mean == median and bool(std),
        "high_extreme": std is not None and max_value > mean + 3 * std,
        "low_extreme": std is not None and min_value < mean - 3 * std,
        "right_skew": 2 * mean > 3 * median,
        "left_skew": not 2 * mean > 3 * median and 2 * median > 3 * mean,
        "wide_gaps": q3 > q1 and max_value - min_value > 10 * (q3 - q1),
        "many_outliers": outlier_pct > 10,
        "some_outliers": 5 < outlier_pct <= 10,
    }
    return [
        (rule, column_name, "") for rule, triggered in conditions.items() if triggered
    ]


class Profile:
    def __init__(self, columns, numeric_columns, checks):
        self.rows = len(next(iter(columns.values())))
        self.checks = {
            (check, name): run_check(check, columns[name]) for check, name in checks
        }
        self.measures = {
            name: v.describe_values(values)
            for name, values in columns.items()
            if name in numeric_columns
            and not any(keyword in name.lower() for keyword in LABEL_KEYWORDS)
            and len(set(values) - {None}) != self.rows
        }
        self.correlations = []
        for col_a, col_b in combinations(self.measures, 2):
            samples = list(
                zip(
                    *(
                        map(float, pair)
                        for pair in zip(columns[col_a], columns[col_b])
                        if None not in pair
                    )
                )
            )
            if (
                samples
                and all(len(set(sample)) > 1 for sample in samples)
                and round(abs(r := statistics.correlation(*samples)), 8) > 0.7
            ):
                self.correlations.append((col_a, col_b, v.round_half_even(r)))
        self.findings = [
            finding
            for name, stats in self.measures.items()
            for finding in _measure_findings(name, stats)
        ]
        for col_a, col_b, r in self.correlations:
            if abs(r) > 0.7:
                self.findings.append(
                    (
                        (
                            "very_strong_correlation"
                            if abs(r) > 0.95
                            else "strong_correlation"
                        ),
                        col_a,
                        col_b,
                    )
                )

        def compute_score(percentages):
            return (
                min(10, max(0, 10 - statistics.mean(percentages) / 10))
                if percentages
                else 10
            )

        def get_hit_pcts(check_name):
            return [
                v.percent(hits, self.rows)
                for (check, _), (hits, _) in self.checks.items()
                if check == check_name
            ]

        validity = compute_score([stats["pct"] for stats in self.measures.values()])
        consistency = max(
            0, 10 - 0.5 * len(self.correlations) - 0.2 * len(self.findings)
        )
        self.components = (
            compute_score(get_hit_pcts("mandatory")),
            compute_score(get_hit_pcts("unique")),
            validity,
            validity,
            consistency,
        )
        overall = sum(
            weight * score
            for weight, score in zip((0.25, 0.2, 0.2, 0.15, 0.2), self.components)
        )
        self.scores = tuple(
            v.round_half_even(score, 1) for score in (*self.components, overall)
        )

    def hits(self, check_name):
        return sum(
            hits for (check, _), (hits, _) in self.checks.items() if check == check_name
        )


def deduplicate(columns, rules, row_count):
    """Deduplicate on each unique column in turn, keeping the first occurrence.

    Return the retained row indices and a mapping of each dropped index to ``(column name, index of first occurrence)``.
    """
    retained, dropped = range(row_count), {}
    for name in dict.fromkeys(
        rule["column_name"]
        for rule in rules
        if v.is_yes(rule["is_unique"]) and rule["column_name"] in columns
    ):
        first_index_by_value = {}
        for index in retained:
            if (
                first_index := first_index_by_value.setdefault(
                    columns[name][index], index
                )
            ) != index:
                dropped[index] = name, first_index
        retained = list(first_index_by_value.values())
    return list(retained), dropped
