"""Derive findings, quality scores from 0 to 10, and recommendations from a dataset's profile metrics."""

from pyspark.sql import DataFrame

from rxassay.functions.numbers import round_half_even, round_float_noise
from rxassay.functions.sql import with_columns, literal

WEIGHTS = {
    "completeness": 0.25,
    "uniqueness": 0.20,
    "validity": 0.20,
    "outliers": 0.15,
    "consistency": 0.20,
}
SCORES = (*WEIGHTS, "overall")
CORRELATION_PENALTY = 0.5
FINDING_PENALTY = 0.2

# Recommended action for each component that scores below the threshold.
ADVICE_THRESHOLD = 9
ADVICE = {
    "completeness": "Address missing values in mandatory fields",
    "uniqueness": "Investigate and resolve duplicate records",
    "validity": "Review and clean invalid data values",
    "outliers": "Investigate outliers and extreme values",
    "consistency": "Review data consistency and correlation patterns",
}

# Rules are (name, condition, message). Metric placeholders are scaled to whole hundredths so comparisons are exact.
_IS_PRICE_TEMPLATE = "(endswith(lower({name}), 'price') OR contains({name}, '($)'))"
MEASURE_RULES = (
    ("constant", "{std} = 0", "never varies"),
    (
        "negative_quantity",
        "{name} IN ('Quantity', 'quantity') AND {min} < 0",
        "holds negative quantities",
    ),
    ("negative_price", _IS_PRICE_TEMPLATE + " AND {min} < 0", "holds negative prices"),
    ("zero_price", _IS_PRICE_TEMPLATE + " AND {max} = 0", "has no price above zero"),
    (
        "invalid_age",
        "{name} IN ('Age', 'age') AND ({min} < 0 OR {max} > 120 * 100)",
        "holds ages outside 0 to 120",
    ),
    (
        "mean_equals_median",
        "{mean} = {median} AND {std} > 0",
        "varies, yet its mean equals its median",
    ),
    (
        "high_extreme",
        "{max} > {mean} + 3 * {std}",
        "reaches more than three deviations above its mean",
    ),
    (
        "low_extreme",
        "{min} < {mean} - 3 * {std}",
        "reaches more than three deviations below its mean",
    ),
    ("right_skew", "{mean} > 1.5D * {median}", "is skewed towards large values"),
    (
        "left_skew",
        "{mean} <= 1.5D * {median} AND {median} > 1.5D * {mean}",
        "is skewed towards small values",
    ),
    (
        "wide_gaps",
        "{q3} > {q1} AND {max} - {min} > 10 * ({q3} - {q1})",
        "spans over ten interquartile ranges",
    ),
    ("many_outliers", "{pct} > 10 * 100", "has outliers in more than 10% of the rows"),
    (
        "some_outliers",
        "{pct} > 5 * 100 AND {pct} <= 10 * 100",
        "has outliers in 5% to 10% of the rows",
    ),
)
CORRELATION_RULES = (
    (
        "very_strong_correlation",
        "{strength} > 95",
        "may be redundant: it moves almost exactly with",
    ),
    (
        "strong_correlation",
        "{strength} > 70 AND {strength} <= 95",
        "moves strongly with",
    ),
)


def _findings_expr(
    array_column: str,
    rules: tuple,
    metrics: dict[str, str],
    column: str,
    other_column: str,
) -> str:
    def finding_expr(rule: str, condition: str, message: str) -> str:
        message_expr = (
            f"rtrim(concat_ws(' ', {column}, {literal(message)}, {other_column}))"
        )
        fields = f"'{rule}' AS rule, {column} AS column_name, {other_column} AS other_column, {message_expr} AS message"
        return f"if({condition.format(name=column, **metrics)}, struct({fields}), NULL)"

    return f"flatten(transform({array_column}, item -> array_compact(array({', '.join(finding_expr(*rule) for rule in rules)}))))"


def with_findings(profiles: DataFrame) -> DataFrame:
    """Add ``findings`` by evaluating the rules against each row's ``measures`` and ``correlations`` arrays."""
    measure_metrics = {
        name: f"rint(item.{name} * 100)"
        for name in ("mean", "median", "std", "min", "max", "q1", "q3", "pct")
    }
    measure_findings = _findings_expr(
        "measures", MEASURE_RULES, measure_metrics, "item.column_name", "''"
    )
    correlation_metrics = {"strength": "rint(abs(item.correlation) * 100)"}
    correlation_findings = _findings_expr(
        "correlations",
        CORRELATION_RULES,
        correlation_metrics,
        "item.column1",
        "item.column2",
    )
    return with_columns(
        profiles, findings=f"concat({measure_findings}, {correlation_findings})"
    )


def check_results_expr(check_name: str) -> str:
    """Build an expression that filters a profile's ``checks`` array to the results of one check."""
    return f"filter(checks, item -> item.check_name = {literal(check_name)})"


def _score_expr(percentages: str) -> str:
    mean = f"coalesce(try_divide(aggregate({percentages}, 0D, (total, pct) -> total + pct), size({percentages})), 0D)"
    return f"greatest(0D, least(10D, 10D - {mean} / 10))"


def with_scores(profiles: DataFrame) -> DataFrame:
    """Add the rounded ``SCORES`` and ``advice`` for low-scoring components.

    Hits from the sensitive and encrypted checks do not affect the scores.
    """
    penalties = f"{CORRELATION_PENALTY}D * size(correlations) + {FINDING_PENALTY}D * size(findings)"
    unrounded_df = with_columns(
        profiles,
        completeness=_score_expr(check_results_expr("mandatory") + ".pct"),
        uniqueness=_score_expr(check_results_expr("unique") + ".pct"),
        validity=_score_expr("measures.pct"),
        outliers=_score_expr("measures.pct"),
        consistency=f"greatest(0D, 10D - ({penalties}))",
    )
    advice_exprs = ", ".join(
        f"if({round_float_noise(name)} < {ADVICE_THRESHOLD}, "
        f"struct('{name}' AS component, {round_half_even(name, 1)} AS score, {literal(advice)} AS advice), NULL)"
        for name, advice in ADVICE.items()
    )
    return with_columns(
        unrounded_df,
        **{name: round_half_even(name, 1) for name in WEIGHTS},
        overall=round_half_even(
            " + ".join(f"{weight}D * {name}" for name, weight in WEIGHTS.items()), 1
        ),
        advice=f"array_compact(array({advice_exprs}))",
    )
