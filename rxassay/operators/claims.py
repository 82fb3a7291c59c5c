"""Claim outlier detection: fit a robust linear regression of the claim amount and flag the largest residuals."""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from rxassay.functions.numbers import finite_or_null
from rxassay.functions.sql import with_columns, literal, project
from rxassay.operators.skew import with_row_number
from rxassay.sources.tables import ROW_NO

FEATURE_COLUMNS = ("qty", "unit_price", "copay")
REGRESSION_TERMS = ("1D", "qty * unit_price", *FEATURE_COLUMNS)
# The initial fit excludes values more than this many interquartile ranges below Q1 or above Q3.
EXTREME_VALUE_FACTOR = 3
# Each refit excludes rows whose absolute residual exceeds this multiple of the median absolute residual.
RESIDUAL_TRIM_FACTOR = 5
NUM_REFITS = 2

_NUMERIC_COLUMNS = (*FEATURE_COLUMNS, "claim_amount")


def _fit_least_squares(claims_df: DataFrame) -> str:
    """Return a SQL expression for the fitted amount. Spark aggregates the normal equations; the driver solves them."""
    terms = [*REGRESSION_TERMS, "claim_amount"]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = project(
        claims_df,
        *(finite_or_null(f"sum(({terms[i]}) * ({terms[j]}))") for i, j in index_pairs),
    ).first()
    gram_matrix = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(index_pairs, sums):
        gram_matrix[i, j] = gram_matrix[j, i] = total or 0.0
    coefficients = np.linalg.lstsq(gram_matrix[:-1, :-1], gram_matrix[:-1, -1])[0]
    prediction_expr = " + ".join(
        f"{literal(float(coef))} * ({term})"
        for coef, term in zip(coefficients, REGRESSION_TERMS)
    )
    return f"coalesce({finite_or_null(prediction_expr)}, 0D)"


def _drop_extreme_values(claims_df: DataFrame) -> DataFrame:
    column_quartiles = project(
        claims_df,
        *(f"percentile_approx({name}, array(0.25, 0.75))" for name in _NUMERIC_COLUMNS),
    ).first()
    for name, quartiles in zip(_NUMERIC_COLUMNS, column_quartiles):
        q1, q3 = quartiles or (0.0, 0.0)
        margin = EXTREME_VALUE_FACTOR * (q3 - q1)
        claims_df = claims_df.where(
            f"{name} BETWEEN {literal(q1 - margin)} AND {literal(q3 + margin)}"
        )
    return claims_df


def _fit_trimmed_least_squares(training_df: DataFrame) -> str:
    """Fit by trimmed least squares so that data entry errors do not bias the model."""
    prediction_expr = _fit_least_squares(_drop_extreme_values(training_df))
    for _ in range(NUM_REFITS):
        abs_residual = f"abs(claim_amount - {prediction_expr})"
        median_residual = project(
            training_df, f"coalesce(percentile_approx({abs_residual}, 0.5), 0D)"
        ).first()[0]
        prediction_expr = _fit_least_squares(
            training_df.where(
                f"{abs_residual} <= {literal(RESIDUAL_TRIM_FACTOR * median_residual)}"
            )
        )
    return prediction_expr


def _top_residuals_predicate(scored_df: DataFrame, flagged_pct: int) -> str:
    """Build a predicate for the top ``flagged_pct`` percent by absolute ``residual``, breaking ties by row number."""
    # Prefilter on an approximate quantile, with a safety margin, so only the largest residuals are ranked exactly.
    quantile = max(0.0, 0.99 - flagged_pct / 100)
    row_count, cutoff = project(
        scored_df, "count(*)", f"percentile_approx(abs(residual), {literal(quantile)})"
    ).first()
    flagged_count = math.ceil(row_count * flagged_pct / 100)
    if not flagged_count:
        return "false"
    candidates_df = project(
        scored_df.where(f"abs(residual) >= {literal(cutoff)}"),
        ROW_NO,
        fit="-abs(residual)",
    )
    last_flagged = (
        with_row_number(candidates_df, "rank", ["fit", ROW_NO])
        .where(f"rank = {flagged_count}")
        .first()
    )
    threshold = literal(-last_flagged.fit)
    return f"abs(residual) > {threshold} OR (abs(residual) = {threshold} AND {ROW_NO} <= {last_flagged[ROW_NO]})"


def score_claim_outliers(
    encounters_df: DataFrame, holdout_predicate: str, flagged_pct: int = 1
) -> DataFrame:
    """Score every claim with complete numeric inputs, and flag those furthest from their expected amount.

    Rows that match ``holdout_predicate`` are scored but excluded from training.
    """
    claims_df = project(
        encounters_df,
        ROW_NO,
        held_out=holdout_predicate,
        **{name: finite_or_null(name) for name in _NUMERIC_COLUMNS},
    ).dropna()
    prediction_expr = _fit_trimmed_least_squares(claims_df.where("NOT held_out"))
    scored_df = with_columns(
        claims_df,
        expected_amount=prediction_expr,
        residual=f"claim_amount - {prediction_expr}",
    ).drop(*FEATURE_COLUMNS)
    return with_columns(
        scored_df, is_outlier=_top_residuals_predicate(scored_df, flagged_pct)
    )
