"""Predict product categories from product names. Training is an aggregation, so it needs no sampling."""

from pyspark.sql import DataFrame

from rxassay.functions.names import clean_value, substrings
from rxassay.functions.sql import with_columns, literal, project, aggregate_by
from rxassay.functions.text import is_blank, nullify
from rxassay.operators.skew import Lookup
from rxassay.sources.scratch import checkpoint
from rxassay.sources.tables import ROW_NO

# Vote weight of each feature type: full name, word and character n-gram.
NAME_SAY, WORD_SAY, PIECE_SAY = 256, 16, 1
_PIECE_LENGTHS = {"shortest": 4, "longest": 6}

# Approaches its maximum only for frequent features that almost always occur with one category. It is an integer
# so that vote totals do not depend on row order.
_RELIABILITY = "bigint(1000000 * pow(max(seen) / (sum(seen) + 0.5D), 4))"


def _extract_features(names: DataFrame) -> DataFrame:
    """Return one row per ``clean`` name and feature (``clue``): the full name, its words and typo-tolerant n-grams."""
    words = "array_distinct(split(clean, ' '))"
    word_ngrams = substrings("concat(' ', word, ' ')", **_PIECE_LENGTHS)
    hashed_ngrams = f"transform({word_ngrams}, piece -> xxhash64('piece', piece))"
    ngrams = f"array_distinct(flatten(transform({words}, word -> {hashed_ngrams})))"
    features = f"""concat(
        array(struct(xxhash64('name', clean) AS clue, {NAME_SAY} AS say)),
        transform({words}, word -> struct(xxhash64('word', word) AS clue, {WORD_SAY} AS say)),
        transform({ngrams}, clue -> struct(clue, {PIECE_SAY} AS say)))"""
    return project(names.where("clean IS NOT NULL"), "*", f"inline({features})")


def _train(examples: DataFrame) -> Lookup:
    """Return each feature's most frequent category and its reliability score."""
    feature_counts = aggregate_by(
        _extract_features(examples), ["clue", "category"], seen="sum(seen)"
    )
    model = aggregate_by(
        feature_counts,
        ["clue"],
        category="min(struct(-seen, category)).category",
        reliability=_RELIABILITY,
    )
    return Lookup(model, "clue")


def _predict(model: Lookup, names: DataFrame) -> Lookup:
    """Predict a category by weighted vote for each product name with at least one known feature."""
    votes = aggregate_by(
        model.join(_extract_features(names)),
        ["product_name", "category"],
        votes="sum(say * reliability)",
    )
    return Lookup(
        aggregate_by(
            votes, ["product_name"], winner="min(struct(-votes, category)).category"
        ),
        "product_name",
    )


def fill_categories(
    stock: DataFrame, holdout_condition: str = f"{ROW_NO} % 5 = 0"
) -> DataFrame:
    """Predict each row's category from its product name and impute missing categories.

    Names with no known features fall back to the most frequent category. Rows matching ``holdout_condition`` are
    excluded from training but still get predictions, so they can be used to measure accuracy.
    """
    labelled = with_columns(
        stock, known_category=f"if({is_blank('category')}, NULL, {nullify('category')})"
    )
    rows = with_columns(
        labelled, held_out=f"known_category IS NOT NULL AND ({holdout_condition})"
    )
    masked = with_columns(rows, category="if(held_out, NULL, known_category)")
    name_counts = aggregate_by(masked, ["product_name", "category"], seen="count(*)")
    names = checkpoint(with_columns(name_counts, clean=clean_value("product_name")))
    examples = names.where("category IS NOT NULL")

    most_frequent = (
        aggregate_by(examples, ["category"], rarity="-sum(seen)")
        .orderBy("rarity", "category")
        .first()
    )
    predictions = _predict(
        _train(examples), project(names, "product_name", "clean").distinct()
    )
    predicted_category = f"coalesce(winner, {literal(most_frequent.category if most_frequent else None)})"
    return project(
        predictions.join(rows, "left"),
        ROW_NO,
        "known_category",
        "held_out",
        predicted_category=predicted_category,
        filled_category=f"coalesce(known_category, {predicted_category})",
    )
