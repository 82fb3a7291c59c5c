"""Jobs that train models on historical data and evaluate them on a holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxassay.operators import categories, claims, flag_model
from rxassay.sources.sheets import Sheets
from rxassay.sources.tables import load, load_all

HOLDOUT_START_DATE = date(2024, 7, 1)


def learn_column_flags(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on reviewed flags to classify columns as sensitive, encrypted, currency or measurement from their values."""
    files, rules = load_all(spark, data_dir, "landing_files", "file_rules")
    return flag_model.predict_column_flags(
        Sheets.read(files), rules, f"date(modified_at) >= DATE '{held_out_from}'"
    )


def learn_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product categories with a model trained on product names, including misspelled ones."""
    return categories.fill_categories(load(spark, data_dir, "stock_lots"))


def learn_claim_outliers(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Flag claims that look normal in isolation but are outliers given their quantity, price and copay."""
    holdout_predicate = f"coalesce(date(created_at) >= DATE '{held_out_from}', true)"
    return claims.score_claim_outliers(
        load(spark, data_dir, "encounters"), holdout_predicate
    )
