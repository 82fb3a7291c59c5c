"""Build one profile row per dataset, where a dataset is a table, a group of rows or a delivered file."""

from pyspark.sql import DataFrame

from rxassay.functions.sql import with_columns, evaluate_once, project, aggregate_by
from rxassay.operators.scoring import with_findings, with_scores
from rxassay.operators.statistics import filter_strong_pairs


def build_profiles(
    datasets_df: DataFrame,
    checks_df: DataFrame,
    measures_df: DataFrame,
    pairs_df: DataFrame,
) -> DataFrame:
    """Add ``checks``, ``measures``, ``correlations``, ``findings`` and scores to each row of ``datasets_df``.

    ``measures_df`` comes from ``describe_measures`` and ``pairs_df`` is passed to ``filter_strong_pairs``. A single
    aggregation collects the sections into arrays with one element per column or column pair, regardless of row count.
    """
    sections = {
        "checks": checks_df,
        "measures": measures_df,
        "correlations": filter_strong_pairs(pairs_df),
    }
    combined_df = project(datasets_df, "dataset", own="struct(* EXCEPT (dataset))")
    for name, section_df in sections.items():
        items_df = project(
            section_df, "dataset", **{name: "struct(* EXCEPT (dataset))"}
        )
        combined_df = combined_df.unionByName(items_df, allowMissingColumns=True)
    section_aggs = {name: f"sort_array(collect_list({name}))" for name in sections}
    aggregated_df = aggregate_by(
        combined_df, ["dataset"], own="any_value(own, true)", **section_aggs
    )
    profiles_df = project(aggregated_df, "dataset", "own.*", *sections)
    is_measure_pair = " AND ".join(
        f"array_contains(measures.column_name, pair.{side})"
        for side in ("column1", "column2")
    )
    return with_scores(
        with_findings(
            with_columns(
                profiles_df,
                correlations=f"filter(correlations, pair -> {is_measure_pair})",
            )
        )
    )


def explode_section(
    profiles_df: DataFrame, section: str, key: str = "dataset"
) -> DataFrame:
    """Explode one of the profiles' array columns into rows."""
    return project(
        with_columns(profiles_df, items=evaluate_once(section)), key, "inline(items)"
    )
