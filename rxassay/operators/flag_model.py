"""Predict a column's catalog flags from its cell features alone, using naive Bayes with equal priors."""

from pyspark.sql import DataFrame

from rxassay.functions.sql import with_columns, literal, project, aggregate_by
from rxassay.operators.cells import COLUMN_KEY, union_all
from rxassay.operators.intake import with_column_rules
from rxassay.operators.rules import flag_is_truthy, normalize_rule_names
from rxassay.operators.skew import SkewAwareGroups, Lookup, get_task_count
from rxassay.sources.scratch import measured_checkpoint
from rxassay.sources.sheets import Sheets

LEARNED_FLAGS = ("is_sensitive", "is_encrypted", "is_currency", "is_measurement")
# Added to a feature's rate in both classes, so that rare features get little weight.
SMOOTHING = 0.002

# Frequencies and weights are fixed-point integers at this scale, so their sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000
_EXAMPLE_COLUMNS = ("file_path", "column_name", "held_out", *LEARNED_FLAGS)
_TRAINING_CLASS_FILTERS = {
    f"{flag}_{label}": f"NOT held_out AND {flag} = {label}"
    for flag in LEARNED_FLAGS
    for label in ("true", "false")
}


def _cell_features_expr(shape: str) -> str:
    """Build SQL for a cell's hashed features: pattern, length bucket, digit run lengths, short words and symbols."""
    pattern_expr = (
        f"regexp_replace(regexp_replace({shape}, {literal(r'\p{L}+')}, 'a'), '9+', '9')"
    )
    token_regex = literal(
        r"9+|[^\p{L}\p{N} ]|(?<![\p{L}\p{N}])\p{L}{1,8}+(?![\p{L}\p{N}])|(?<=9)\p{L}{1,3}\z"
    )
    return f"""array_union(
        array(xxhash64('outline', {pattern_expr}), xxhash64('length', int(2 * log2(length({shape}))))),
        transform(regexp_extract_all({shape}, {token_regex}, 0), token -> xxhash64('token', token)))"""


def _count_features(segments: DataFrame, cell_count: int) -> DataFrame:
    """Count the cells with each feature per segment as ``seen``. Each task gets whole segments and a bounded cell count."""
    tasks = max(
        get_task_count(segments, cell_count),
        segments.sparkSession.sparkContext.defaultParallelism,
    )
    non_null = project(
        segments, *_EXAMPLE_COLUMNS, "first_record", cells="array_compact(cells)"
    )
    partitioned = with_columns(
        non_null.repartition(tasks, "file_path", "column_name", "first_record"),
        cell_count="size(cells)",
    )
    segment_keys = (*_EXAMPLE_COLUMNS, "first_record", "cell_count")
    cell_shapes = with_columns(
        project(partitioned, *segment_keys, cell="explode(cells)"),
        shape="regexp_replace(lower(cell), '[0-8]', '9')",
    )
    shape_counts = aggregate_by(cell_shapes, [*segment_keys, "shape"], seen="count(*)")
    features = with_columns(
        shape_counts,
        trait=f"explode(array_append({_cell_features_expr('shape')}, bigint(NULL)))",
    )
    return aggregate_by(features, [*segment_keys, "trait"], seen="sum(seen)")


def _compute_feature_frequencies(segments: DataFrame) -> DataFrame:
    """Compute the fraction (``share``) of each example's cells that have each feature (``trait``).

    Every cell has the null feature. Counts are shuffled only for columns that span multiple segments.
    """
    segments = with_columns(segments, is_whole="size(cells) = total_rows")
    cell_counts = dict(
        aggregate_by(segments, ["is_whole"], cell_count="sum(size(cells))").collect()
    )
    count_dfs = [_count_features(segments.where("is_whole"), cell_counts.get(True, 0))]
    if False in cell_counts:
        partial_counts = _count_features(
            segments.where("NOT is_whole"), cell_counts[False]
        )
        merged_counts = SkewAwareGroups.of(
            aggregate_by(
                partial_counts, [*_EXAMPLE_COLUMNS, "trait"], seen="sum(seen)"
            ),
            "file_path",
            "column_name",
        )
        count_dfs.append(merged_counts.with_totals(cell_count="max(seen)").frame)
    frequency_expr = f"bigint({_FIXED_POINT_SCALE} * seen / cell_count)"
    return union_all(
        project(df, *_EXAMPLE_COLUMNS, "trait", share=frequency_expr)
        for df in count_dfs
    )


def _train(frequencies: DataFrame, class_sizes: dict[str, int]) -> Lookup:
    """Compute each feature's weight per flag: the log ratio of its mean frequency in positive and negative examples."""

    def rate_expr(class_name: str) -> str:
        return f"({SMOOTHING}D + sum(if({_TRAINING_CLASS_FILTERS[class_name]}, share, 0)) / {_FIXED_POINT_SCALE * max(class_sizes[class_name], 1)}D)"

    weights = {
        f"{flag}_weight": f"bigint({_FIXED_POINT_SCALE} * ln({rate_expr(f'{flag}_true')} / {rate_expr(f'{flag}_false')}))"
        for flag in LEARNED_FLAGS
    }
    return Lookup(
        aggregate_by(frequencies.where("trait IS NOT NULL"), ["trait"], **weights),
        "trait",
    )


def predict_column_flags(
    sheets: Sheets, rules: DataFrame, holdout_condition: str
) -> DataFrame:
    """Predict ``LEARNED_FLAGS`` for every catalogued column, excluding files matching ``holdout_condition`` from training."""
    labels = aggregate_by(
        normalize_rule_names(rules),
        COLUMN_KEY,
        **{flag: f"bool_or({flag_is_truthy(flag)})" for flag in LEARNED_FLAGS},
    )
    frequencies, class_sizes = measured_checkpoint(
        _compute_feature_frequencies(
            with_columns(
                with_column_rules(sheets.segments(), labels), held_out=holdout_condition
            )
        ),
        **{
            class_name: f"count_if(trait IS NULL AND {condition})"
            for class_name, condition in _TRAINING_CLASS_FILTERS.items()
        },
    )
    log_odds = {
        f"{flag}_odds": f"sum(share * {flag}_weight) / {_FIXED_POINT_SCALE**2}D"
        for flag in LEARNED_FLAGS
    }
    examples = aggregate_by(
        _train(frequencies, class_sizes).join(frequencies), _EXAMPLE_COLUMNS, **log_odds
    )
    stack_args = ", ".join(
        f"'{flag}', {flag}, held_out, 1 / (1 + exp(-{flag}_odds))"
        for flag in LEARNED_FLAGS
    )
    stack_expr = f"stack({len(LEARNED_FLAGS)}, {stack_args}) AS (flag_name, label, held_out, probability)"
    return with_columns(
        project(examples, "file_path", "column_name", stack_expr),
        predicted="probability >= 0.5",
    )
