"""Sample sources to match target weights, using one hash threshold per source and budget.

Each source is repeated for as many full epochs as its target allows. The remainder is filled with the documents whose
hash is below a threshold. The threshold comes from a histogram of sizes by hash prefix, in which only the bucket that
straddles the remainder is refined with further bits. Documents are never sorted or grouped by source. A larger budget
only raises thresholds, so every smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rxassay.functions.sql import with_columns, literal, project, aggregate_by
from rxassay.llm.rows import pack_columns, unpacked
from rxassay.operators.cells import union_all
from rxassay.operators.skew import (
    SkewAwareGroups,
    Lookup,
    collect_ordered_expr,
    with_row_number,
)
from rxassay.sources.scratch import TempTables

WORD_COUNT = f"bigint(coalesce(regexp_count(text, {literal(r'[^\x20\x09-\x0D]+')}), 0))"

_HASH_BITS = 60
_BITS_PER_LEVEL = 10
# Wrapping the source in a struct makes it a null-safe join key.
_SOURCE_KEY = "struct(source)"


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the distinct values of ``source``, in code point order with nulls last."""
    sources_df = with_columns(
        project(documents, "source").distinct(), is_unnamed="source IS NULL"
    )
    weight_expr = f"{literal([float(weight) for weight in weights])}[int((place - 1) % {len(weights)})]"
    return project(
        with_row_number(sources_df, "place", ["is_unnamed", "source"]),
        "source",
        weight=weight_expr,
    )


def _compute_source_targets(
    sources_df: DataFrame, total_size: int, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Compute the ``target`` per source and ``budget_no``: the source's weight times a shared level, up to its cap.

    This is water-filling: sources reach their caps in ascending order of cap / weight. Assuming that only the first k
    sources are capped gives a lower bound on the level that is exact for the true k, so the level is the maximum over
    all k.
    """
    capped_df = with_columns(
        sources_df, cap=f"{literal(float(max_epochs))} * source_size"
    )
    groups = SkewAwareGroups.of(
        with_columns(
            capped_df.where("weight > 0"), everything="0", fills_at="cap / weight"
        ),
        "everything",
    )
    order_by = ["fills_at", "origin"]
    running_totals = groups.with_running_total(
        "caps", order_by, "cap"
    ).with_running_total("weights", order_by, "weight")
    level_template = "coalesce(max(try_divide({} - (caps - cap), all_weights - weights + weight)), 0D)"
    level_exprs = [
        level_template.format(literal(float(budget * total_size))) for budget in budgets
    ]
    levels = list(
        project(
            running_totals.with_totals(all_weights="sum(weight)").frame, *level_exprs
        ).first()
    )
    levels_df = project(
        capped_df, "*", f"posexplode({literal(levels)}) AS (budget_no, level)"
    )
    targets_df = project(
        levels_df,
        "origin",
        "source_size",
        "budget_no",
        target="least(cap, level * weight)",
    )
    return with_columns(
        targets_df, epochs="int(coalesce(floor(try_divide(target, source_size)), 0))"
    )


def _compute_sampling_thresholds(
    sizes_df: DataFrame, targets_df: DataFrame, temp_tables: TempTables
) -> DataFrame:
    """Find the hash ``threshold`` per source and budget that best fills the target remaining after full epochs."""
    remainders_df = project(
        targets_df,
        "origin",
        "budget_no",
        prefix="0L",
        wanted="target - epochs * source_size",
    )
    pending_df = remainders_df.where("wanted > 0")
    candidates_df = sizes_df.where("size > 0")
    threshold_dfs = []
    for shift in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        bucketed_df = with_columns(candidates_df, bucket=f"shiftright(lot, {shift})")
        histogram_df = aggregate_by(
            bucketed_df,
            ["origin", "bucket"],
            size="sum(size)",
            low="min(lot)",
            high="max(lot)",
        )
        buckets_df = with_columns(
            histogram_df, prefix=f"shiftright(bucket, {_BITS_PER_LEVEL})"
        ).join(pending_df, ["origin", "prefix"])
        preceding_size = (
            "sum(size) OVER (PARTITION BY origin, budget_no ORDER BY bucket) - size"
        )
        straddling_df = with_columns(
            buckets_df, wanted=f"wanted - ({preceding_size})"
        ).where("wanted >= 0 AND wanted < size")
        boundaries_df, metrics = temp_tables.measured(
            straddling_df, unsettled="count_if(low < high)"
        )
        resolved_df = boundaries_df.where("low = high")
        threshold_dfs.append(
            project(
                resolved_df,
                "origin",
                "budget_no",
                threshold="if(2 * wanted >= size, low + 1, low)",
            )
        )
        if not metrics["unsettled"]:
            break
        unresolved_df = boundaries_df.where("low < high")
        pending_df = project(
            unresolved_df, "origin", "budget_no", "wanted", prefix="bucket"
        )
        candidates_df = temp_tables.stored(
            Lookup(project(unresolved_df, "origin", "bucket"), "origin", "bucket").join(
                bucketed_df, "semi"
            )
        )
    return union_all(threshold_dfs)


def _build_mix_plan(
    documents: DataFrame,
    weights_df: DataFrame,
    budgets: Sequence[float],
    max_epochs: float,
    size: str,
    seed: int,
) -> DataFrame:
    sampling_hash = f"shiftrightunsigned(xxhash64({seed}L, doc_id), {64 - _HASH_BITS})"
    packed_df = pack_columns(
        documents,
        origin=_SOURCE_KEY,
        lot=sampling_hash,
        size=f"greatest(bigint({size}), 0L)",
    )
    with TempTables(documents.sparkSession) as temp_tables:
        sizes_df = temp_tables.stored(packed_df.drop("row"))
        source_weights_df = aggregate_by(
            with_columns(weights_df, origin=_SOURCE_KEY),
            ["origin"],
            weight="max(double(weight))",
        )
        weighted_df = aggregate_by(sizes_df, ["origin"], source_size="sum(size)").join(
            source_weights_df, "origin", "left"
        )
        sources_df, metrics = temp_tables.measured(
            with_columns(weighted_df, weight="greatest(weight, 0D)"),
            total="sum(source_size)",
        )
        targets_df = _compute_source_targets(
            sources_df, metrics["total"] or 0, budgets, max_epochs
        )
        quotas_df = targets_df.join(
            _compute_sampling_thresholds(sizes_df, targets_df, temp_tables),
            ["origin", "budget_no"],
            "left",
        )
        quota_struct = "struct(target, epochs, coalesce(threshold, 0L) AS threshold)"
        quota_lookup = Lookup(
            aggregate_by(
                quotas_df,
                ["origin", "source_size"],
                quotas=collect_ordered_expr(quota_struct, "budget_no"),
            ),
            "origin",
        )
    return with_columns(
        quota_lookup.join(packed_df),
        copies="transform(quotas, quota -> quota.epochs + int(lot < quota.threshold))",
    )


def plan_mixes(
    documents: DataFrame,
    weights_df: DataFrame,
    budgets: Sequence[float],
    max_epochs: float = 2,
    size: str = WORD_COUNT,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` and ``source_size``, plus per-budget arrays of source ``targets`` and ``copies``.

    ``weights_df`` has ``source`` and ``weight`` columns. Each budget is a multiple of the total corpus size and is
    allocated to sources by weight. A source is capped at ``max_epochs`` times its size, and any shortfall is
    redistributed to the other sources where possible. Each source ends up within half a document of its target.
    ``size`` can be any SQL expression, such as a token count.

    A null source is treated like any other. Sources without a positive weight are not sampled, and a source with
    multiple weights uses the largest. Null and empty texts have size 0. Rows with the same source and ``doc_id``
    (including null) are sampled together. All rows are returned, and existing columns with the output names are
    overwritten. Empty input produces empty output.
    """
    plan_df = _build_mix_plan(documents, weights_df, budgets, max_epochs, size, seed)
    return unpacked(
        plan_df,
        size="size",
        source_size="source_size",
        targets="quotas.target",
        copies="copies",
    )


def sample_mix(
    documents: DataFrame,
    weights_df: DataFrame,
    budget: float,
    max_epochs: float = 2,
    size: str = WORD_COUNT,
    seed: int = 0,
) -> DataFrame:
    """Return the mix that ``plan_mixes`` defines for one budget: one row per copy, with a 1-based ``epoch``.

    An existing ``epoch`` column is overwritten.
    """
    sampled_df = _build_mix_plan(
        documents, weights_df, [budget], max_epochs, size, seed
    ).where("copies[0] > 0")
    return unpacked(
        project(sampled_df, "row", epoch="explode(sequence(1, copies[0]))"),
        epoch="epoch",
    )
