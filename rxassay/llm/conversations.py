"""Repair conversation structure by dropping defective turns and making the remaining roles alternate.

Conversations are processed in segments: size-bounded runs of consecutive turns. Nearly every conversation fits in one
segment, and its turns are shuffled once. For longer ones, each segment is first reduced to a table of transition costs
between the four states. The ``role_edits`` search over those tables fixes the segment boundary states, so segments can
be repaired independently with the same result as an unsplit conversation. The search never reads the turn text.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from rxassay.functions.sql import (
    with_columns,
    literal,
    evaluate_once,
    is_in,
    project,
    named_struct,
    aggregate_by,
)
from rxassay.llm.role_edits import (
    END,
    START,
    STATES,
    UNUSABLE,
    EditCosts,
    RoleEditor,
    Step,
    best_path_transitions,
    forward_costs,
)
from rxassay.llm.rows import content_hash, pack_columns
from rxassay.operators.cells import union_all
from rxassay.operators.skew import SkewAwareGroups, Lookup, collect_ordered_expr
from rxassay.sources.scratch import checkpoint

SEGMENT_BYTES = 1 << 20
TURN_DEFECTS = ("blank", "duplicate", "truncated")

_SPACES = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = ".!?"
_VALID_ROLE_PAIRS = ("su", "ua", "au")
# Fixed per-turn overhead added to the text size, so that segments of empty turns are bounded too.
_TURN_BYTES = 256
_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_SEGMENT_KEY = ["conversation", "segment"]
_COUNT_COLUMNS = ("gaps", *TURN_DEFECTS, "illegal", "cost")
_STEP_DDL = "step array<array<struct<state int, cost bigint>>>"


def _apply_udf(
    df: DataFrame,
    func: Callable,
    result_ddl: str,
    *arg_exprs: str,
    remember: bool = False,
) -> DataFrame:
    """Add the column declared by ``result_ddl`` by applying ``func``. ``remember`` memoises calls within each batch."""
    (field,) = StructType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(field.dataType)

    def process_batch(batch: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in batch.flatten())
        return pa.array(
            list(map(cache(func) if remember else func, *columns)), arrow_type
        )

    input_df = with_columns(
        df, argument=evaluate_once(f"struct({', '.join(arg_exprs)})")
    )
    return input_df.withColumn(
        field.name, arrow_udf(process_batch, field.dataType)("argument")
    ).drop("argument")


def _compose_steps(steps: Sequence[Step]) -> list[list[tuple[int, int]]]:
    return [list(forward_costs(steps, state).items()) for state in STATES]


def _deserialize_steps(serialized: Sequence[Sequence[Sequence[dict]]]) -> list[Step]:
    return [
        [{edge["state"]: edge["cost"] for edge in edges} for edges in step]
        for step in serialized
    ]


def _build_segments(turns: DataFrame) -> DataFrame:
    """Collect each segment's ``turns`` in order, flag their defects, and encode them as a ``kinds`` string."""
    last_char = f"right(trim(TRAILING {literal(_SPACES)} FROM text), 1)"
    is_duplicate = f"row_number() OVER (PARTITION BY {', '.join(_SEGMENT_KEY)}, role, text ORDER BY place) > 1"
    defect_expr = f"""CASE
        WHEN {last_char} = '' THEN 'blank'
        WHEN seen_earlier OR {is_duplicate} THEN 'duplicate'
        WHEN NOT {is_in(last_char, _SENTENCE_TERMINATORS)} THEN 'truncated'
    END"""
    numbered_df = with_columns(
        turns,
        place=f"row_number() OVER (PARTITION BY {', '.join(_SEGMENT_KEY)} ORDER BY {', '.join(_TURN_SORT_COLUMNS)})",
    )
    sorted_turns = "array_sort(collect_list(struct(place, turn, role, text, fault, row)), (a, b) -> a.place - b.place)"
    segments_df = aggregate_by(
        with_columns(numbered_df, fault=defect_expr),
        _SEGMENT_KEY,
        turns=sorted_turns,
        is_last="bool_or(is_last)",
    )
    role_code = f"if({is_in('left(one.role, 1)', 'sua')}, left(one.role, 1), 'o')"
    kind_expr = f"if(one.fault IS NULL, {role_code}, if(one.fault = 'truncated', upper({role_code}), '{UNUSABLE}'))"
    return with_columns(
        segments_df,
        kinds=f"concat(array_join(transform(turns, one -> {kind_expr}), ''), if(is_last, '{END}', ''))",
    )


def _compute_boundary_states(
    steps_df: DataFrame, max_segment: int, fan_in: int
) -> DataFrame:
    """Compute each segment's ``entry`` and ``goal`` state. No task processes more than ``fan_in`` steps at once."""
    parents_df = aggregate_by(
        project(
            steps_df,
            "conversation",
            "step",
            child="segment",
            segment=f"segment div {fan_in}",
        ),
        _SEGMENT_KEY,
        children=collect_ordered_expr("struct(child, step)", "child"),
    )
    if max_segment < fan_in:
        parents_df = with_columns(parents_df, entry=str(START), goal=str(START))
    else:
        parents_df = checkpoint(parents_df)
        composed_df = _apply_udf(
            parents_df,
            lambda serialized: _compose_steps(_deserialize_steps(serialized)),
            _STEP_DDL,
            "children.step",
        )
        parents_df = parents_df.join(
            _compute_boundary_states(composed_df, max_segment // fan_in, fan_in).hint(
                "merge"
            ),
            _SEGMENT_KEY,
        )
    transitions_df = _apply_udf(
        parents_df,
        lambda serialized, entry, goal: list(
            best_path_transitions(_deserialize_steps(serialized), entry, goal)
        ),
        "ends array<struct<entry int, goal int>>",
        *("children.step", "entry", "goal"),
    )
    boundaries_expr = "inline(arrays_zip(children.child, ends.entry, ends.goal)) AS (segment, entry, goal)"
    return project(transitions_df, "conversation", boundaries_expr)


def _split_long_conversations(
    turns: DataFrame,
    editor: RoleEditor,
    segment_bytes: int,
    max_conversation_bytes: int,
) -> DataFrame:
    """Split long conversations into segments, each with its boundary states and preceding turn (``before``)."""
    # The arrival ID breaks ties, so even many identical turns can be distributed. It is materialised before use.
    groups = SkewAwareGroups.of(
        with_columns(turns, arrival="monotonically_increasing_id()"), "conversation"
    )
    segmented_df = with_columns(
        groups.with_running_total(
            "through", [*_TURN_SORT_COLUMNS, "arrival"], "weight"
        ).frame,
        segment=f"(through - weight) div {segment_bytes}",
        is_last="through = total",
        said=f"struct(role, {content_hash('text')} AS digest)",
    )
    spans_df = aggregate_by(
        segmented_df,
        ["conversation", "said"],
        earliest="min(segment)",
        latest="max(segment)",
    )
    joined_df = Lookup(
        spans_df.where("earliest < latest"), "conversation", "said"
    ).join(segmented_df, "left")
    segments_df = checkpoint(
        _build_segments(
            with_columns(joined_df, seen_earlier="(earliest < segment) IS TRUE")
        )
    )

    last_turn = named_struct(
        turn="element_at(turns, -1).turn", role="left(element_at(turns, -1).role, 1)"
    )
    summaries_df = project(segments_df, *_SEGMENT_KEY, "kinds", final=last_turn)
    costs_df = _apply_udf(
        summaries_df,
        lambda kinds: _compose_steps(editor.steps(kinds)),
        _STEP_DDL,
        "kinds",
    )
    steps_df = checkpoint(costs_df.drop("kinds"))
    boundaries_df = _compute_boundary_states(
        steps_df,
        max_conversation_bytes // segment_bytes,
        fan_in=max(2, segment_bytes // _TURN_BYTES),
    )
    previous_turns_df = project(
        steps_df,
        *_SEGMENT_KEY,
        before="lag(final) OVER (PARTITION BY conversation ORDER BY segment)",
    )
    return Lookup(
        boundaries_df.join(previous_turns_df.hint("merge"), _SEGMENT_KEY), *_SEGMENT_KEY
    ).join(segments_df)


def _build_segment_reports(segments_df: DataFrame) -> DataFrame:
    """Return each segment's ``_COUNT_COLUMNS``, its ``audit`` string and its repaired turns as ``lines``."""

    def sum_over_adjacent_turns(value_expr: str) -> str:
        previous_turns = (
            "concat(array(before), transform(turns, one -> struct(one.turn, one.role)))"
        )
        values = f"array_compact(zip_with({previous_turns}, turns, (earlier, later) -> bigint({value_expr})))"
        return f"aggregate({values}, 0L, (total, amount) -> total + amount)"

    role_pair = "concat(left(earlier.role, 1), left(later.role, 1))"
    return project(
        segments_df,
        "conversation.conv_id",
        "segment",
        gaps=sum_over_adjacent_turns(
            "greatest(bigint(later.turn) - earlier.turn - 1, 0)"
        ),
        **{
            defect: f"bigint(size(filter(turns, one -> one.fault = '{defect}')))"
            for defect in TURN_DEFECTS
        },
        illegal=sum_over_adjacent_turns(f"NOT {is_in(role_pair, _VALID_ROLE_PAIRS)}"),
        cost="repair.cost",
        audit="array_join(repair.script.edit, '')",
        lines="transform(filter(edits, one -> one.edit != 'D'), one -> concat(one.role, ':', one.text))",
    )


def _merge_segment_reports(conv_id: object, segments: Iterator[dict]) -> dict:
    """Merge one conversation's segment reports in a streaming pass, since partial SHA-256 digests cannot be combined."""
    totals, audits, digest, separator = (
        dict.fromkeys(_COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for segment in segments:
        totals = {name: total + segment[name] for name, total in totals.items()}
        audits.append(segment["audit"])
        if segment["lines"]:
            digest.update(separator + b"\n".join(segment["lines"]))
            separator = b"\n"
    return {
        "conv_id": conv_id,
        **totals,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }


class ConversationRepair:
    """Minimum-cost repair of each conversation, given rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn gets the first defect that applies: ``blank`` if it has no visible character, ``duplicate`` if an earlier
    turn has the same role and text, or ``truncated`` if it lacks a sentence terminator. Blank and duplicate turns are
    always deleted. Roles are identified by their first letter.

    Turns are ordered by ``turn`` (nulls first), then role, then text, so a repeated row is a duplicate of the previous
    one. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Texts are
    never split; a turn larger than ``segment_bytes`` just ends its segment. Empty input produces empty output.
    """

    def __init__(
        self,
        turns: DataFrame,
        costs: EditCosts = EditCosts(),
        segment_bytes: int = SEGMENT_BYTES,
    ):
        self._editor = RoleEditor(costs)
        packed_df = pack_columns(
            turns,
            conversation="struct(conv_id)",
            turn="turn",
            role="coalesce(role, '')",
            text="coalesce(text, '')",
            weight=f"{_TURN_BYTES}L + coalesce(octet_length(text), 0)",
        ).withColumn("row", col("row").withField("text", lit("")))
        sizes_df = aggregate_by(packed_df, ["conversation"], total="sum(weight)")
        long_conversations = Lookup(
            sizes_df.where(f"total > {segment_bytes}"), "conversation"
        )
        self._cut = None
        if max_conversation_bytes := project(
            long_conversations.table, "max(total)"
        ).first()[0]:
            self._cut = self._repaired(
                _split_long_conversations(
                    long_conversations.join(packed_df),
                    self._editor,
                    segment_bytes,
                    max_conversation_bytes,
                )
            )
            packed_df = long_conversations.join(packed_df, "anti")
        unsplit_df = _build_segments(
            with_columns(packed_df, segment="0L", is_last="true", seen_earlier="false")
        )
        null_turn = named_struct(
            turn="if(false, turns[0].turn, NULL)", role="string(NULL)"
        )
        self._whole = self._repaired(
            with_columns(
                unsplit_df, entry=str(START), goal=str(START), before=null_turn
            )
        )

    def _repaired(self, segments_df: DataFrame) -> DataFrame:
        result_ddl = "repair struct<cost bigint, script array<struct<edit string, role string, at int>>>"
        repaired_df = _apply_udf(
            segments_df,
            self._editor.repair,
            result_ddl,
            "kinds",
            "entry",
            "goal",
            remember=True,
        )
        edit_struct = named_struct(
            edit="one.edit",
            role="coalesce(one.role, get(turns, one.at).role)",
            text="coalesce(get(turns, one.at).text, '')",
            fault="get(turns, one.at).fault",
            row="get(turns, one.at).row",
        )
        return with_columns(
            repaired_df, edits=f"transform(repair.script, one -> {edit_struct})"
        )

    def edits(self) -> DataFrame:
        """Return all input and inserted rows, each with its ``edit``, ``fault`` and repaired ``role``.

        ``place`` is the sort key within a conversation. Inserted turns have empty text and nulls in ``turn`` and any
        extra columns. Existing columns with the same names as the output columns are overwritten.
        """
        segment_dfs = [self._whole] if self._cut is None else [self._whole, self._cut]
        exploded_df = union_all(
            project(df, *_SEGMENT_KEY, "posexplode(edits) AS (at, one)")
            for df in segment_dfs
        )
        input_columns = (
            col("one.row")[name].alias(name)
            for name in exploded_df.schema["one"].dataType["row"].dataType.names
        )
        row = struct(*input_columns).withField("conv_id", col("conversation.conv_id"))
        for name in ("role", "text", "edit", "fault"):
            row = row.withField(name, col("one")[name])
        return exploded_df.select(
            row.withField("place", struct("segment", "at")).alias("row")
        ).select("row.*")

    def repaired_turns(self) -> DataFrame:
        """Return the training-ready conversations: ``edits`` without the deleted turns."""
        return self.edits().where("edit != 'D'")

    def report(self) -> DataFrame:
        """Return one row per conversation with its defect counts and the ``cost`` and ``audit`` of its repair.

        ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between adjacent turns.
        ``repaired_sha256`` is the hash of the repaired conversation's ``role:text`` lines.
        """
        digest_expr = r"sha2(array_join(lines, '\n'), 256)"
        unsplit_reports_df = project(
            _build_segment_reports(self._whole),
            "conv_id",
            *_COUNT_COLUMNS,
            "audit",
            repaired_sha256=digest_expr,
        )
        if self._cut is None:
            return unsplit_reports_df
        schema = unsplit_reports_df.schema.toNullable()
        arrow_schema = to_arrow_schema(schema)

        def merge_reports(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segments = (segment for batch in batches for segment in batch.to_pylist())
            reports = (
                _merge_segment_reports(*group)
                for group in groupby(segments, itemgetter("conv_id"))
            )
            return (
                pa.RecordBatch.from_pylist(chunk, arrow_schema)
                for chunk in batched(reports, 100)
            )

        segment_reports_df = with_columns(
            _build_segment_reports(self._cut), lines="cast(lines AS array<binary>)"
        )
        sorted_df = segment_reports_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "segment"
        )
        return unsplit_reports_df.unionByName(
            sorted_df.mapInArrow(merge_reports, schema)
        )
