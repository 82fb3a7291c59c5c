"""Convert email and forum messages into chats by inferring reply relationships from quoted text alone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rxassay.functions.sql import (
    with_columns,
    let,
    literal,
    matches,
    project,
    named_struct,
    aggregate_by,
)
from rxassay.functions.text import SPACE, strip
from rxassay.operators.cells import union_all
from rxassay.operators.skew import (
    SkewAwareGroups,
    collect_ordered_expr,
    with_range_slices,
    salted_join,
    get_task_count,
)
from rxassay.sources.scratch import TempTables, materialize_with_metrics, stored_table

# Endings of email attribution lines in English, German, French and Spanish, matched after removing whitespace.
_ATTRIBUTION_PATTERN = r"(?:wrote|writes|schrieb.{0,80}|aécrit|escribió):\z"
# Lines with fewer non-whitespace characters than this have the lowest priority when matching a reply to its parent.
_MIN_DISTINCTIVE_LINE_LENGTH = 20
# As in Markdown, a backslash escapes a leading ">" so that the line is not parsed as a quote.
_ESCAPED_QUOTE_PATTERN = rf"(?md)^([{SPACE}&&[^\n]]*+)\\(?=\\*+>)"
# Composite key that identifies messages and sorts them chronologically.
_MESSAGE_KEY = ["sent_at", "message_id", "version"]


def _parse_lines(text: str) -> str:
    """Build SQL that parses each line into its raw text (``written``), quote ``level`` and normalized ``plain`` text.

    Normalization lowercases the line and removes whitespace and leading quote markers.
    """
    # Remove ordinary spaces first so the regex has almost nothing left to replace.
    normalized = f"regexp_replace(lower(replace(line, ' ')), {literal(SPACE)}, '')"
    unquoted = "trim(LEADING '>' FROM squeezed)"
    line_struct = named_struct(
        written="line",
        level=f"octet_length(squeezed) - octet_length({unquoted})",
        plain=unquoted,
    )
    lines = rf"split(replace(coalesce({text}, ''), '\r\n', '\n'), '\n')"
    return f"transform({lines}, line -> {let('squeezed', normalized, line_struct)})"


def _remove_attribution_lines(lines: str) -> str:
    next_line = f"get({lines}, if(get({lines}, at + 1).written = '', at + 2, at + 1))"
    is_attribution = (
        f"endswith(line.plain, ':') AND {matches('line.plain', _ATTRIBUTION_PATTERN)}"
    )
    return f"filter({lines}, (line, at) -> NOT ({is_attribution} AND coalesce({next_line}.level, 0) > line.level))"


def _extract_passages(lines: str) -> str:
    """Build SQL for the ``digest``, ``level``, ``size`` and ``paragraph`` index of each paragraph and line.

    Paragraphs match regardless of line wrapping. Trimmed paragraphs match by line: all unquoted lines of a message are
    indexed, and a quote is looked up by its longest line. ``resort`` is the fallback rank: the quote's other lines are
    tried next, and short lines last.
    """
    starts_paragraph = (
        f"line.plain = '' OR NOT get({lines}, at - 1).level <=> line.level"
    )
    # Normalized lines contain no whitespace, so newlines can delimit paragraphs and spaces their level and lines.
    paragraph_prefix = rf"if({starts_paragraph}, '\n' || line.level, '')"
    delimited_lines = (
        f"transform({lines}, (line, at) -> concat({paragraph_prefix}, ' ', line.plain))"
    )
    paragraphs = rf"transform(split(array_join({delimited_lines}, ''), '\n'), listed -> array_remove(split(listed, ' '), ''))"
    longest_line = "array_max(transform(own, line -> struct(length(line), line))).line"
    line_candidates = f"array_prepend(own, {longest_line})"
    # array_union preserves order: the whole paragraph, its longest line, then the remaining lines.
    passage_texts = let(
        "own",
        "slice(parts, 2, size(parts))",
        f"array_union(array(array_join(own, '')), {line_candidates})",
    )
    passage_struct = named_struct(
        digest="xxhash64(passage)",
        level="int(parts[0])",
        size="length(passage)",
        paragraph="paragraph",
        resort=f"CASE WHEN choice = 0 THEN 0 WHEN length(passage) < {_MIN_DISTINCTIVE_LINE_LENGTH} THEN 2 ELSE int(choice > 1) END",
    )
    non_empty_paragraphs = f"filter({paragraphs}, parts -> size(parts) > 1)"
    return f"flatten(transform({non_empty_paragraphs}, (parts, paragraph) -> transform({passage_texts}, (passage, choice) -> {passage_struct})))"


def _parse_messages(messages_df: DataFrame) -> DataFrame:
    """Extract each row's ``content`` and ``passages``. Materialize the result: ``row_id`` is nondeterministic."""
    lines_df = project(
        messages_df,
        "sent_at",
        "message_id",
        "role",
        version="xxhash64(role, text)",
        lines=_parse_lines("text"),
    )
    cleaned_df = with_columns(lines_df, lines=_remove_attribution_lines("lines"))
    unquoted_text = strip(
        r"array_join(filter(lines, line -> line.level = 0).written, '\n')"
    )
    content = let(
        "own",
        unquoted_text,
        rf"if(contains(own, '\\>'), regexp_replace(own, {literal(_ESCAPED_QUOTE_PATTERN)}, '$1'), own)",
    )
    parsed_df = project(
        cleaned_df,
        *_MESSAGE_KEY,
        "role",
        content=content,
        passages=_extract_passages("lines"),
    )
    return with_columns(parsed_df, row_id="monotonically_increasing_id()")


def _build_timeline(parsed_df: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate messages, drop their text and assign chronological ``node`` ids. Materialize the result.

    Linking shuffles and compares these ids instead of the caller's timestamps, whose type may be arbitrarily wide.
    """
    deduplicated_df = parsed_df.drop("role", "content").dropDuplicates(_MESSAGE_KEY)
    sorted_df = deduplicated_df.repartitionByRange(
        num_partitions, *_MESSAGE_KEY
    ).sortWithinPartitions(*_MESSAGE_KEY)
    return project(
        sorted_df,
        "row_id",
        "message_id",
        "passages",
        node="monotonically_increasing_id()",
    )


def _find_quote_sources(
    timeline_df: DataFrame, num_partitions: int, temp_tables: TempTables
) -> DataFrame:
    """Match each quoted passage to its ``parent``: the latest earlier message that contains the same text unquoted.

    This is an as-of join over equal-sized range partitions. Each partition carries over one row from the preceding
    ones, so a hot key, such as a greeting written and quoted millions of times, causes neither row explosion nor skew.
    """
    passages_df = project(timeline_df, "node", "message_id", "inline(passages)")
    flagged_df = with_columns(
        passages_df, is_own="level = 0", message_id="if(level = 0, message_id, NULL)"
    )
    partitioned_df = with_range_slices(
        flagged_df, ["digest", "node", "is_own"], num_partitions, temp_tables.stored
    )
    latest_source = "max(if(is_own, struct(digest, node, message_id), NULL))"
    carryover = "max(closing) OVER (ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    carryover_df = project(
        aggregate_by(partitioned_df, ["slice"], closing=latest_source),
        "slice",
        inherited=carryover,
    )
    local_source = f"{latest_source} OVER (PARTITION BY slice, digest ORDER BY node, is_own ROWS UNBOUNDED PRECEDING)"
    quotes_df = (
        with_columns(partitioned_df, nearby=local_source)
        .where("NOT is_own")
        .join(broadcast(carryover_df), "slice")
    )
    matched_df = with_columns(quotes_df, source="coalesce(nearby, inherited)").where(
        "source.digest = digest"
    )
    output_columns = ["node", "level", "size", "paragraph", "resort"]
    return project(
        matched_df, *output_columns, parent="source.node", reply_to="source.message_id"
    )


def _resolve_reply_parents(quotes_df: DataFrame) -> DataFrame:
    """Select each reply's parent by lowest quote level, breaking ties by most quoted text and then by recency.

    For each quoted paragraph, only matches with the lowest fallback rank (``resort``) count.
    """
    ranked_df = with_columns(
        quotes_df.repartition("node"),
        first_resort="min(resort) OVER (PARTITION BY node, paragraph)",
    )
    top_matches_df = ranked_df.where("resort = first_resort")
    scores_df = aggregate_by(
        top_matches_df, ["node", "parent", "reply_to", "level"], size="sum(size)"
    )
    best_parent_df = aggregate_by(
        scores_df,
        ["node"],
        best="max(struct(-level AS nearness, size, parent, reply_to))",
    )
    return project(
        best_parent_df,
        "node",
        "best.parent",
        "best.reply_to",
        quote_level="-best.nearness",
    )


def _resolve_thread_roots(replies_df: DataFrame, temp_tables: TempTables) -> DataFrame:
    """Compute each reply's ``root``, ``root_id`` and ``depth`` by pointer jumping.

    Each iteration doubles the distance covered. Edges point back in time, so there are no cycles.
    """
    pending_df = project(
        replies_df,
        "node",
        root="parent",
        root_id="reply_to",
        depth="1L",
        has_arrived="false",
    )
    resolved_dfs = []
    while True:
        ancestors_df = project(
            union_all([pending_df, *resolved_dfs]),
            root="node",
            beyond="struct(* EXCEPT (node))",
        )
        advanced_df = project(
            salted_join(pending_df, ancestors_df, ["root"], "left"),
            "node",
            root="coalesce(beyond.root, root)",
            root_id="if(beyond IS NULL, root_id, beyond.root_id)",
            depth="depth + coalesce(beyond.depth, 0)",
            has_arrived="coalesce(beyond.has_arrived, true)",
        )
        materialized_df, metrics = temp_tables.measured(
            advanced_df, climbing="count_if(NOT has_arrived)"
        )
        pending_df = materialized_df.where("NOT has_arrived")
        resolved_dfs = [*resolved_dfs, materialized_df.where("has_arrived")]
        if not metrics["climbing"]:
            return union_all(resolved_dfs).drop("has_arrived")


def _compute_thread_positions(
    timeline_df: DataFrame, replies_df: DataFrame, temp_tables: TempTables
) -> DataFrame:
    """Compute each message's position in its conversation, keyed by ``row_id`` for joining back to its text."""
    threads = SkewAwareGroups.of(
        replies_df.drop("parent").join(
            _resolve_thread_roots(replies_df, temp_tables).hint("merge"), "node"
        ),
        "root",
    )
    numbered_df = threads.with_running_total("reply_no", ["depth", "node"]).frame
    return project(
        timeline_df.join(numbered_df.hint("merge"), "node", "left"),
        "row_id",
        thread="coalesce(root, node)",
        conversation_id="if(root IS NULL, message_id, root_id)",
        position="1 + coalesce(reply_no, 0)",
        message_id="message_id",
        reply_to="reply_to",
        quote_level="quote_level",
    )


def thread_messages(messages_df: DataFrame) -> DataFrame:
    """Link rows of ``message_id``, ``sent_at``, ``role`` and ``text`` into conversations using their ``>`` quotes.

    Returns one row per distinct message: ``conversation_id`` (the root message's id), ``position`` (1-based, ordered by
    reply depth and then time), ``message_id``, ``reply_to``, the ``quote_level`` of the match, ``role`` and ``content``
    with quotes removed. If the direct parent is missing, a nested quote links to an earlier ancestor. A message with no
    matching quotes starts a new conversation. ``thread`` is a numeric key that distinguishes conversations within one
    result, even with duplicate ids. Texts are shuffled once, after all links are resolved.

    ``sent_at`` may be any orderable type; nulls sort first, and ties are broken by id. Null text is treated as empty.
    Duplicate rows count as one message, other columns are ignored, and there is no limit on text or reply chain length.
    Empty input produces empty output.
    """
    parsed_df, metrics = materialize_with_metrics(
        _parse_messages(messages_df),
        rows="coalesce(sum(greatest(size(passages), 1)), 0)",
    )
    num_partitions = max(
        messages_df.sparkSession.sparkContext.defaultParallelism,
        get_task_count(parsed_df, metrics["rows"]),
    )
    with TempTables(messages_df.sparkSession) as temp_tables:
        timeline_df = temp_tables.stored(_build_timeline(parsed_df, num_partitions))
        replies_df = temp_tables.stored(
            _resolve_reply_parents(
                _find_quote_sources(timeline_df, num_partitions, temp_tables)
            )
        )
        positions_df = stored_table(
            _compute_thread_positions(timeline_df, replies_df, temp_tables)
        )
    return positions_df.join(
        project(parsed_df, "row_id", "role", "content").hint("merge"), "row_id"
    ).drop("row_id")


def format_chats(threaded_df: DataFrame, turns_per_part: int = 1000) -> DataFrame:
    """Aggregate the output of ``thread_messages`` into one row per conversation, with ``messages`` in reply order.

    Conversations longer than ``turns_per_part`` are split across rows, numbered by ``part`` starting at 1.
    """
    parts_df = with_columns(
        threaded_df, part=f"1 + (position - 1) div {turns_per_part}"
    )
    messages_expr = collect_ordered_expr(
        "struct(message_id, reply_to, role, content)", "position"
    )
    return aggregate_by(
        parts_df,
        ["thread", "conversation_id", "part"],
        turns="count(*)",
        messages=messages_expr,
    ).drop("thread")
