"""Tests for threading conversations from quoted replies. All messages are synthetic."""

import random
import textwrap
from collections import Counter
from itertools import groupby

import pytest

from rxassay.llm.quotations import format_chats, thread_messages
from rxassay.sources.scratch import checkpoint
from tests.llm.corpus import (
    make_documents_df,
    make_lines,
    make_sentence,
    with_conflicting_columns,
)
from tests.support import TINY_LIMITS, get_query_plan, settings

MESSAGE_DDL = "message_id bigint, sent_at int, role string, text string"
QUESTION = make_sentence("question", 30)
LIST = make_lines("list", 4)


def quote(text, level=1):
    return "\n".join("> " * level + line for line in text.split("\n"))


@pytest.fixture(scope="module")
def threaded(spark):
    texts = {
        1: QUESTION,
        2: f"On Monday, Kim wrote:\r\n\r\n{quote(textwrap.fill(QUESTION.replace('a', 'A'), 40))}\n\nWrapped again.",
        3: f"Above.\n>Wrapped again.\n> Kim wrote:\n>>{QUESTION}\nBelow.",
        4: f"{quote('An answer that was lost.')}\n{quote(QUESTION, 2)}\nTo a lost one.",
        5: "\n".join(LIST),
        6: f"{quote(LIST[2])}\nJust this line.",
        7: f"{quote('Said only later.')}\nToo early.",
        8: "Said only later.",
        9: f"Myself.\n{quote('Myself.')}",
        10: None,
        11: "\n\n".join(make_lines("long", 5000)),
        12: f"{'>' * 5000} deep\n{quote(make_lines('long', 5000)[-1])}",
    }
    rows = [
        *((i, i, "user", text) for i, text in texts.items()),
        (3, 3, "user", texts[3]),
        (None, None, None, ""),
    ]
    result = thread_messages(
        with_conflicting_columns(
            make_documents_df(spark, rows, MESSAGE_DDL), "content", "parent"
        )
    )
    assert "Python" not in get_query_plan(result)
    return checkpoint(result)


def test_links_replies_and_strips_quotes_from_content(threaded):
    result = threaded.collect()
    assert len(result) == 13
    assert {
        row.message_id: (*row[1:3], row.reply_to, row.quote_level, row.content)
        for row in result
    } == {
        1: (1, 1, None, None, QUESTION),
        2: (1, 2, 1, 1, "Wrapped again."),
        4: (1, 3, 1, 2, "To a lost one."),
        3: (1, 4, 2, 1, "Above.\nBelow."),
        5: (5, 1, None, None, "\n".join(LIST)),
        6: (5, 2, 5, 1, "Just this line."),
        7: (7, 1, None, None, "Too early."),
        8: (8, 1, None, None, "Said only later."),
        9: (9, 1, None, None, "Myself."),
        10: (10, 1, None, None, ""),
        11: (11, 1, None, None, "\n\n".join(make_lines("long", 5000))),
        12: (11, 2, 11, 1, ""),
        None: (None, 1, None, None, ""),
    }


def test_format_chats_limits_turns_per_part(threaded):
    parts = (
        format_chats(threaded, turns_per_part=3)
        .where("conversation_id = 1")
        .orderBy("part")
        .collect()
    )
    assert [[message.message_id for message in part.messages] for part in parts] == [
        [1, 2, 4],
        [3],
    ]


def test_rebuilds_threads_with_long_chain_high_fanout_and_repeated_greeting(spark):
    rng, parents, bodies = random.Random(0), {}, {}
    for i in range(400):
        is_greeting = i >= 200 and i % 2 == 0
        parents[i] = (
            None
            if is_greeting or not i
            else i - 1 if i < 20 or i >= 200 else rng.choice((3, i - 9))
        )
        bodies[i] = "Hello!" if is_greeting else make_sentence(i)
    quotes = {
        i: "" if parent is None else f"\n{quote(bodies[parent])}"
        for i, parent in parents.items()
    }
    rows = [(-i, i, "user", bodies[i] + quotes[i]) for i in parents]
    with settings(spark, TINY_LIMITS):
        result = {
            -row.message_id: row
            for row in thread_messages(
                make_documents_df(spark, rows, MESSAGE_DDL)
            ).collect()
        }
    for i, parent in parents.items():
        if parent is None:
            assert (
                result[i].conversation_id,
                result[i].position,
                result[i].reply_to,
            ) == (-i, 1, None)
        else:
            assert (result[i].conversation_id, result[i].reply_to) == (
                result[parent].conversation_id,
                -parent,
            )
            assert result[i].position > result[parent].position
    assert sorted(result[i].position for i in range(200)) == list(range(1, 201))


def reference_paragraphs(text):
    """Yield each paragraph's quote level and a map of its matchable passages to their priority (0 is tried first)."""
    normalized = ("".join(line.lower().split()) for line in text.split("\n"))
    parsed = (
        (len(line) - len(line.lstrip(">")), line.lstrip(">")) for line in normalized
    )
    for (level, has_text), group in groupby(
        parsed, lambda line: (line[0], bool(line[1]))
    ):
        if has_text:
            lines = [line for _, line in group]
            longest = max(lines, key=lambda line: (len(line), line))
            yield level, {
                line: 2 if len(line) < 20 else int(line != longest) for line in lines
            } | {"".join(lines): 0}


def reference_parent_links(texts):
    """Yield the quote level and parent of each message, found by brute-force search of all earlier messages."""
    history = []
    for text in texts:
        scores, paragraphs = Counter(), list(reference_paragraphs(text))
        for level, priorities in (
            paragraph for paragraph in paragraphs if paragraph[0]
        ):
            latest = {
                passage: i
                for i, passages in enumerate(history)
                for passage in passages & priorities.keys()
            }
            for passage, parent in latest.items():
                if priorities[passage] == min(map(priorities.get, latest)):
                    scores[level, parent] += len(passage)
        yield max(
            scores,
            key=lambda link: (-link[0], scores[link], link[1]),
            default=(None, None),
        )
        history.append(
            {
                passage
                for level, priorities in paragraphs
                if not level
                for passage in priorities
            }
        )


def test_random_quote_links_match_reference(spark):
    rng = random.Random(1)
    pool = [make_sentence(i, 1 + i % 6) for i in range(400)] + [""] * 60
    texts = [
        "\n".join(
            quote(rng.choice(pool), rng.choice((0, 0, 1, 1, 2)))
            for _ in range(1 + i % 9)
        )
        for i in range(500)
    ]
    expected = []
    for i, (level, parent) in enumerate(reference_parent_links(texts)):
        expected.append(
            (i, level, parent, i if parent is None else expected[parent][3])
        )
    result = thread_messages(
        make_documents_df(
            spark, [(i, i, "user", text) for i, text in enumerate(texts)], MESSAGE_DDL
        )
    )
    assert (
        sorted(
            result.select(
                "message_id", "quote_level", "reply_to", "conversation_id"
            ).collect()
        )
        == expected
    )
    assert 200 < sum(parent is not None for _, _, parent, _ in expected) < 450


def test_orders_messages_with_string_ids_and_fractional_or_tied_timestamps(spark):
    rows = [
        (None, -0.5, "user", "First."),
        ("a", 0.25, "assistant", f"Second.\n{quote('First.')}"),
        ("b", 0.25, "user", f"Third.\n{quote('Second.')}"),
        ("a", 7.5, "assistant", f"Fourth.\n{quote('Third.')}"),
        ("a", 9.0, "user", "Unrelated."),
    ]
    messages_df = make_documents_df(
        spark, rows * 2, "message_id string, sent_at double, role string, text string"
    )
    result = thread_messages(messages_df).orderBy("thread", "position").collect()
    assert [
        (row.conversation_id, row.position, row.reply_to, row.content) for row in result
    ] == [
        (None, 1, None, "First."),
        (None, 2, None, "Second."),
        (None, 3, "a", "Third."),
        (None, 4, "b", "Fourth."),
        ("a", 1, None, "Unrelated."),
    ]


def test_quote_level_ignores_whitespace_between_markers(spark):
    rows = [
        (1, 1, "user", "Is 3 > 2?"),
        (
            2,
            2,
            "assistant",
            "\u00a0>\t>\u00a0is 3\u00a0>\u20032?\r\n\u3000Yes: 3 > 2.\r\n",
        ),
    ]
    result = (
        thread_messages(make_documents_df(spark, rows, MESSAGE_DDL))
        .orderBy("position")
        .collect()
    )
    assert [(row.reply_to, row.quote_level, row.content) for row in result] == [
        (None, None, "Is 3 > 2?"),
        (1, 2, "Yes: 3 > 2."),
    ]


def test_falls_back_to_other_lines_only_when_full_text_and_longest_line_are_unmatched(
    spark,
):
    longest = make_sentence("longest", 40)
    other_lines = make_lines("others", 2)
    texts = [
        QUESTION,
        "\n".join([LIST[0], longest, LIST[1], quote(QUESTION)]),
        quote(f"{LIST[0]}\n{longest[:150]} [...]"),
        quote(f"{longest[:150]}\n{LIST[1]}\n{quote(QUESTION)}"),
        "\n".join(other_lines),
        "\n".join([*other_lines, "And more."]),
        quote("\n".join(other_lines)),
    ]
    rows = [(i, i, "user", text) for i, text in enumerate(texts)]
    result = (
        thread_messages(make_documents_df(spark, rows, MESSAGE_DDL))
        .orderBy("message_id")
        .collect()
    )
    assert [row.reply_to for row in result] == [None, 0, 1, 1, None, None, 4]


def test_falls_back_to_short_lines_and_treats_escaped_markers_as_content(spark):
    texts = [
        "Hello Sam,\nIs Friday okay?",
        "> Is Friday okay?\nTry this:\n \\>>> print(1)\n\\\\> 1",
    ]
    result = thread_messages(
        make_documents_df(
            spark, [(i, i, "user", text) for i, text in enumerate(texts)], MESSAGE_DDL
        )
    )
    reply = result.where("message_id = 1").first()
    assert (reply.reply_to, reply.content) == (0, "Try this:\n >>> print(1)\n\\> 1")


def test_empty_input_returns_no_chats(spark):
    assert (
        format_chats(
            thread_messages(make_documents_df(spark, [], MESSAGE_DDL))
        ).collect()
        == []
    )
