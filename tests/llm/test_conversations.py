import random
from dataclasses import asdict
from itertools import product

import pytest

from rxassay.llm.conversations import SEGMENT_BYTES, ConversationRepair
from rxassay.llm.role_edits import END, EditCosts, RoleEditor
from tests.llm import plain_repair
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import TINY_LIMITS, get_query_plan, settings

TURN_DDL = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def make_turns(turn_codes):
    """Build a synthetic (role, text) turn for each turn type code."""
    return [
        (ROLES[code.lower()], "" if code == "x" else f"Turn {i}" + "." * code.islower())
        for i, code in enumerate(turn_codes)
    ]


def make_edge_case_turns(seed):
    """Generate synthetic conversations with gaps, ties, duplicates, nulls and unknown roles. One has a third of the rows."""
    rng, rows = random.Random(seed), []
    texts = [
        None,
        "",
        " \t\r\n",
        "Again.",
        "Again.",
        "cut off",
        "Done? \n",
        "\xa0",
        "é!",
    ]
    for conv_id, length in [
        (0, 150),
        (None, 20),
        *((i, rng.randint(1, 12)) for i in range(1, 45)),
    ]:
        for i in range(length):
            turn = rng.choice([i, i, i, i + 3, None])
            role = rng.choice(
                [*[("user", "assistant")[i % 2]] * 6, "system", "usr", "User", "", None]
            )
            text = rng.choice([*texts, *[f"Line {i}."] * 15])
            rows += [(conv_id, turn, role, text)] * rng.choice([1] * 9 + [2])
    rows += [(50, 1, "user", "long " * 300_000 + "?"), (50, 2, "assistant", "Yes.")]
    return rows + [(51, 0, "user", "Hi.")] * 60


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(9, 9, 1, 2), EditCosts(0, 0, 2, 5)],
)
def test_repair_minimizes_cost_and_breaks_ties_by_audit_string(costs):
    editor, rng = RoleEditor(costs), random.Random(1)
    exhaustive_cases = (
        "".join(turn_codes)
        for length in range(4)
        for turn_codes in product("suaoSUAOx", repeat=length)
    )
    random_cases = (
        "".join(rng.choices("suuuaaaoUAx", k=rng.randint(4, 30))) for _ in range(60)
    )
    for turn_codes in (*exhaustive_cases, *random_cases):
        cost, script = editor.repair(turn_codes + END)
        expected = plain_repair.find_min_cost_repair(
            make_turns(turn_codes), **asdict(costs)
        )
        assert (cost, "".join(edit for edit, _, _ in script)) == expected[
            :2
        ], turn_codes


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)


@pytest.mark.parametrize(
    "segment_bytes, limits", [(10 * SEGMENT_BYTES, {}), (1500, {}), (800, TINY_LIMITS)]
)
def test_reports_and_turns_match_reference_for_any_segment_size(
    spark, segment_bytes, limits
):
    rows = make_edge_case_turns(segment_bytes)
    conversations = plain_repair.group_ordered_turns(rows)
    with settings(spark, limits):
        repair = ConversationRepair(
            make_documents_df(spark, rows, TURN_DDL), segment_bytes=segment_bytes
        )
        reports = repair.report().collect()
        turns = repair.repaired_turns().collect()
    assert {row[0]: row[1:] for row in reports} == {
        key: plain_repair.report(conv_rows) for key, conv_rows in conversations.items()
    }
    for conv_id, conv_rows in conversations.items():
        repaired = sorted(
            (row.place, row.role, row.text) for row in turns if row.conv_id == conv_id
        )
        assert [row[1:] for row in repaired] == plain_repair.find_min_cost_repair(
            [row[1:] for row in conv_rows]
        )[2]


def test_edits_preserve_input_columns_with_nulls_for_inserted_turns(spark):
    # Synthetic conversation with no assistant turns.
    rows = [
        (1, 0, "user", "Hi."),
        (1, 1, "user", "Hello!"),
        (1, 2, "user", "Hi."),
        (1, 3, "user", "Well?"),
    ]
    turns_df = make_documents_df(spark, rows, TURN_DDL).selectExpr(
        "*", "map(turn, role) AS `a.b`"
    )
    input_df = with_conflicting_columns(turns_df, "edit", "segment")
    edits = ConversationRepair(input_df).edits().orderBy("place").collect()
    assert [
        (row.conv_id, row.turn, row.edit, row.fault, row.role, row.text)
        for row in edits
    ] == [
        (1, 0, "K", None, "user", "Hi."),
        (1, None, "I", None, "assistant", ""),
        (1, 1, "K", None, "user", "Hello!"),
        (1, 2, "D", "duplicate", "user", "Hi."),
        (1, 3, "R", None, "assistant", "Well?"),
    ]
    assert all(
        [row[name] for row in edits] == ["extra", None, *["extra"] * 3]
        for name in (*CONFLICTING_COLUMNS, "segment")
    )
    assert edits[2]["a.b"] == {1: "user"}


def test_empty_input_returns_no_rows(spark):
    repair = ConversationRepair(make_documents_df(spark, [], TURN_DDL))
    assert repair.report().collect() == repair.edits().collect() == []


def test_short_conversations_are_shuffled_once(spark, data_root):
    turns_df = spark.read.parquet(f"{data_root}/sf0.001/conversations.parquet")
    assert (
        get_query_plan(ConversationRepair(turns_df).report()).count(") Exchange") == 1
    )


def test_gap_count_does_not_overflow_int(spark):
    # Synthetic turns numbered with the minimum and maximum 32-bit int values.
    rows = [(1, -(2**31), "user", "Hello?"), (1, 2**31 - 1, "assistant", "Hello.")]
    turns_df = make_documents_df(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    )
    assert ConversationRepair(turns_df).report().select("gaps", "audit").collect() == [
        (2**32 - 2, "KK")
    ]
