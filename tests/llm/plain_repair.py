"""Reference conversation repair: search edits against a role regex, without a state machine or divide and conquer."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

import regex

VALID_ROLE_SEQUENCE = regex.compile("(s?(ua)+)?")


def find_violations(turns):
    seen = set()
    for role, text in turns:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace or (role, text) in seen:
            yield "duplicate" if non_whitespace else "blank"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(turns, rerole=3, delete=4, insert=3, truncated=3):
    """Return the cost, audit string and repaired turns. Edit scripts are expanded in (cost, audit) order."""
    violations = list(find_violations(turns))
    heap = [(0, "", 0, ())]
    best_audits = {}
    while True:
        cost, audit, position, repaired = heapq.heappop(heap)
        role_sequence = "".join(role[:1] or "?" for role, _ in repaired)
        match = VALID_ROLE_SEQUENCE.fullmatch(role_sequence, partial=True)
        if (
            not match
            or best_audits.setdefault((position, role_sequence[-3:]), audit) != audit
        ):
            continue
        if position == len(turns) and not match.partial:
            return cost, audit, list(repaired)
        candidates = [(insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            candidates.append((delete, "D", 1, []))
            if violations[position] in (None, "truncated"):
                penalty = truncated * bool(violations[position])
                candidates.append((penalty, "K", 1, [turns[position]]))
                candidates += [
                    (penalty + rerole, "R", 1, [(role, turns[position][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, consumed, emitted in candidates:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + consumed,
                    (*repaired, *emitted),
                ),
            )


def group_ordered_turns(rows):
    """Group rows by conversation ID into sorted lists of (turn, role, text)."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            conv_rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, conv_rows in conversations.items()
    }


def report(rows):
    turn_numbers = {row[0] for row in rows} - {None}
    turns = [row[1:] for row in rows]
    violations, (cost, audit, repaired) = list(
        find_violations(turns)
    ), find_min_cost_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(violations.count, ("blank", "duplicate", "truncated")),
        sum(
            previous[0][:1] + current[0][:1] not in ("su", "ua", "au")
            for previous, current in pairwise(turns)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
