"""Find the minimum-cost edits that make a conversation's roles alternate, using Hirschberg's algorithm (CACM 1975).

A valid conversation is either empty or an optional system turn followed by user/assistant pairs, as recognised by a
four-state automaton. Edits are encoded by their initials (Delete, Insert, Keep, Rerole), and a repair's sequence of
initials is its audit string. Ties on cost are broken by choosing the lexicographically smallest audit string.

The algorithm operates on steps. A step is a transition table that maps each source state to the cost of each target
state, listed in audit string order. A single turn is a step, and consecutive steps compose into one, which allows a
long conversation to be split across tasks.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# Each turn is encoded as one character: its role's initial ("o" for any other role), uppercased if the turn is
# truncated, or UNUSABLE. The END sentinel follows the last turn and transitions back to START.
INITIALS, UNUSABLE, END = "suao", "x", "$"

Step = Sequence[dict[int, int]]
# An edit's operation code and the role it assigns, if any.
Edit = tuple[str, str | None]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, and ``truncated`` is added for each truncated turn not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


def _next_role_and_state(state: int) -> tuple[str, int]:
    """Return the next expected role and the state it transitions to."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _enumerate_transitions(
    turn_code: str, state: int, costs: EditCosts
) -> Iterator[tuple[tuple[Edit, ...], int, int]]:
    """Yield (edits, cost, next state) for each way to consume a turn. A third consecutive insert would form a cycle."""
    inserts: tuple[Edit, ...] = ()
    while len(inserts) <= 2:
        base_cost, (role, next_state) = len(
            inserts
        ) * costs.insert, _next_role_and_state(state)
        if turn_code != END:
            yield (*inserts, ("D", None)), base_cost + costs.delete, state
        elif state in (START, AFTER_ASSISTANT):
            yield inserts, base_cost, START
        if turn_code not in (UNUSABLE, END):
            base_cost += costs.truncated * turn_code.isupper()
            yield (*inserts, ("R", role)), base_cost + costs.rerole, next_state
            if turn_code.lower() == role[0]:
                yield (*inserts, ("K", None)), base_cost, next_state
            elif turn_code.lower() == "s" and state == START:
                yield (("K", None),), base_cost, AFTER_SYSTEM
        inserts = (*inserts, ("I", role))
        state = next_state


def _relax_state(best_costs: dict[int, int], state: int, cost: int) -> bool:
    """Update a state's cost if it improves. Candidates arrive in audit string order, which reinsertion preserves."""
    if cost >= best_costs.get(state, math.inf):
        return False
    best_costs.pop(state, None)
    best_costs[state] = cost
    return True


def forward_costs(steps: Sequence[Step], start_state: int) -> dict[int, int]:
    """Return the minimum cost of each state after ``steps``, ordered by the smallest audit string that achieves it.

    Audit strings over the same turns are never prefixes of each other, so appending edits preserves their order.
    """
    best_costs = {start_state: 0}
    for step in steps:
        previous_costs, best_costs = best_costs, {}
        for state, path_cost in previous_costs.items():
            for next_state, cost in step[state].items():
                _relax_state(best_costs, next_state, path_cost + cost)
    return best_costs


def backward_costs(steps: Sequence[Step], end_state: int) -> list[float]:
    """Return the minimum cost of reaching ``end_state`` through ``steps`` from each starting state."""
    remaining_costs = [0 if state == end_state else math.inf for state in STATES]
    for step in reversed(steps):
        remaining_costs = [
            min(
                cost + remaining_costs[next_state]
                for next_state, cost in transitions.items()
            )
            for transitions in step
        ]
    return remaining_costs


def best_path_transitions(
    steps: Sequence[Step], start_state: int, end_state: int
) -> Iterator[tuple[int, int]]:
    """Yield the source and target state of each step on the optimal path, without storing a DP or backpointer table."""
    if len(steps) == 1:
        yield start_state, end_state
        return
    first_half = steps[: len(steps) // 2]
    second_half = steps[len(steps) // 2 :]
    prefix_costs = forward_costs(first_half, start_state)
    suffix_costs = backward_costs(second_half, end_state)
    mid_state = min(
        prefix_costs, key=lambda state: prefix_costs[state] + suffix_costs[state]
    )
    yield from best_path_transitions(first_half, start_state, mid_state)
    yield from best_path_transitions(second_half, mid_state, end_state)


class RoleEditor:
    """Precomputed transition tables for every turn code under the given costs, with the edits for each transition."""

    def __init__(self, costs: EditCosts):
        self._steps: dict[str, Step] = {}
        self._edits: dict[tuple[str, int, int], tuple[Edit, ...]] = {}
        for turn_code in INITIALS + INITIALS.upper() + UNUSABLE + END:
            self._steps[turn_code] = [{} for _ in STATES]
            for state in STATES:
                for edits, cost, next_state in sorted(
                    _enumerate_transitions(turn_code, state, costs)
                ):
                    if _relax_state(self._steps[turn_code][state], next_state, cost):
                        self._edits[turn_code, state, next_state] = edits

    def steps(self, turn_codes: str) -> list[Step]:
        return [self._steps[turn_code] for turn_code in turn_codes]

    def repair(
        self, turn_codes: str, start_state: int = START, end_state: int = START
    ) -> tuple[int, list[tuple]]:
        """Return the minimum cost and its edit script of (operation, new role, turn index). Inserts have no index."""
        total_cost, edit_script = 0, []
        for index, (state, next_state) in enumerate(
            best_path_transitions(self.steps(turn_codes), start_state, end_state)
        ):
            total_cost += self._steps[turn_codes[index]][state][next_state]
            edits = self._edits[turn_codes[index], state, next_state]
            edit_script += [
                (operation, role, None if operation == "I" else index)
                for operation, role in edits
            ]
        return total_cost, edit_script
