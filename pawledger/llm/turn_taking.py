"""State machine for valid conversation role sequences, with the edit costs of repairing invalid ones.

Roles are identified by their first letter. A valid conversation is either empty, or an optional system turn
followed by one or more user/assistant turn pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pawledger.llm.viterbi import Transition, TransitionTable

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# Ties between equal-cost repairs are broken by the alphabetical order of their edits.
DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATION_COST = 3

OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
CLOSED = len(STATES)

# Valid pairs of consecutive role initials.
LEGAL_PAIRS = ("su", "ua", "au")
_TRANSITIONS = {
    OPENING: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}

# Any continuation from OPENING or AFTER_SYSTEM also works from AFTER_ASSISTANT, at worst by deleting a system turn.
BOUNDARY_TRANSITIONS = {
    OPENING: (AFTER_ASSISTANT, EDIT_COSTS[DELETE]),
    AFTER_SYSTEM: (AFTER_ASSISTANT, 0),
}


class Edit(NamedTuple):
    """A single repair operation. ``role`` is the role assigned to the turn, or None if it is unchanged or deleted."""

    action: str
    cost: int
    role: str | None = None


def get_turn_transitions(role: str | None, fault: str | None) -> TransitionTable:
    """Return the transitions for one turn, each labelled with an optional insertion followed by the turn's edit."""
    return (
        _TURN_TRANSITIONS.get(((role or "")[:1], fault)) or _TURN_TRANSITIONS["", fault]
    )


def _get_expected_role(state: int) -> tuple[str, int]:
    """Return the role an edit may assign next and the resulting state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _candidate_turn_edits(
    state: int, role_initial: str, fault: str | None
) -> Iterator[tuple[Edit, int]]:
    yield Edit(DELETE, EDIT_COSTS[DELETE]), state
    if fault not in (BLANK, DUPLICATE):
        penalty = TRUNCATION_COST if fault == TRUNCATED else 0
        role, next_state = _get_expected_role(state)
        yield Edit(REROLE, EDIT_COSTS[REROLE] + penalty, role), next_state
        if role_initial in _TRANSITIONS[state]:
            yield Edit(KEEP, EDIT_COSTS[KEEP] + penalty), _TRANSITIONS[state][
                role_initial
            ]


def _best_turn_transitions(
    state: int, role_initial: str, fault: str | None
) -> list[Transition]:
    """Return the cheapest transition to each target state. One insertion suffices, as a second would undo it."""
    role, next_state = _get_expected_role(state)
    insertion = Edit(INSERT, EDIT_COSTS[INSERT], role)
    candidates = [
        Transition((edit,), edit.cost, target)
        for edit, target in _candidate_turn_edits(state, role_initial, fault)
    ]
    candidates += [
        Transition((insertion, edit), insertion.cost + edit.cost, target)
        for edit, target in _candidate_turn_edits(next_state, role_initial, fault)
    ]
    by_cost_desc = sorted(
        candidates,
        key=lambda transition: (transition.cost, transition.label),
        reverse=True,
    )
    return list({transition.target: transition for transition in by_cost_desc}.values())


def _closing_transition(state: int) -> Transition:
    edits = []
    while state not in (OPENING, AFTER_ASSISTANT):
        role, state = _get_expected_role(state)
        edits.append(Edit(INSERT, EDIT_COSTS[INSERT], role))
    return Transition(tuple(edits), sum(edit.cost for edit in edits), CLOSED)


_TURN_TRANSITIONS = {
    (initial, fault): {
        state: _best_turn_transitions(state, initial, fault) for state in STATES
    }
    for initial in ("s", "u", "a", "")
    for fault in (None, *FAULTS)
}

# Applied after the last turn to insert any turns needed to complete the conversation.
CLOSING_TRANSITIONS = {state: [_closing_transition(state)] for state in STATES}
