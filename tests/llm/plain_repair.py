"""Pure-Python reference implementation of conversation repair, using uniform-cost search over edit sequences."""

import hashlib
import heapq
import re
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"


def find_turn_errors(turns):
    errors = []
    for index, (_, role, text) in enumerate(turns):
        if not text.strip(WHITESPACE):
            errors.append("blank")
        elif (role, text) in [previous[1:] for previous in turns[:index]]:
            errors.append("duplicate")
        else:
            errors.append(None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated")
    return errors


def find_min_cost_repair(turns):
    """Return the cost, audit string and repaired turns of the first complete, valid repair in order of cost."""
    errors = find_turn_errors(turns)
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, index, repaired = heapq.heappop(queue)
        role_initials = "".join(role[0] for role, _ in repaired)
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (index, role_initials[-1:]) in visited
        ):
            continue
        visited.add((index, role_initials[-1:]))
        candidates = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            (_, original_role, text), penalty = turns[index], 3 * (
                errors[index] == "truncated"
            )
            candidates.append((4, "D", 1, []))
            if errors[index] in (None, "truncated"):
                candidates += [
                    (3 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
                candidates += (
                    [(penalty, "K", 1, [(original_role, text)])]
                    if original_role
                    else []
                )
        for edit_cost, action, consumed, emitted in candidates:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + action,
                    index + consumed,
                    (*repaired, *emitted),
                ),
            )


def sort_turns(turns):
    normalized = [(turn, role, text or "") for turn, role, text in turns]
    return sorted(
        normalized, key=lambda row: [(value is not None, value) for value in row]
    )


def reference_audit_report(turns):
    turns = sort_turns(turns)
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    errors = find_turn_errors(turns)
    role_pairs = [
        (previous[1] or "?")[0] + (current[1] or "?")[0]
        for previous, current in pairwise(turns)
    ]
    cost, audit, repaired = find_min_cost_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(errors.count, ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in role_pairs),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
