"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import product

import pytest

from pawledger.llm.conversations import (
    compute_repair_edits,
    build_repair_report,
    apply_repair_edits,
)
from pawledger.llm.plans import conversation_repairs
from pawledger.llm.turn_taking import (
    CLOSING_TRANSITIONS,
    BOUNDARY_TRANSITIONS,
    OPENING,
    get_turn_transitions,
)
from pawledger.llm.viterbi import Transition, SurvivorPaths
from pawledger.operators.frames import create_literal_df
from tests.llm.plain_repair import (
    find_min_cost_repair,
    find_turn_errors,
    sort_turns,
    reference_audit_report,
)
from tests.llm.support import generate_text, stored, add_conflicting_columns
from tests.support import to_multiset, collect_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = [
    "user",
    "assistant",
    "user",
    "assistant",
    "system",
    "tool",
    "agent",
    "User",
    "",
    None,
]


def turns(spark, rows):
    return add_conflicting_columns(
        create_literal_df(spark, TURN_SCHEMA, rows)
    ).repartition(3)


def group_by_conversation(rows):
    grouped = defaultdict(list)
    for conv_id, *turn in rows:
        grouped[conv_id].append(turn)
    return grouped


def run_streaming_audit(role_error_pairs):
    """Return the audit string for turns given as (role, error) pairs, and the peak number of unresolved nodes."""
    search, labels, peak_nodes = SurvivorPaths(OPENING, BOUNDARY_TRANSITIONS), [], 0
    for step in [
        *(get_turn_transitions(*pair) for pair in role_error_pairs),
        CLOSING_TRANSITIONS,
    ]:
        labels += search.advance(step)
        peak_nodes = max(peak_nodes, search.unresolved)
    assert search.unresolved == 0
    return "".join(edit.action for label in labels for edit in label), peak_nodes


def test_viterbi_finds_lexicographically_smallest_min_cost_path():
    rng = random.Random(1)
    for _ in range(200):
        steps = [
            {
                state: [
                    Transition(*fields)
                    for fields in zip(
                        rng.sample("xyz", 3), rng.choices([0, 1], k=3), range(3)
                    )
                ]
                for state in range(3)
            }
            for _ in range(5)
        ]
        paths = [(0, [], 0)]
        for step in steps:
            paths = [
                (total + cost, [*prefix, label], dst)
                for total, prefix, src in paths
                for label, cost, dst in step[src]
            ]
        search = SurvivorPaths(0, {})
        labels = [
            label for step in steps for label in search.advance(step)
        ] + search.finish(2)
        assert (search.costs()[2], labels, 2) == min(
            path for path in paths if path[2] == 2
        )


def test_all_short_conversations_match_reference_repair():
    turn_types = [
        *product(["system", "user", "assistant", "tool"], ["{}.", "{} cut"]),
        ("user", ""),
    ]
    for length in range(5):
        for conversation in product(turn_types, repeat=length):
            rows = [
                (index, role, text.format(index))
                for index, (role, text) in enumerate(conversation)
            ]
            role_error_pairs = [
                (role, error)
                for (_, role, _), error in zip(rows, find_turn_errors(rows))
            ]
            assert (
                run_streaming_audit(role_error_pairs)[0]
                == find_min_cost_repair(rows)[1]
            ), rows


def test_memory_does_not_grow_with_conversation_length():
    rng = random.Random(2)
    errors = [None] * 17 + ["blank", "duplicate", "truncated"]
    roles = [role for role in ["user", "assistant"] * 10_000 if rng.random() > 0.05]
    assert (
        run_streaming_audit(
            [("system", None), *((role, rng.choice(errors)) for role in roles)]
        )[1]
        < 40
    )


def test_tie_breaking_can_be_deferred_until_last_turn():
    assert run_streaming_audit([("tool", None)] * 5000)[0] == "R" * 5000
    assert run_streaming_audit([("tool", None)] * 5001)[0] == "D" + "R" * 5000


def test_reports_and_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi! \n"),
        (1, 5, "user", " "),
        (1, 6, "user", "And then"),
    ]
    edits = compute_repair_edits(turns(spark, rows))
    repaired = ["system:Be brief.", "user:Hello?", "assistant:Hi! \n"]
    digest = hashlib.sha256("\n".join(repaired).encode()).hexdigest()
    assert collect_tuples(build_repair_report(edits)) == [
        (1, 2, 1, 1, 1, 4, 15, "KKDRDD", digest)
    ]
    assert sorted(collect_tuples(apply_repair_edits(edits))) == [
        (1, index, *line.split(":")) for index, line in enumerate(repaired)
    ]


@pytest.mark.parametrize("segment_turns", [1, 7, 10_000])
def test_edge_cases_match_reference_for_any_segment_size(spark, segment_turns):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \t\x0b",
        "Yes.",
        "Yes.",
        "no",
        "Ünï 🙂?\n",
        "\xa0",
        *(f"{n}!" for n in range(40)),
    ]
    conv_ids = [None, *[7] * 30, *range(60)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice([None, *range(-2, 30)]),
            rng.choice(ROLES),
            rng.choice(texts),
        )
        for _ in range(700)
    ]
    rows += [
        (100, 0, "user", generate_text(1, 200_000)),
        *[(101, None, "user", "Again.")] * 30,
    ]
    rows += [(102, index, "tool", f"{index}.") for index in range(41)]
    edits = compute_repair_edits(turns(spark, rows), segment_turns)
    grouped = group_by_conversation(rows)
    assert to_multiset(build_repair_report(edits)) == to_multiset(
        (conv_id, *reference_audit_report(conv_turns))
        for conv_id, conv_turns in grouped.items()
    )
    repaired = {
        conv_id: find_min_cost_repair(sort_turns(conv_turns))[2]
        for conv_id, conv_turns in grouped.items()
    }
    expected = [
        (conv_id, index, *turn)
        for conv_id, conv_turns in repaired.items()
        for index, turn in enumerate(conv_turns)
    ]
    assert to_multiset(apply_repair_edits(edits)) == to_multiset(expected)


def test_sample_data_matches_reference(spark, sample_dir):
    grouped = group_by_conversation(stored(sample_dir, "conversations"))
    assert to_multiset(conversation_repairs(spark, sample_dir)) == to_multiset(
        (key, *reference_audit_report(grouped[key])) for key in grouped
    )


def test_repair_uses_single_shuffle(spark):
    edits = compute_repair_edits(
        create_literal_df(spark, TURN_SCHEMA, [(1, 0, "user", "Hello?")])
    )
    assert edits._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_empty_input(spark):
    edits = compute_repair_edits(turns(spark, []))
    known_conversations = turns(spark, [(5, 0, "user", "Lost.")] * 2)
    assert (
        collect_tuples(build_repair_report(edits))
        == collect_tuples(apply_repair_edits(edits))
        == []
    )
    assert collect_tuples(build_repair_report(edits, known_conversations)) == [
        (5, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    ]
