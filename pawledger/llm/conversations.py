"""Repair conversation structure with minimum-cost edits, using the cost model in :mod:`turn_taking`.

Turns are sorted within each conversation and streamed through :class:`SurvivorPaths`, so a task buffers only
the turns whose edits are still pending. Long conversations are split into *segments* that run in separate
tasks. The cost between every pair of states is computed for each segment, a Viterbi search over those costs
resolves the boundary states, and each segment is then repaired between its entry and exit states.
Results do not depend on where the segments are split.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Iterator
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    right,
    row_number,
    rtrim,
    sha2,
    struct,
    when,
)

from pawledger.functions.text import WHITESPACE
from pawledger.llm.corpus import sanitize_text
from pawledger.llm.prefix_sums import with_row_index
from pawledger.llm.sorted_groups import flat_map_sorted_groups
from pawledger.llm.turn_taking import (
    BLANK,
    CLOSED,
    CLOSING_TRANSITIONS,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    KEEP,
    LEGAL_PAIRS,
    BOUNDARY_TRANSITIONS,
    OPENING,
    STATES,
    TRUNCATED,
    Edit,
    get_turn_transitions,
)
from pawledger.llm.viterbi import Transition, SurvivorPaths
from pawledger.operators.frames import union_by_name
from pawledger.operators.skew import with_group_aggregates
from pawledger.session import materialize_to_parquet

MAX_SEGMENT_TURNS = 10_000

_SORT_COLUMNS = ["turn", "role", "text"]
_SEGMENT_KEY = ["conv_id", "first_place"]
_EDIT_SCHEMA = "step long, edit string, turn long, role string, repaired_role string, text string, fault string, cost long"
_SEGMENT_COSTS_SCHEMA = (
    "moves array<struct<entry: int, place: int, cost: long, exit: int>>"
)
_REPORT_SCHEMA = """gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
    audit string, repaired_sha256 string"""


def compute_repair_edits(
    turns: DataFrame, segment_turns: int = MAX_SEGMENT_TURNS
) -> DataFrame:
    """Compute the minimum-cost repair of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per turn and per insertion, with ``conv_id``, the sort key ``step``, the ``edit`` and its
    ``cost``, the turn's ``turn``, ``role``, ``text`` and first ``fault``, and its ``repaired_role``. A turn is blank
    if it has no words, a duplicate if an earlier turn has the same role and text, and truncated unless it ends
    in ``.``, ``!`` or ``?``. Blank and duplicate turns are always deleted.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Null text is treated as empty,
    a null role must be changed, and turns with a null ``conv_id`` form one conversation. Among identical rows,
    all but one are duplicates. Extra columns are ignored, and empty input returns no rows. A task buffers at most
    ``segment_turns`` full texts, and usually only two or three.
    """
    turns_df = turns.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        make_valid_utf8(col("role").cast("string")).alias("role"),
        sanitize_text().alias("text"),
        struct("conv_id").alias("conversation"),
    )
    long_convs_df = materialize_to_parquet(
        turns_df.groupBy("conversation").count().filter(col("count") > segment_turns)
    )
    if long_convs_df.isEmpty():
        return _repair_segments(_build_single_segments(turns_df))
    unsplit_df = _build_single_segments(
        turns_df.join(long_convs_df, "conversation", "anti")
    )
    return _repair_segments(unsplit_df).union(
        _repair_segments(
            _split_into_segments(
                turns_df.join(long_convs_df, "conversation", "semi"), segment_turns
            )
        )
    )


def apply_repair_edits(edits: DataFrame) -> DataFrame:
    """Apply the edits from :func:`compute_repair_edits` and renumber turns from 0. Inserted turns have empty text."""
    retained_df = edits.filter(col("edit") != DELETE).withColumn(
        "conversation", struct("conv_id")
    )
    indexed_df = with_row_index(
        retained_df.select("conversation", "step", "repaired_role", "text"),
        ["step"],
        ["conversation"],
    )
    return indexed_df.selectExpr(
        "conversation.conv_id", "place AS turn", "repaired_role AS role", "text"
    )


def build_repair_report(
    edits: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Summarize the faults, cost and result of :func:`compute_repair_edits`, with one row per conversation.

    ``gaps`` counts missing turn numbers, ``illegal`` counts adjacent turns with an invalid role transition, and
    each fault column counts the turns with that fault. ``audit`` concatenates the edit codes, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. A ``conv_id`` that appears only in
    ``conversations`` is reported as an empty conversation with no faults.

    SHA-256 cannot be merged from partial results, so each conversation is streamed turn by turn through one task.
    """
    if conversations is not None:
        edits = union_by_name([edits, conversations.select("conv_id").distinct()])
    return flat_map_sorted_groups(
        edits.repartition("conv_id"),
        ["conv_id"],
        ["step"],
        _summarize_edits,
        _REPORT_SCHEMA,
    )


def _classify_fault(is_duplicate: Column) -> Column:
    last_char = right(rtrim("text", lit(WHITESPACE)), lit(1))
    return (
        when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )


def _build_single_segments(turns_df: DataFrame) -> DataFrame:
    """Treat each conversation as a single segment. Duplicate detection reuses the same shuffle."""
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    boundary_cols = {
        "first_place": lit(0).cast("long"),
        "entry": lit(OPENING),
        "exit": lit(CLOSED),
    }
    return (
        turns_df.drop("conversation")
        .repartition("conv_id")
        .withColumns({"said_before": is_duplicate} | boundary_cols)
    )


def _split_into_segments(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Split conversations into segments and attach the entry and exit states of the minimum-cost repair."""
    position = col("place")
    indexed_df = with_row_index(turns_df, _SORT_COLUMNS, ["conversation"])
    keyed_df = indexed_df.withColumn(
        "said", struct("conv_id", "role", sha2("text", 256))
    )
    segments = materialize_to_parquet(
        with_group_aggregates(
            keyed_df, "said", "place", F.min(position).alias("first_said")
        )
        .withColumns(
            {
                "said_before": position > col("first_said"),
                "first_place": position - position % segment_turns,
            }
        )
        .select(*_SEGMENT_KEY, *_SORT_COLUMNS, "place", "said_before")
    )
    faults_df = segments.select(
        *_SEGMENT_KEY,
        "place",
        "role",
        _classify_fault(col("said_before")).alias("fault"),
    )
    costs_df = flat_map_sorted_groups(
        faults_df.repartition(*_SEGMENT_KEY),
        _SEGMENT_KEY,
        ["place"],
        _compute_segment_costs,
        _SEGMENT_COSTS_SCHEMA,
    )
    boundaries_df = flat_map_sorted_groups(
        costs_df.repartition("conv_id"),
        ["conv_id"],
        ["first_place"],
        _resolve_boundary_states,
        "first_place long, entry int, exit int",
    )
    join_key = struct(*_SEGMENT_KEY).alias("segment")
    return (
        segments.select("*", join_key)
        .join(boundaries_df.select(join_key, "entry", "exit"), "segment")
        .repartition("segment")
    )


def _repair_segments(segments: DataFrame) -> DataFrame:
    fault = _classify_fault(col("said_before")).alias("fault")
    turns_df = segments.select(
        *_SEGMENT_KEY, "entry", "exit", *_SORT_COLUMNS, "said_before", fault
    )
    return flat_map_sorted_groups(
        turns_df,
        _SEGMENT_KEY,
        [*_SORT_COLUMNS, "said_before"],
        _repair_segment,
        _EDIT_SCHEMA,
    ).drop("first_place")


def _compute_segment_costs(turns: Iterator) -> Iterator[tuple]:
    searches = {
        entry_state: SurvivorPaths(entry_state, BOUNDARY_TRANSITIONS)
        for entry_state in STATES
    }
    for turn in turns:
        for search in searches.values():
            search.advance(get_turn_transitions(turn.role, turn.fault))
    transitions = [
        (entry_state, rank, cost, exit_state)
        for entry_state, search in searches.items()
        for rank, (exit_state, cost) in enumerate(search.costs().items())
    ]
    yield (transitions,)


def _resolve_boundary_states(segments: Iterator) -> Iterator[tuple]:
    """Yield each segment's entry and exit states, treating the segment as one Viterbi step.

    A transition's rank among those with the same entry state represents its entire edit sequence.
    """

    def iter_best_path() -> Iterator[tuple]:
        search = SurvivorPaths(OPENING, BOUNDARY_TRANSITIONS)
        for segment in segments:
            transitions = {state: [] for state in STATES}
            for entry_state, rank, cost, exit_state in (
                transition.values() for transition in segment.moves
            ):
                transitions[entry_state].append(
                    Transition(
                        (rank, segment.first_place, entry_state), cost, exit_state
                    )
                )
            yield from search.advance(transitions)
        closing_transitions = {
            state: [transition._replace(label=(0, None, CLOSED))]
            for state, (transition,) in CLOSING_TRANSITIONS.items()
        }
        yield from search.advance(closing_transitions)

    for (_, segment_start, entry_state), (_, _, exit_state) in pairwise(
        iter_best_path()
    ):
        yield segment_start, entry_state, exit_state


def _repair_segment(turns: Iterator) -> Iterator[tuple]:
    first_turn = next(turns)
    pending_turns = deque()

    def iter_resolved_edits() -> Iterator[tuple[Edit, ...]]:
        search = SurvivorPaths(first_turn.entry, BOUNDARY_TRANSITIONS)
        for turn in chain([first_turn], turns):
            pending_turns.append(turn)
            yield from search.advance(get_turn_transitions(turn.role, turn.fault))
        yield from (
            search.advance(CLOSING_TRANSITIONS)
            if first_turn.exit == CLOSED
            else search.finish(first_turn.exit)
        )

    # A transition has at most two edits, so reserving two steps per position avoids counting earlier segments' edits.
    for position, edits in enumerate(iter_resolved_edits(), first_turn.first_place):
        for step, (action, cost, role) in enumerate(edits, 2 * position):
            if action == INSERT:
                yield step, action, None, None, role, "", None, cost
            else:
                turn = pending_turns.popleft()
                role = turn.role if action == KEEP else role
                yield step, action, turn.turn, turn.role, role, turn.text, turn.fault, cost


def _summarize_edits(edits: Iterator) -> Iterator[tuple]:
    counts = Counter()
    edit_codes = bytearray()
    digest = hashlib.sha256()
    separator = ""
    previous = None
    for edit in (row for row in edits if row.edit):
        edit_codes += edit.edit.encode()
        counts["cost"] += edit.cost
        if edit.edit != DELETE:
            digest.update(f"{separator}{edit.repaired_role}:{edit.text}".encode())
            separator = "\n"
        if edit.edit != INSERT:
            counts[edit.fault] += 1
            if previous:
                counts["illegal"] += (previous.role or "")[:1] + (edit.role or "")[
                    :1
                ] not in LEGAL_PAIRS
                counts["gaps"] += (
                    0
                    if previous.turn is None
                    else max(edit.turn - previous.turn - 1, 0)
                )
            previous = edit
    yield *(
        counts[name] for name in ("gaps", *FAULTS, "illegal", "cost")
    ), edit_codes.decode(), digest.hexdigest()
