"""Streaming minimum-cost path decoding that emits results while the input sequence is still being read.

Based on Šrámek, Brejová and Vinař's on-line Viterbi algorithm (2007). Each state keeps one *survivor*, the best
path ending in that state. Survivors share their prefixes in a tree of back pointers, whose nodes are reference
counted and freed when unreferenced. The prefix common to all survivors is final, so it is emitted and discarded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """A weighted edge to a target state. Transitions from the same state must have distinct, comparable labels."""

    label: Any
    cost: int
    target: int


# The transitions available from each state at one step.
TransitionTable = Mapping[int, Sequence[Transition]]


class _Node:
    __slots__ = ("parent", "label", "children", "references")

    def __init__(self, parent: _Node | None, label: Any):
        self.parent = parent
        self.label = label
        self.children = []
        self.references = 1
        if parent:
            parent.children.append(self)
            parent.references += 1


class SurvivorPaths:
    """Tracks the minimum-cost path from ``start`` to each state. Ties go to the lexicographically smallest labels.

    Survivors are kept sorted by their full label sequences. Comparing two ranks in that order is therefore
    equivalent to comparing the two unresolved suffixes in full, however far back they diverge.

    ``margins`` maps some states to a reference state and an upper bound on the extra cost of any continuation from
    that reference. A survivor trailing by more can never win, and is pruned so it cannot block finalizing the prefix.
    """

    def __init__(self, start: int, margins: Mapping[int, tuple[int, int]]):
        self._margins = margins
        self._root = _Node(None, None)
        self._paths = {start: (0, self._root)}
        self.unresolved = 0

    def costs(self) -> dict[int, int]:
        """Return each survivor's cost by state, ordered by label sequence."""
        return {state: cost for state, (cost, _) in self._paths.items()}

    def advance(self, transitions: TransitionTable) -> list:
        """Advance one step and return the newly finalized labels in order, one per resolved step."""
        best = {}
        for rank, (state, (path_cost, node)) in enumerate(self._paths.items()):
            for label, cost, target in transitions[state]:
                candidate = (path_cost + cost, rank, label, node)
                if target not in best or candidate < best[target]:
                    best[target] = candidate
        for state, (reference_state, margin) in self._margins.items():
            if (
                state in best
                and reference_state in best
                and best[state][0] > best[reference_state][0] + margin
            ):
                del best[state]
        ordered = sorted(best.items(), key=lambda path: path[1][1:3])
        self.unresolved += len(ordered)
        previous_leaves = [node for _, node in self._paths.values()]
        self._paths = {
            state: (path_cost, _Node(parent, label))
            for state, (path_cost, _, label, parent) in ordered
        }
        return self._release(previous_leaves)

    def finish(self, state: int) -> list:
        """Select the survivor ending in ``state`` and return its remaining labels."""
        discarded_leaves = [
            node
            for other_state, (_, node) in self._paths.items()
            if other_state != state
        ]
        self._paths = {state: self._paths[state]}
        return self._release(discarded_leaves)

    def _release(self, nodes: Sequence[_Node]) -> list:
        for node in nodes:
            node.references -= 1
            while not node.references:
                node.parent.children.remove(node)
                node = node.parent
                node.references -= 1
                self.unresolved -= 1
        finalized_labels = []
        while self._root.references == 1 and self._root.children:
            self._root = self._root.children.pop()
            self._root.parent = None
            finalized_labels.append(self._root.label)
        self.unresolved -= len(finalized_labels)
        return finalized_labels
