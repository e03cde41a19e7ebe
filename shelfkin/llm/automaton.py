"""Compile byte-level regular expressions into a single minimal deterministic finite automaton (DFA).

Patterns may use literals, character classes, groups, alternation, greedy quantifiers and the `i` flag. They may not
use anchors, lookaround or backreferences, and may not match the empty string.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from re import _parser as syntax

import numpy as np

# This byte never occurs in UTF-8, and no pattern matches it.
SEPARATOR = b"\xff"
LANE_BYTES = 128
MAX_STATES = 1 << 14
_ALPHABET = frozenset(range(SEPARATOR[0]))
_CATEGORIES = {
    items[0][1]: frozenset(
        byte for byte in _ALPHABET if re.match(escape.encode(), bytes([byte]))
    )
    for escape, (operator, items) in syntax.CATEGORIES.items()
    if operator is syntax.IN
}


@dataclass(frozen=True)
class Automaton:
    """A DFA whose start state is 0.

    `transitions[state, byte]` is the next state, and `accepts[state]` is a bitmask of the matched patterns.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def anchored(cls, pattern: str) -> "Automaton":
        """Build a DFA that accepts exactly the strings that fully match `pattern`."""
        return _minimise(_determinise(_Nfa([pattern], backwards=False), restart=False))

    @classmethod
    def of_starts(cls, patterns: Sequence[str]) -> "Automaton":
        """Build a DFA that scans a text in reverse and accepts wherever a match of any pattern starts."""
        return _minimise(_determinise(_Nfa(patterns, backwards=True), restart=True))

    def longest_match(self, text: bytes, start: int, stop: int) -> int:
        """Return the end offset of the longest accepted prefix of `text[start:stop]`, or `start` if there is none."""
        transitions, accepts, is_dead = self._as_lists
        state, end = 0, start
        for pos in range(start, stop):
            state = transitions[state][text[pos]]
            if accepts[state]:
                end = pos + 1
            elif is_dead[state]:
                break
        return end

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run speculatively in lockstep, each from state 0. The start of each lane is
        then recomputed from the previous lane's actual final state until the two runs converge, which usually takes
        only a few bytes.
        """
        n_lanes = -(-len(data) // LANE_BYTES)
        padded = np.concatenate(
            [data, np.zeros(n_lanes * LANE_BYTES - len(data), np.uint8)]
        )
        bytes_by_step = np.ascontiguousarray(padded.reshape(n_lanes, LANE_BYTES).T)
        flat_table = self.transitions.ravel()
        lane_states = np.empty(bytes_by_step.shape, self.transitions.dtype)
        current = np.zeros(n_lanes, lane_states.dtype)
        for step, step_bytes in enumerate(bytes_by_step):
            current = flat_table.take(
                (current.astype(np.intp) << 8) | step_bytes,
                out=lane_states[step],
                mode="clip",
            )
        states = lane_states.T.ravel()[: len(data)]

        positions = np.arange(LANE_BYTES, len(data), LANE_BYTES)
        for _ in range(LANE_BYTES - 1):
            corrected = self.transitions[states[positions - 1], data[positions]]
            changed = corrected != states[positions]
            states[positions] = corrected
            positions = positions[changed & (positions + 1 < len(data))] + 1
            if not len(positions):
                break
        for pos in positions.tolist():
            self._redo_from(pos, data, states)
        return states

    def _redo_from(self, start: int, data: np.ndarray, states: np.ndarray) -> None:
        """Recompute states byte by byte from `start`, for runs that did not converge within one lane."""
        for pos in range(start, len(data)):
            state = self.transitions[states[pos - 1], data[pos]]
            if state == states[pos]:
                return
            states[pos] = state

    @cached_property
    def _as_lists(self) -> tuple[list[list[int]], list[int], list[bool]]:
        is_dead = (self.transitions == np.arange(len(self.accepts))[:, None]).all(
            axis=1
        )
        return self.transitions.tolist(), self.accepts.tolist(), is_dead.tolist()


class _Nfa:
    """A Thompson NFA for multiple patterns, which share node 0 as their start node."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        if len(patterns) > 63:
            raise ValueError("An automaton holds at most 63 patterns.")
        self.backwards = backwards
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self.free_moves: list[list[int]] = [[]]
        self.ends = []
        for pattern in patterns:
            parsed = syntax.parse(pattern.encode())
            if not parsed.getwidth()[0]:
                raise ValueError(f"{pattern!r} matches the empty string.")
            self.ends.append(
                self._sequence(parsed, self._node_after(0), parsed.state.flags)
            )

    def closure(self, nodes: frozenset[int]) -> frozenset[int]:
        visited, stack = set(nodes), list(nodes)
        while stack:
            unvisited = set(self.free_moves[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return frozenset(visited)

    def _node_after(self, *nodes: int) -> int:
        for node in nodes:
            self.free_moves[node].append(len(self.moves))
        self.moves.append([])
        self.free_moves.append([])
        return len(self.moves) - 1

    def _sequence(self, items: Sequence, node: int, flags: int) -> int:
        for operator, value in list(items)[:: -1 if self.backwards else 1]:
            node = self._item(operator, value, node, flags)
        return node

    def _item(self, operator, value, node: int, flags: int) -> int:
        if operator is syntax.SUBPATTERN:
            _, added_flags, removed_flags, body = value
            return self._sequence(body, node, (flags | added_flags) & ~removed_flags)
        if operator is syntax.BRANCH:
            return self._node_after(
                *[self._sequence(branch, node, flags) for branch in value[1]]
            )
        if operator is syntax.MAX_REPEAT:
            return self._repeat(*value, node, flags)
        next_node = self._node_after()
        self.moves[node].append((_to_byte_set(operator, value, flags), next_node))
        return next_node

    def _repeat(
        self, min_count: int, max_count: int, body: Sequence, node: int, flags: int
    ) -> int:
        for _ in range(min_count):
            node = self._sequence(body, node, flags)
        if max_count is syntax.MAXREPEAT:
            loop_node = self._node_after(node)
            self.free_moves[self._sequence(body, loop_node, flags)].append(loop_node)
            return self._node_after(loop_node)
        exit_nodes = [node]
        for _ in range(max_count - min_count):
            exit_nodes.append(self._sequence(body, exit_nodes[-1], flags))
        return self._node_after(*exit_nodes)


def _to_byte_set(operator, value, flags: int) -> frozenset[int]:
    if operator is syntax.LITERAL:
        return _to_byte_set(syntax.RANGE, (value, value), flags)
    if operator is syntax.RANGE:
        byte_range = bytes(range(value[0], value[1] + 1))
        return _ALPHABET & set(
            byte_range + byte_range.swapcase() if flags & re.IGNORECASE else byte_range
        )
    if operator is syntax.NOT_LITERAL:
        return _ALPHABET - _to_byte_set(syntax.LITERAL, value, flags)
    if operator is syntax.ANY:
        return _ALPHABET if flags & re.DOTALL else _ALPHABET - set(b"\n")
    if operator is syntax.CATEGORY:
        return _CATEGORIES[value]
    if operator is syntax.IN:
        if value[0][0] is syntax.NEGATE:
            return _ALPHABET - _to_byte_set(operator, value[1:], flags)
        return frozenset().union(*[_to_byte_set(*item, flags) for item in value])
    raise ValueError(f"An automaton cannot express {operator}.")


def _determinise(nfa: _Nfa, restart: bool) -> Automaton:
    """Convert an NFA to a DFA by subset construction, using one representative per byte equivalence class."""
    byte_sets = list({byte_set for moves in nfa.moves for byte_set, _ in moves})
    membership = [[byte in byte_set for byte_set in byte_sets] for byte in range(256)]
    _, representatives, byte_classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    closure = cache(nfa.closure)
    restart_nodes = [0] if restart else []
    subsets = [closure(frozenset([0]))]
    transitions = []
    state_ids = {subsets[0]: 0}
    for subset in subsets:
        moves = [move for node in subset for move in nfa.moves[node]]
        transitions.append([])
        for byte in representatives.tolist():
            target = closure(
                frozenset(
                    restart_nodes + [dst for byte_set, dst in moves if byte in byte_set]
                )
            )
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions[-1].append(state_ids[target])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states; use fewer counted repeats."
            )
    accepts = [
        sum(1 << index for index, end in enumerate(nfa.ends) if end in subset)
        for subset in subsets
    ]
    return Automaton(
        np.array(transitions)[:, byte_classes.ravel()], np.array(accepts, np.int64)
    )


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise a DFA with Moore's partition refinement algorithm. State 0 remains the start state."""

    def assign_block_ids(signatures: np.ndarray) -> np.ndarray:
        block_ids: dict[bytes, int] = {}
        return np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures],
            np.uint16,
        )

    blocks = assign_block_ids(automaton.accepts)
    while (
        refined := assign_block_ids(
            np.column_stack([blocks, blocks[automaton.transitions]])
        )
    ).max() > blocks.max():
        blocks = refined
    _, representatives = np.unique(blocks, return_index=True)
    return Automaton(
        np.ascontiguousarray(blocks[automaton.transitions[representatives]]),
        automaton.accepts[representatives],
    )
