"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Expressions must be ASCII and use Python's syntax. Literals, character classes, groups, alternation, greedy
quantifiers and ``(?i:...)`` are supported. Non-regular features, such as backreferences, are not.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as regex_parser

import numpy as np

# Transitions are stored as 16-bit integers.
MAX_STATES = 1 << 16
_LANE_BYTES = 128
_ALL_BYTES = frozenset(range(256))
_CATEGORIES = {"DIGIT": rb"\d", "SPACE": rb"\s", "WORD": rb"\w"}
_CATEGORIES |= {
    f"NOT_{name}": expression.upper() for name, expression in _CATEGORIES.items()
}


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0 and next state ``transitions[state, classes[byte]]``. ``accepts[state]`` is a
    bitmask of the expressions that match in that state. ``classes`` maps each byte to its equivalence class.
    """

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: np.ndarray, reset_positions: np.ndarray) -> np.ndarray:
        """Return the state after each byte. Bytes at ``reset_positions`` reset the DFA to its start state.

        The input is split into lanes that run speculatively in lockstep, each from the start state. Each lane is
        then rerun from its actual state until it converges with the speculative run, usually within a byte or two.
        The few that do not converge within one lane are corrected sequentially, which keeps the runtime linear.
        """
        n_states, reset_class = self.transitions.shape
        # Store one row per byte class so that each byte's row offset can be precomputed.
        table = np.append(
            self.transitions.T, np.zeros(n_states, self.transitions.dtype)
        )
        offsets = np.full(
            -(-len(data) // _LANE_BYTES) * _LANE_BYTES, reset_class * n_states, np.int32
        )
        np.take(
            self.classes.astype(np.int32) * n_states, data, out=offsets[: len(data)]
        )
        offsets[reset_positions] = reset_class * n_states

        lanes = offsets.reshape(-1, _LANE_BYTES).T.copy()
        states = np.empty(lanes.shape, table.dtype)
        state = 0
        for step, step_offsets in enumerate(lanes):
            state = states[step] = table.take(step_offsets + state)
        states = states.T.ravel()

        positions = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        for _ in range(_LANE_BYTES):
            corrected = table[offsets[positions] + states[positions - 1]]
            mismatched = corrected != states[positions]
            states[positions] = corrected
            positions = positions[mismatched & (positions + 1 < len(data))] + 1
        for pos in positions.tolist():
            _correct_speculative_states(
                memoryview(table),
                memoryview(offsets[: len(data)]),
                memoryview(states),
                pos,
            )
        return states[: len(data)]


def _correct_speculative_states(
    table: memoryview, offsets: memoryview, states: memoryview, start: int
) -> None:
    """Correct speculative states in place from ``start``, stopping at the first one that is already correct."""
    state = states[start - 1]
    for pos in range(start, len(offsets)):
        state = table[offsets[pos] + state]
        if state == states[pos]:
            return
        states[pos] = state


def compile_automaton(
    expressions: Sequence[str], backwards: bool = False, anywhere: bool = False
) -> Automaton:
    """Compile up to 63 expressions into a minimal DFA.

    With ``backwards``, the DFA reads a match from its last byte to its first. With ``anywhere``, matching is
    unanchored and may start at any offset.
    """
    if len(expressions) > 63:
        raise ValueError("An automaton holds at most 63 expressions.")
    nfa = _NFA(backwards)
    if anywhere:
        nfa.moves[0].append((_ALL_BYTES, 0))
    finals = []
    for expression in expressions:
        parsed = regex_parser.parse(expression.encode("ascii"))
        finals.append(
            nfa.follow(nfa.sequence(nfa.follow(0), parsed, parsed.state.flags))
        )

    byte_sets = list({byte_set for moves in nfa.moves for byte_set, _ in moves})
    membership = np.array(
        [
            [byte in byte_set for byte_set in [_ALL_BYTES, *byte_sets]]
            for byte in range(256)
        ]
    )
    classes = _factorise_rows(membership)
    classes_by_byte_set = {
        byte_set: set(classes[list(byte_set)].tolist()) for byte_set in byte_sets
    }
    subsets, transitions = _subset_construction(
        nfa, classes_by_byte_set, classes.max() + 1
    )
    accepts = np.array(
        [
            sum(1 << bit for bit, final in enumerate(finals) if final in subset)
            for subset in subsets
        ]
    )
    return Automaton(classes, *_minimise_dfa(transitions, accepts))


class _NFA:
    """An NFA built by Thompson's construction. Builder methods take a start state and return the end state."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self.free_moves: list[list[int]] = [[]]

    def follow(self, *states: int) -> int:
        """Add and return a new state with an epsilon transition from each of ``states``."""
        self.moves.append([])
        self.free_moves.append([])
        for state in states:
            self.free_moves[state].append(len(self.moves) - 1)
        return len(self.moves) - 1

    def sequence(self, state: int, items: Sequence[tuple], flags: int) -> int:
        for opcode, value in reversed(items) if self.backwards else items:
            state = self._item(state, opcode.name, value, flags)
        return state

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.free_moves[state]
        return frozenset(visited)

    def _item(self, state: int, opcode: str, value, flags: int) -> int:
        if opcode == "SUBPATTERN":
            _, add_flags, del_flags, items = value
            return self.sequence(state, items, (flags | add_flags) & ~del_flags)
        if opcode == "BRANCH":
            return self.follow(
                *[self.sequence(self.follow(state), items, flags) for items in value[1]]
            )
        if opcode == "MAX_REPEAT":
            min_repeats, max_repeats, items = value
            for _ in range(min_repeats):
                state = self.sequence(state, items, flags)
            exits = [self.follow(state)]
            if max_repeats == regex_parser.MAXREPEAT:
                self.free_moves[self.sequence(exits[0], items, flags)].append(exits[0])
            else:
                for _ in range(max_repeats - min_repeats):
                    exits.append(self.sequence(exits[-1], items, flags))
            return self.follow(*exits)
        self.moves[state].append(
            (_get_byte_set(opcode, value, flags), end := self.follow())
        )
        return end


def _get_byte_set(opcode: str, value, flags: int) -> frozenset[int]:
    if opcode in ("LITERAL", "RANGE"):
        members = bytes(
            [value] if opcode == "LITERAL" else range(value[0], value[1] + 1)
        )
        return frozenset(
            members + members.swapcase() if flags & re.IGNORECASE else members
        )
    if opcode == "NOT_LITERAL":
        return _ALL_BYTES - _get_byte_set("LITERAL", value, flags)
    if opcode == "ANY":
        return _ALL_BYTES if flags & re.DOTALL else _ALL_BYTES - {ord("\n")}
    if opcode == "CATEGORY":
        return frozenset(
            b"".join(
                re.findall(
                    _CATEGORIES[value.name.removeprefix("CATEGORY_")], bytes(range(256))
                )
            )
        )
    if opcode == "IN":
        byte_sets = (
            _get_byte_set(op.name, operand, flags)
            for op, operand in value
            if op.name != "NEGATE"
        )
        members = frozenset().union(*byte_sets)
        return _ALL_BYTES - members if value[0][0].name == "NEGATE" else members
    raise ValueError(f"An automaton cannot express {opcode}.")


def _subset_construction(
    nfa: _NFA, classes_by_byte_set: dict[frozenset[int], set[int]], n_classes: int
) -> tuple[list[frozenset[int]], np.ndarray]:
    subsets, transitions = [nfa.closure([0])], []
    state_ids, closures = {subsets[0]: 0}, {}
    for subset in subsets:
        targets = defaultdict(set)
        for byte_set, target in (move for state in subset for move in nfa.moves[state]):
            for byte_class in classes_by_byte_set[byte_set]:
                targets[byte_class].add(target)
        for byte_class in range(n_classes):
            next_states = frozenset(targets[byte_class])
            if next_states not in closures:
                closures[next_states] = nfa.closure(next_states)
            transitions.append(
                state_ids.setdefault(closures[next_states], len(subsets))
            )
            if len(state_ids) > len(subsets):
                subsets.append(closures[next_states])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The expressions need more than {MAX_STATES} states; use fewer counted repeats."
            )
    return subsets, np.reshape(transitions, (len(subsets), n_classes))


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states using Moore's partition refinement algorithm."""
    groups = _factorise_rows(accepts[:, None])
    while (
        refined := _factorise_rows(np.column_stack([groups, groups[transitions]]))
    ).max() > groups.max():
        groups = refined
    _, representatives = np.unique(groups, return_index=True)
    return (
        groups[transitions[representatives]].astype(np.uint16),
        accepts[representatives],
    )


def _factorise_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign an integer id to each distinct row of a matrix, in order of first occurrence."""
    row_ids: dict[bytes, int] = {}
    return np.array([row_ids.setdefault(row.tobytes(), len(row_ids)) for row in matrix])
