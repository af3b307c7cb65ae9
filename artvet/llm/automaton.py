"""Many search patterns compiled into one deterministic automaton over bytes.

Patterns are parsed into one nondeterministic automaton, made deterministic by
subset construction and minimised. The result is a transition array, run over
many stretches of text in step, so all patterns cost one array lookup per byte.

Patterns may use literals, ``\\xNN`` and escaped characters, classes with ranges,
groups, ``|``, ``?``, ``*``, ``+`` and ``{n}``.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np


class _Nfa:
    """States with byte-set edges and empty moves; ``add`` returns the end state of a pattern."""

    def __init__(self) -> None:
        self.ends: set[int] = set()
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.moves: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.moves.append([])
        return len(self.edges) - 1

    def add(self, pattern: str, start: int, any_case: bool) -> int:
        self.text, self.at, self.any_case = pattern, 0, any_case
        end = self.choice(start)
        if self.at != len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} at {self.at} in {pattern!r}")
        return end

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def choice(self, start: int) -> int:
        end = self.state()
        while True:
            at = self.state()
            self.moves[start].append(at)
            while self.peek() not in ("", "|", ")"):
                at = self.repeated(at)
            self.moves[at].append(end)
            if self.peek() != "|":
                return end
            self.at += 1

    def repeated(self, start: int) -> int:
        begin = self.at
        end = self.single(start)
        sign = self.peek()
        if sign == "{":
            close = self.text.index("}", self.at)
            times, after = int(self.text[self.at + 1:close]), close + 1
            for _ in range(times - 1):
                self.at = begin
                end = self.single(end)
            self.at = after
        elif sign and sign in "?*+":
            self.at += 1
            before, after = self.state(), self.state()
            # The loop gets states of its own, so repeats side by side do not mix.
            self.moves[end].append(after)
            if sign in "*+":
                self.moves[end].append(start)
            if sign in "?*":
                self.moves[start].append(before)
                self.moves[before].append(after)
            return after
        return end

    def single(self, start: int) -> int:
        start_own = self.state()
        self.moves[start].append(start_own)
        sign = self.peek()
        self.at += 1
        if sign == "(":
            end = self.choice(start_own)
            self.at += 1
            return end
        if sign == "[":
            allowed: set[int] = set()
            while self.peek() != "]":
                low = high = self.byte()
                if self.peek() == "-" and self.text[self.at + 1] != "]":
                    self.at += 1
                    high = self.byte()
                allowed.update(range(low, high + 1))
            self.at += 1
        else:
            self.at -= 1
            allowed = {self.byte()}
        if self.any_case:
            allowed |= {b ^ 32 for b in allowed if chr(b).isalpha() and b < 128}
        end = self.state()
        self.edges[start_own].append((frozenset(allowed), end))
        return end

    def byte(self) -> int:
        sign = self.peek()
        self.at += 1
        if sign == "\\":
            sign = self.peek()
            self.at += 1
            if sign == "x":
                self.at += 2
                return int(self.text[self.at - 2:self.at], 16)
        return ord(sign)

    def reach(self, state: int) -> int:
        """The states that empty moves lead to, as bits."""
        seen, todo = {state}, [state]
        while todo:
            for s in self.moves[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return sum(1 << s for s in seen if self.edges[s] or s in self.ends)


@dataclass
class Automaton:
    """``classes[byte]`` picks the column of ``table[state]``. State 0 is the start, state 1 means found.

    ``meet[a, b, c]`` is the state that bytes of classes a, b, c in a row lead to
    from every state, or -1 where that depends on the state.
    """

    classes: np.ndarray
    table: np.ndarray
    meet: np.ndarray


def compile_patterns(patterns: list[tuple[str, bool]]) -> Automaton:
    """An automaton that reaches state 1 when a text contains a match of any (pattern, any case)."""
    nfa = _Nfa()
    start = nfa.state()
    nfa.ends = {nfa.add(pattern, start, any_case) for pattern, any_case in patterns}
    # Bytes that no pattern tells apart share a column.
    sets = sorted({e for edges in nfa.edges for e, _ in edges}, key=sorted)
    kinds: dict[tuple[bool, ...], int] = {}
    classes = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], np.uint8)
    sample = [int(np.flatnonzero(classes == c)[0]) for c in range(len(kinds))]
    reach = [nfa.reach(s) for s in range(len(nfa.edges))]
    after = [[0] * len(sample) for _ in nfa.edges]
    for s, edges in enumerate(nfa.edges):
        for allowed, to in edges:
            for c, b in enumerate(sample):
                if b in allowed:
                    after[s][c] |= reach[to]
    begin, ends = reach[start], sum(1 << s for s in nfa.ends)
    numbers, todo, rows = {begin: 0}, deque([begin]), {1: [1] * len(sample)}
    while todo:
        states = rest = todo.popleft()
        row = [begin] * len(sample)
        while rest:
            low = rest & -rest
            row = [x | y for x, y in zip(row, after[low.bit_length() - 1])]
            rest ^= low
        for c, to in enumerate(row):
            if to & ends:
                row[c] = 1
                continue
            if to not in numbers:
                numbers[to] = len(numbers) + 1
                todo.append(to)
            row[c] = numbers[to]
        rows[numbers[states]] = row
    table = _minimal(np.array([rows[s] for s in range(len(rows))], np.int64))
    live = np.delete(np.arange(len(table)), 1)
    meet = np.full((len(sample),) * 3, -1, np.int32)
    for a in range(len(sample)):
        first = np.unique(table[live, a])
        for b in range(len(sample)):
            second = np.unique(table[first[first != 1], b])
            third = table[second[second != 1]]
            same = (third == third[:1]).all(0) & (third[0] != 1)
            meet[a, b, same] = third[0, same]
    return Automaton(classes, table.astype(np.uint16), meet)


def _minimal(table: np.ndarray) -> np.ndarray:
    """Merges states that no text tells apart, by refining the split into found and not found.

    Rows are compared by random 64-bit sums.
    """
    block = (np.arange(len(table)) == 1).astype(np.int64)
    weights = np.random.default_rng(7).integers(1, 2**63, table.shape[1] + 1, dtype=np.uint64)
    while True:
        rows = block.astype(np.uint64) * weights[-1] + (block.astype(np.uint64)[table] * weights[:-1]).sum(1, dtype=np.uint64)
        _, at, new = np.unique(rows, return_index=True, return_inverse=True)
        if new.max() == block.max():
            break
        block = new
    order = np.full(len(at), -1)
    order[block[0]], order[block[1]] = 0, 1
    order[order < 0] = np.arange(2, len(at))
    merged = np.empty((len(at), table.shape[1]), np.int64)
    firsts = np.array([np.flatnonzero(block == b)[0] for b in range(len(at))])
    merged[order] = order[block[table[firsts]]]
    return merged


def texts_with_match(automaton: Automaton, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Numbers of the texts (``data`` at ``offsets``) that contain a match.

    The bytes are cut where the last three determine the state; the stretches
    between cuts then advance together, one byte at a time.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    kinds = automaton.classes[data]
    entry = np.full(n, -1, np.int32)
    if n > 3:
        width = automaton.meet.shape[0]
        code = (kinds[:-3].astype(np.int32) * width + kinds[1:-2]) * width + kinds[2:-1]
        entry[3:] = automaton.meet.ravel()[code]
    begins = offsets[:-1][np.diff(offsets) > 0]
    for i in range(1, 3):  # three bytes that two texts share determine nothing
        late = begins[begins + i < n] + i
        entry[late] = -1
    entry[begins] = 0
    cuts = np.flatnonzero(entry >= 0)
    lengths = np.diff(np.append(cuts, n))
    order = np.argsort(-lengths, kind="stable")
    cuts, lengths = cuts[order], lengths[order]
    state = entry[cuts].astype(np.int32)
    flat, width = automaton.table.ravel(), automaton.table.shape[1]
    alive = len(cuts) - np.searchsorted(lengths[::-1], np.arange(int(lengths[0])), "right")
    for step, m in enumerate(alive.tolist()):
        state[:m] = flat[state[:m] * width + kinds[cuts[:m] + step]]
    return np.unique(np.searchsorted(offsets, cuts[state == 1], "right") - 1)
