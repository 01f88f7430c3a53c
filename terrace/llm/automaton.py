"""Byte automata: regular expressions to minimal transition tables.

The expressions are parsed into a nondeterministic automaton over bytes, made
deterministic by subset construction and then minimised. Supported syntax:
literals, ``\\`` escapes (``\\xHH`` included), ``[...]`` classes, groups, ``|``
and the quantifiers ``? * + {m} {m,} {m,n}``.
"""

from __future__ import annotations

from collections import defaultdict


class Nfa:
    """A nondeterministic automaton built from fragments (first, last)."""

    def __init__(self):
        self.free: dict[int, set[int]] = defaultdict(set)
        self.edges: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        self.size = 0

    def state(self) -> int:
        self.size += 1
        return self.size - 1

    def add(self, pattern: str, ignore_case: bool = False) -> tuple[int, int]:
        """Add an expression; returns its first and last state."""
        self._text, self._at, self._fold = pattern, 0, ignore_case
        out = self._either()
        if self._at != len(pattern):
            raise ValueError(f"unexpected {pattern[self._at]!r} at {self._at} in {pattern!r}")
        return out

    def _peek(self) -> str:
        return self._text[self._at : self._at + 1]

    def _take(self) -> str:
        self._at += 1
        return self._text[self._at - 1]

    def _either(self) -> tuple[int, int]:
        options = [self._sequence()]
        while self._peek() == "|":
            self._take()
            options.append(self._sequence())
        if len(options) == 1:
            return options[0]
        first, last = self.state(), self.state()
        for a, b in options:
            self.free[first].add(a)
            self.free[b].add(last)
        return first, last

    def _sequence(self) -> tuple[int, int]:
        first = last = self.state()
        while self._peek() not in ("", "|", ")"):
            start = self._at
            a, b = self._atom()
            end = self._at
            least, most = self._times()
            for i in range(1, max(least, most or 0) + 1):
                if i > 1:  # a further copy of the same atom
                    after, self._at = self._at, start
                    a, b = self._atom()
                    assert self._at == end
                    self._at = after
                self.free[last].add(a)
                if i > least:
                    self.free[last].add(b)
                last = b
            if most is None:
                if least == 0:
                    self.free[last].add(a)
                    self.free[a].add(b)
                    last = b
                self.free[b].add(a)
            after = self.state()  # keeps loops of neighbouring atoms apart
            self.free[last].add(after)
            last = after
        return first, last

    def _times(self) -> tuple[int, int | None]:
        sign = self._peek()
        if sign and sign in "?*+":
            self._take()
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        if sign != "{":
            return 1, 1
        close = self._text.index("}", self._at)
        low, comma, high = self._text[self._at + 1 : close].partition(",")
        self._at = close + 1
        return int(low), (int(high) if high else None) if comma else int(low)

    def _atom(self) -> tuple[int, int]:
        sign = self._take()
        if sign == "(":
            out = self._either()
            if self._take() != ")":
                raise ValueError(f"unclosed group in {self._text!r}")
            return out
        if sign == "[":
            return self._edge(self._class())
        return self._edge({self._byte(sign)})

    def _byte(self, sign: str) -> int:
        if sign == "\\":
            sign = self._take()
            if sign == "x":
                self._at += 2
                return int(self._text[self._at - 2 : self._at], 16)
        if ord(sign) > 127:
            raise ValueError("expressions are over ASCII characters")
        return ord(sign)

    def _class(self) -> set[int]:
        negated = self._peek() == "^"
        self._at += negated
        members: set[int] = set()
        while self._peek() != "]":
            low = self._byte(self._take())
            if self._peek() == "-" and self._text[self._at + 1] != "]":
                self._take()
                members |= set(range(low, self._byte(self._take()) + 1))
            else:
                members.add(low)
        self._take()
        return set(range(256)) - members if negated else members

    def _edge(self, members: set[int]) -> tuple[int, int]:
        if self._fold:
            members = members | {b ^ 32 for b in members if chr(b).isascii() and chr(b).isalpha()}
        first, last = self.state(), self.state()
        self.edges[first].append((frozenset(members), last))
        return first, last

    def reversed(self) -> Nfa:
        """The automaton of the reversed strings (first and last change places)."""
        out = Nfa()
        out.size = self.size
        for a, targets in self.free.items():
            for b in targets:
                out.free[b].add(a)
        for a, edges in self.edges.items():
            for members, b in edges:
                out.edges[b].append((members, a))
        return out


class Table:
    """A minimal deterministic automaton as one flat list of transitions.

    ``classes`` translates bytes to column numbers, a state is the offset of its
    row, ``steps[state + column]`` is the next state. States from ``accepting``
    on accept, and ``labels`` says what they accept. With ``anywhere``, a match
    may begin at each byte; otherwise only at the first one, and ``dead`` is the
    state that no match leaves.
    """

    def __init__(self, nfa: Nfa, firsts: set[int], lasts: dict[int, int], anywhere: bool):
        def closure(states) -> frozenset[int]:
            seen, todo = set(states), list(states)
            while todo:
                for b in nfa.free.get(todo.pop(), ()):
                    if b not in seen:
                        seen.add(b)
                        todo.append(b)
            return frozenset(seen)

        # Bytes that no edge tells apart share a column.
        sets = sorted({members for edges in nfa.edges.values() for members, _ in edges}, key=sorted)
        columns: dict[tuple, int] = {}
        of_byte = [columns.setdefault(tuple(b in s for s in sets), len(columns)) for b in range(256)]
        byte_of = {column: b for b, column in enumerate(of_byte)}
        width = len(columns)

        begin = closure(firsts)
        number, rows, todo = {begin: 0}, [], [begin]
        for states in todo:  # grows while it is read
            row = []
            for column in range(width):
                b = byte_of[column]
                after = {to for s in states for members, to in nfa.edges.get(s, ()) if b in members}
                target = closure(after) | begin if anywhere else closure(after)
                if target not in number:
                    number[target] = len(todo)
                    todo.append(target)
                row.append(number[target])
            rows.append(row)
        labels = [frozenset(lasts[s] for s in states if s in lasts) for states in todo]

        # Minimise: split groups of states until all in a group lead to the same groups.
        names: dict = {}
        group = [names.setdefault(label, len(names)) for label in labels]
        while True:
            names = {}
            finer = [names.setdefault((group[s], *(group[t] for t in row)), len(names)) for s, row in enumerate(rows)]
            done, group = len(set(finer)) == len(set(group)), finer
            if done:
                break
        one_of = {g: s for s, g in enumerate(group)}
        order = sorted(one_of, key=lambda g: (bool(labels[one_of[g]]), g != group[0]))
        place = {g: i * width for i, g in enumerate(order)}
        self.classes = bytes(of_byte)
        self.steps = [place[group[t]] for g in order for t in rows[one_of[g]]]
        self.begin = place[group[0]]
        self.labels = {place[g]: labels[one_of[g]] for g in order if labels[one_of[g]]}
        self.accepting = min(self.labels, default=len(self.steps))
        self.dead = place[group[number[frozenset()]]] if frozenset() in number else -1
        self.size = len(order)
