"""Secret scanning: one combined automaton finds every rule in one pass.

All rule expressions are compiled into a single minimal automaton. Each text
is read once, byte by byte, through its transition table, which tells the
rules that match anywhere in the text. Only for those few, two small automata
of the rule give the exact spans: read backwards, one marks where matches
begin; the other extends a match to its greatest length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column

from terrace.llm.automaton import Nfa, Table
from terrace.llm.common import per_text


class Rule(NamedTuple):
    """A kind of secret. Matches are leftmost, longest and do not overlap within
    a rule; one whose ``group`` is shorter than ``least`` characters is dropped.
    Prefer ``least`` to counts like ``{36,}``: counting states of several rules
    multiply in the combined automaton. ``rest`` is what a match goes on with where
    it can; it is not part of the combined automaton, so it may count."""

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    least: int = 0
    rest: str = ""


# A private key goes on to its END line, whatever headers, quotes or line marks are in
# between. One cut short goes on as far as there are long runs of key characters.
KEY_END = r"([^\-]|-{1,4}[^\-])*-{5,}END [A-Z ]*PRIVATE KEY-----"
KEY_GAP = r"([\x09-\x0D\x20\"'>+,]|\\[nrt])"
KEY_CUT = rf"({KEY_GAP}*[A-Za-z0-9+/=]{{24,}})+({KEY_GAP}+[A-Za-z0-9+/=]+)?"

RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=\-]+)""", True, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=f"{KEY_END}|{KEY_CUT}"),
    Rule("code_host", r"gh[opsru]_[A-Za-z0-9]+", least=40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9\-]+", least=20),
)

Span = tuple[str, int, int]


class Scanner:
    """The compiled rules. ``spans`` gives (kind, start, end) in code points, end
    exclusive, by start and then in the order of the rules."""

    def __init__(self, rules: Iterable[Rule] = RULES):
        self.rules = tuple(rules)
        nfa, firsts, lasts = Nfa(), set(), {}
        self._exact = []
        for i, rule in enumerate(self.rules):
            first, last = nfa.add(rule.pattern, rule.ignore_case)
            firsts.add(first)
            lasts[last] = i
            pattern = f"{rule.pattern}({rule.rest})?" if rule.rest else rule.pattern
            own, whole = Nfa(), Nfa()
            first, last = own.add(rule.pattern, rule.ignore_case)
            backward = Table(own.reversed(), {last}, {first: i}, True)
            first, last = whole.add(pattern, rule.ignore_case)
            check = re.compile(pattern.encode(), re.IGNORECASE if rule.ignore_case else 0)
            self._exact.append((backward, Table(whole, {first}, {last: i}, False), check))
        self.table = Table(nfa, firsts, lasts, True)

    def _matching(self, data: bytes) -> set[int]:
        """The rules that match somewhere: the single pass over the bytes."""
        steps, accepting, state = self.table.steps, self.table.accepting, self.table.begin
        reached = set()
        for column in data.translate(self.table.classes):
            state = steps[state + column]
            if state >= accepting:
                reached.add(state)
        return {rule for state in reached for rule in self.table.labels[state]}

    def _spans_of(self, rule: int, data: bytes) -> Iterable[tuple[int, int]]:
        backward, forward, check = self._exact[rule]
        steps, accepting, state = backward.steps, backward.accepting, backward.begin
        starts, at = [], len(data)
        for column in data[::-1].translate(backward.classes):
            at -= 1
            state = steps[state + column]
            if state >= accepting:
                starts.append(at)
        steps, accepting, dead = forward.steps, forward.accepting, forward.dead
        columns, end = data.translate(forward.classes), 0
        for start in reversed(starts):
            if start < end:
                continue
            state = forward.begin
            for at in range(start, len(data)):
                state = steps[state + columns[at]]
                if state >= accepting:
                    end = at + 1
                elif state == dead:
                    break
            group, least = self.rules[rule].group, self.rules[rule].least
            if not least or len(check.fullmatch(data, start, end)[group]) >= least:
                yield start, end

    def spans(self, text: str | None) -> list[Span]:
        data = (text or "").encode()
        found = sorted((start, rule, end) for rule in self._matching(data) for start, end in self._spans_of(rule, data))
        if not found or len(data) == len(text):
            return [(self.rules[rule].kind, start, end) for start, rule, end in found]
        characters = lambda start, end: len(data[start:end].decode())
        out, at, count = [], 0, 0
        for start, rule, end in found:
            count += characters(at, start)
            at = start
            out.append((self.rules[rule].kind, count, count + characters(start, end)))
        return out


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...] = RULES) -> Scanner:
    """One compiled scanner per Python worker."""
    return Scanner(rules)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each secret replaced by its kind in brackets; overlapping
    secrets are replaced together, under the kind of the first."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_secrets(rules: tuple[Rule, ...] = RULES) -> Callable[[Column], Column]:
    """Column function: text to struct<spans: array<struct<kind, start, end>>,
    clean: string>, where ``clean`` is the text without its secrets.

    A null text has no spans and stays null; an empty one stays empty.
    """

    def scan(text):
        spans = scanner(rules).spans(text)
        return [{"kind": k, "start": a, "end": b} for k, a, b in spans], redacted(text, spans) if spans else text

    return per_text("spans array<struct<kind:string,start:int,end:int>>, clean string", scan)
