"""Finding secrets in texts with one automaton for all rules.

The regular expressions of all rules become one nondeterministic automaton over
bytes. Subset construction makes it deterministic, partition refinement makes it
minimal, and its transitions go into one array. A single pass over the bytes of
many texts then tells which rules can have a match in which text.

The pass advances through many slices of the bytes at a time. Each slice starts
as if a text began there; where the slice before ended in another state, the
first few bytes are gone over again until both agree. So the states are those of
a plain pass. Few texts have such a match; the rule's own automaton gives its
spans, leftmost first and as long as possible.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import lru_cache
from re import _constants as op
from re import _parser as regex_parser
from re import IGNORECASE

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``head``, then one or more ``tail`` characters.

    A match with fewer than ``at_least`` tail characters is no secret, but the
    next match of the same rule starts after it. All are ASCII expressions without
    anchors, categories, look-around or references.
    """

    kind: str
    head: str
    tail: str
    at_least: int


RULES = (
    Rule("assign", """(?i:password|passwd|secret|token|api_?key)["']?\\x20*[:=]\\x20*["']?""", "[A-Za-z0-9+/_.=-]", 8),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32),
    # Published formats of keys and tokens.
    Rule("private", "-----BEGIN (?:[A-Z]+ )?PRIVATE KEY", "-", 5),
    Rule("github", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 20),
)
BASE_KINDS = ("assign", "access", "hex")
#: Tail characters that the automaton of all rules counts at most, as its size grows with their product. Longer ones are
#: counted by the rule's own automaton.
COUNTED = 5
#: Bytes of text scanned together, and bytes of a slice.
BLOCK, SLICE = 1 << 23, 1 << 11
#: Stands between texts; no UTF-8 text holds it.
SEPARATOR = b"\xff"
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class Nfa:
    """States with moves on bytes or free jumps, and what a state accepts (a bit per rule)."""

    def __init__(self):
        self.bytes: list[frozenset[int]] = []
        self.next: list[tuple[int, ...]] = []
        self.accepts: dict[int, int] = {}

    def state(self, chars: frozenset[int], *to: int) -> int:
        """A new state that moves on ``chars``, or freely if there are none."""
        self.bytes.append(chars)
        self.next.append(to)
        return len(self.next) - 1

    def before(self, parts, end: int, fold: bool = False) -> int:
        """The state from which a parsed expression leads to ``end``."""
        for kind, value in reversed(list(parts)):
            if kind is op.LITERAL or kind is op.IN:
                end = self.state(chars_of(kind, value, fold), end)
            elif kind is op.SUBPATTERN:
                end = self.before(value[3], end, fold or bool(value[1] & IGNORECASE))
            elif kind is op.BRANCH:
                end = self.state(frozenset(), *(self.before(branch, end, fold) for branch in value[1]))
            elif kind is op.MAX_REPEAT:
                least, most, part = value
                after = end
                if most is op.MAXREPEAT:
                    end = self.state(frozenset())
                    self.next[end] = (self.before(part, end, fold), after)
                else:
                    for _ in range(most - least):
                        end = self.state(frozenset(), self.before(part, end, fold), after)
                for _ in range(least):
                    end = self.before(part, end, fold)
            else:
                raise ValueError(f"a rule cannot use {kind}")
        return end

    def add(self, rule: Rule, matched: int, any_length: int) -> int:
        """Add a rule; its states accept ``matched`` from ``at_least`` tail characters on, and ``any_length`` from the first."""
        (tail,) = regex_parser.parse(rule.tail)
        chars = chars_of(*tail, False)
        end = self.state(chars)
        self.next[end] = (end,)
        self.accepts[end] = matched | any_length
        for _ in range(rule.at_least - 1):
            end = self.state(chars, end)
            self.accepts[end] = any_length
        return self.before(regex_parser.parse(rule.head), self.state(chars, end))

    def reached(self, states) -> frozenset[int]:
        """``states`` and all that free jumps lead to; only those with moves or an answer."""
        seen, left = set(), list(states)
        while left:
            state = left.pop()
            if state not in seen:
                seen.add(state)
                if not self.bytes[state]:
                    left += self.next[state]
        return frozenset(s for s in seen if self.bytes[s])


def chars_of(kind, value, fold: bool) -> frozenset[int]:
    parts = [(kind, value)] if kind is op.LITERAL else value
    chars = {c for k, v in parts for c in ([v] if k is op.LITERAL else range(v[0], v[1] + 1))}
    return frozenset(chars | {ord(chr(c).swapcase()) for c in chars} if fold else chars)


class Automaton:
    """A minimal deterministic automaton.

    ``table[state + column[byte]]`` is the next state, ``answers[state // width]``
    what it accepts. State 0 is the start, and states from ``limit`` on accept.
    """

    def __init__(self, nfa: Nfa, starts: list[int], restart: bool):
        """With ``restart``, a match may begin at any byte, not only the first."""
        signs = [tuple(b in chars for chars in nfa.bytes) for b in range(256)]
        kinds = {sign: i for i, sign in enumerate(dict.fromkeys(signs))}
        column = np.array([kinds[sign] for sign in signs], np.int32)
        samples = [signs.index(sign) for sign in kinds]
        first = nfa.reached(starts)
        after = [nfa.reached(to) for to in nfa.next]
        sets, moves = {first: 0}, []
        for states in (order := [first]):
            row = []
            for byte in samples:
                reached = frozenset().union(first if restart else (), *(after[s] for s in states if byte in nfa.bytes[s]))
                if reached not in sets:
                    sets[reached] = len(sets)
                    order.append(reached)
                row.append(sets[reached])
            moves.append(row)
        answers = np.array([np.bitwise_or.reduce([0, *(nfa.accepts.get(s, 0) for s in states)]) for states in order])
        self.minimise(np.array(moves), answers, column)

    def minimise(self, moves: np.ndarray, answers: np.ndarray, column: np.ndarray) -> None:
        """Split groups of states until all of a group accept alike and move alike."""
        group, n = np.unique(answers, return_inverse=True)[1], 0
        while group.max() + 1 > n:
            n = group.max() + 1
            group = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)[1].ravel()
        one = np.unique(group, return_index=True)[1]
        order = np.lexsort((one != 0, answers[one] != 0))
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        self.width = moves.shape[1]
        self.answers = answers[one][order]
        self.table = (place[group[moves[one][order]]] * self.width).astype(np.int32).ravel()
        self.limit = int((self.answers == 0).sum()) * self.width
        self.column = column


class Scanner:
    """The automaton of all rules, and one of each rule for the spans."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        nfa = Nfa()
        short = [replace(rule, at_least=min(rule.at_least, COUNTED)) for rule in rules]
        self.all = Automaton(nfa, [nfa.add(rule, 1 << i, 0) for i, rule in enumerate(short)], restart=True)
        self.each = []
        for rule in rules:
            nfa = Nfa()
            own = Automaton(nfa, [nfa.add(rule, 2, 1)], restart=False)
            dead = [s for s in range(0, len(own.table), own.width) if not own.answers[s // own.width] and (own.table[s : s + own.width] == s).all()]
            self.each.append((own.table.tolist(), own.column.tolist(), (own.answers.tolist(), own.width), dead[0], own.table[own.column] != dead[0]))

    def states(self, data: np.ndarray) -> np.ndarray:
        """The state after each byte, of the automaton of all rules; a column per slice."""
        table, steps = self.all.table, min(SLICE, max(len(data), 1))
        lanes = -(-len(data) // steps)
        columns = np.full(lanes * steps, self.all.column[SEPARATOR[0]], np.int32)
        columns[: len(data)] = self.all.column[data]
        columns = np.ascontiguousarray(columns.reshape(lanes, steps).T)
        states = np.empty((steps, lanes), np.int32)
        state = np.zeros(lanes, np.int32)
        for t in range(steps):
            state = np.take(table, state + columns[t], out=states[t], mode="clip")
        for lane in range(1, lanes):
            state, t = int(states[-1, lane - 1]), 0
            while (state or t) and t < steps:
                state = int(table[state + columns[t, lane]])
                if state == states[t, lane]:
                    break
                states[t, lane] = state
                t += 1
        return states

    def matches(self, texts: list[bytes]) -> dict[int, int]:
        """The texts that may hold a secret, by number, with a bit for each rule; no other text holds one."""
        data = np.frombuffer(SEPARATOR.join([*texts, b""]), np.uint8)
        states = self.states(data)
        step, lane = np.nonzero(states >= self.all.limit)
        ends = np.cumsum([len(text) + 1 for text in texts])
        found: dict[int, int] = {}
        hits = np.column_stack([np.searchsorted(ends, lane * len(states) + step, "right"), self.all.answers[states[step, lane] // self.all.width]])
        for text, kinds in np.unique(hits, axis=0).tolist():
            found[text] = found.get(text, 0) | kinds
        return found

    def spans(self, text: bytes, kinds: int) -> list[dict]:
        """The spans of some rules in one text, in characters, by start and then in order of the rules."""
        data, found = np.frombuffer(text, np.uint8), []
        for i, rule in enumerate(self.rules):
            if not kinds >> i & 1:
                continue
            table, column, (answers, width), dead, opens = self.each[i]
            free = 0
            for start in np.flatnonzero(opens[data]).tolist():
                if start < free:
                    continue
                state, kind = 0, 0
                for at in range(start, len(text)):
                    state = table[state + column[text[at]]]
                    if state == dead:
                        break
                    if answer := answers[state // width]:
                        free, kind = at + 1, answer
                if kind > 1:
                    found.append((start, i, free))
        chars = np.cumsum((data & 0xC0) != 0x80)
        return [{"kind": self.rules[i].kind, "start": int(chars[start]) - 1, "end": int(chars[end - 1])} for start, i, end in sorted(found)]


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One scanner per worker process, kept from task to task."""
    return Scanner(rules)


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", spans_col: str = "secrets") -> DataFrame:
    """Add ``spans_col``, an array of ``(kind, start, end)`` in characters, the end exclusive.

    Spans of one kind never overlap; those of different kinds may. A null or empty
    text has none. Repeated rows are treated alike, long texts are read whole, and
    other columns stay; one named ``spans_col`` is replaced.
    """

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def found(texts: pa.Array) -> pa.Array:
        own, rows, block, size = scanner(rules), [], [], 0
        for i, text in enumerate(texts.cast(pa.binary())):
            block.append(text.as_py() or b"")
            size += len(block[-1])
            if size >= BLOCK or i == len(texts) - 1:
                kinds = own.matches(block)
                rows += [own.spans(text, kinds[k]) if k in kinds else [] for k, text in enumerate(block)]
                block, size = [], 0
        return pa.array(rows, SPANS)

    return docs.withColumn(spans_col, found(F.col(text_col)))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, and the spans of all."""
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(joined(of_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
