"""Secrets in source and configuration text, found by reading assignments.

Fixed patterns find the usual forms of keys and passwords.  Beyond them a
small lexer reads ``name = value`` and ``name: value`` pairs in any common
syntax, follows constants from the name they were given to the names they are
later assigned to, and scores each literal by how sensitive those names sound.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewise.llm.text_arrays import chunks, map_batches

KINDS = ("assign", "access", "hex", "literal")
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# One assignment: a name, perhaps its type, an operator and a value of literals or names joined by plus signs.
_TERM = r"""(?:\"{3}(?:[^"\\]|\\.|"(?!""))*+\"{3}|'{3}(?:[^'\\]|\\.|'(?!''))*+'{3}|"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|[^\s"',;(){}\[\]+]++)"""
_INNER = r"""[\w.,:|&*?'" \t-]*+"""
_TYPE = (r"""(?:&(?:'\w++[ \t]++)?+(?:mut[ \t]++)?+)?+(?:[\w.:]++|"[\w.]++"|'[\w.]++')"""
         rf"(?:<{_INNER}(?:<{_INNER}>{_INNER})*+>|\[{_INNER}(?:\[{_INNER}\]{_INNER})*+\])*+[?!*]*+")
# After a colon, or before the equals sign as in Go and Basic.  ``name: abc=`` has a value, not a type.
_TYPED = (rf"(?:[ \t]*+:[ \t]*+{_TYPE}(?:[ \t]*+\|[ \t]*+{_TYPE})*+(?=[ \t]++=[ \t]|[ \t]*+=[\"'])"
          r"|[ \t]++(?:As[ \t]++)?+(?:[Ss]tring|\[\]byte)(?=[ \t]*+=[^=>]))?+")
ASSIGNMENT = re.compile(
    r"""(?<![\w.$-])([A-Za-z_$][\w.$-]*+)["']?""" + _TYPED + r"""[ \t]*+(?::=|=>|[:=])[ \t]*+(""" + _TERM
    + r"""(?:[ \t]*+\+[ \t]*+""" + _TERM + r")*+)", re.A)
TERM = re.compile(_TERM)
# Pairs without an operator: the first two arguments of a call, and an element of XML.
ARGUMENTS = re.compile(r"""[\w\])]\([ \t]*+["']([\w.-]++)["'][ \t]*+,[ \t]*+("(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+')""", re.A)
ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*+)>([^<>\n]++|<[^<>\n/]++>)</", re.A)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# How sensitive a word in a name is; the words of a name add up.
NAME_WEIGHTS = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "credential": 3, "credentials": 3,
    "token": 2, "auth": 1, "private": 1, "access": 1, "api": 1, "signing": 1, "encryption": 1, "key": 1, "pass": 2,
}
# Words that also count at the end of a longer one, as in PGPASSWORD.
_ENDINGS = ("password", "passwd", "passphrase", "secret", "credential", "credentials", "token")
# Variables, templates such as <your-key> or {{ key }}, and words that stand for a value.
_PLACEHOLDER = re.compile(
    r"^(?:\$[{(]|\$(?:[A-Z_][A-Z0-9_]*|[a-z_]+)$|<[A-Za-z _-]+(?:>|$)|\{+[A-Za-z _.-]+(?:\}|$)|%(?:\(|[A-Za-z_]+%?$))"
    r"|^(?i:changeme|example|placeholder|redacted|none|null|true|false)$")
# As many characters as tell a placeholder from a longer value.
_HEAD = 12
MIN_SCORE = 4.0


def _name_score(name: str) -> int:
    score = 0
    for part in map(str.lower, _NAME_PARTS.findall(name)):
        score += NAME_WEIGHTS.get(part) or max((NAME_WEIGHTS[end] for end in _ENDINGS if part.endswith(end)), default=0)
    return score


class _Value:
    """A literal, or several values joined; names share the values that they were given."""

    def __init__(self, span: tuple[int, int] | None, parts: tuple[_Value, ...] = ()):
        self.span, self.parts = span, parts
        self.head, self.counts = "", None
        self.found = False

    def read(self, text: str) -> None:
        """Sets ``head``, the first characters, and ``counts``, how often each character occurs."""
        waiting = [self]
        while waiting:
            value = waiting[-1]
            unread = [part for part in value.parts if part.counts is None]
            if value.counts is None and not unread:
                if value.span:
                    value.head, value.counts = text[slice(*value.span)][:_HEAD], Counter(text[slice(*value.span)])
                else:
                    value.counts = Counter()
                    for part in value.parts:
                        value.head = (value.head + part.head)[:_HEAD]
                        value.counts.update(part.counts)
            if unread:
                waiting += unread
            else:
                waiting.pop()

    def take(self) -> Iterator[tuple[int, int]]:
        """The spans of its literals, each given out once."""
        waiting = [self]
        while waiting:
            value = waiting.pop()
            if not value.found:
                value.found = True
                waiting += value.parts
                if value.span:
                    yield value.span


def _value_score(value: _Value, name: str) -> float:
    """Between 0 and 3: the bits of entropy in a character, less for values without digits.

    Values with spaces are prose, except for a passphrase with a digit.
    """
    counts = value.counts
    size = sum(counts.values())
    phrase = "passphrase" in name.lower() and any(digit in counts for digit in "0123456789")
    if size < 6 or " " in counts and not phrase or len({c.lower() for c in counts}) == 1 or _PLACEHOLDER.search(value.head):
        return -10.0
    shares = [n / size for n in counts.values()]
    bits = -sum(share * math.log2(share) for share in shares if share)
    return min(3.0, bits) - (0 if any(digit in counts for digit in "0123456789") else 1)


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    known: dict[str, _Value] = {}
    found = set()
    for match in ASSIGNMENT.finditer(text):
        parts = []
        for term in TERM.finditer(text, match.start(2), match.end(2)):
            if term[0][0] in "\"'":
                quotes = 3 if len(term[0]) >= 6 and term[0][:3] in ('"""', "'''") else 1
                parts.append(_Value((term.start() + quotes, term.end() - quotes)))
            else:
                parts.append(known.get(term[0]) or _Value(term.span()))
        parts = tuple(dict.fromkeys(parts))
        value = known[match[1]] = parts[0] if len(parts) == 1 else _Value(None, parts)
        found.update(_sensitive(text, match[1], value))
    for pairs, quotes in ((ARGUMENTS, 1), (ELEMENT, 0)):
        for match in pairs.finditer(text):
            found.update(_sensitive(text, match[1], _Value((match.start(2) + quotes, match.end(2) - quotes))))
    return sorted(found)


def _sensitive(text: str, name: str, value: _Value) -> Iterator[tuple[int, int]]:
    """The spans of the value's literals if name and value together look like a secret."""
    weight = _name_score(name)
    if weight >= 2:
        value.read(text)
        if weight + _value_score(value, name) >= MIN_SCORE:
            yield from value.take()


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by start, then by the order of ``KINDS``; offsets in code points."""
    spans = []
    assigns = any(mark in text for mark in ("=", ":", "(", "</"))
    if assigns:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if assigns:
        # A literal is left out only where one span of the other kinds covers it whole.
        known = sorted((start, end) for _, start, end in spans)
        starts, reach = [start for start, _ in known], [0, *accumulate((end for _, end in known), max)]
        spans += [("literal", start, end) for start, end in assigned_literals(text)
                  if reach[bisect_right(starts, start)] < end]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row: each secret's kind, start and end in code points.

    A null text has no spans.  Repeated rows each get their own answer, and
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in chunks(batches):
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in secret_spans(text or "")]
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _ARROW_SPANS)],
                                             names=["doc_id", "spans"])

    return map_batches(docs.select("doc_id", "text"), run, f"doc_id long, spans {SPANS}")


_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span (overlapping ones as one) replaced by its kind in angle brackets."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret in ``text`` replaced by a mark such as ``<access>``.

    Other columns stay as they are; null texts stay null.
    """
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in chunks(batches):
            texts = batch.column(place)
            clean = [text and mask(text, secret_spans(text)) for text in texts.to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(clean, texts.type))

    return map_batches(docs, run, docs.schema)
