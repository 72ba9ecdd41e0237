"""Personal data, plain or disguised, with offsets into the original text.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  To see
through disguises, rewriting rules turn look-alike characters, spelled digits
and written-out "at" and "dot" into plain characters while noting where each
came from; the same patterns run on the result, and their matches are mapped
back to the characters they stand for.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from lodgewise.llm.text_arrays import chunks, map_batches

KINDS = ("email", "ip", "card", "phone")
HIDDEN = "hidden_"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each at sign outwards, so that long runs of letters cost nothing."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            free = match.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of undisguised personal data, in the order of ``KINDS``, then by start."""
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups())]
    for match in _CARD.finditer(text):
        digits = re.sub(r"[\x20-]", "", match[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= sum("0" <= c <= "9" for c in match[0]) <= 15:
                spans.append(("phone", *match.span()))
    return spans


SPELLED_DIGITS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
    "seven": "7", "eight": "8", "nine": "9",
}
# Cyrillic and Greek letters that look like Latin ones, beside their Latin twins.
LOOK_ALIKES = dict(zip("авеіјкмнорсѕтухАВЕІЈКМНОРСЅТУХαοινΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "abeijkmhopcstyxABEIJKMHOPCSTYXaoivABEZHIKMNOPTYX"))

_DIGIT = "|".join(SPELLED_DIGITS)
# Spelled digits, perhaps among written ones: seven digits and points at least, a word among them.
_DIGIT_RUN = re.compile(rf"(?:\+|\bplus[ -]+|\b)(?:(?:{_DIGIT})\b|[0-9]++)"
                        rf"(?:[ ,().-]{{1,3}}(?:(?:{_DIGIT}|dot)\b|[0-9]++))++", re.I)
_DIGIT_PART = re.compile(rf"{_DIGIT}|dot|[0-9]", re.I)
_AT = r"(?: *[\[({<] *(?:at|@) *[\])}>] *| +at +)"
_DOT = r"(?: *[\[({<] *(?:dot|\.) *[\])}>] *| +dot +)"
_SIGN = re.compile(r" *[\[({<] *(?:at|@) *[\])}>] *| +at(?= )|@", re.I)
_NAME = re.compile(rf"[\w.%+-]{{1,64}}(?:{_DOT}[\w%+-]{{1,64}}){{0,3}}\Z", re.I)
_SITE = re.compile(rf" *[\w-]{{1,63}}(?:(?:{_DOT}|\.)[\w-]{{1,63}})+", re.I)
_LAST_LABEL = re.compile(r"[^\W_](?:[\w-]*[^\W_])?\Z")
# An "at" without brackets is mostly a plain word, so what follows must end in a known top-level domain.
TOP_DOMAINS = frozenset(
    "com org net edu gov mil int info biz name pro mobi jobs asia cat tel coop aero museum travel io ai dev app xyz "
    "online site shop store tech blog cloud email "
    "ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd "
    "cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge "
    "gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh "
    "ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw "
    "mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb "
    "sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk "
    "us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw".split())
_ODD = re.compile("[" + "".join(LOOK_ALIKES) + "！-～‐-―​-‍⁠﻿٠-٩۰-۹\U0001D400-\U0001D7FF]")
# Long dashes join numbers, but end an address.
_CHARACTER = r"(?P<dash>(?<=[0-9 )])[‐-―](?=[0-9 (]))|(?P<one>.)"
_RULES = re.compile(rf"(?P<digit>\b(?:{_DIGIT})\b[ ,-]*)|(?P<plus>\bplus\b[ -]*)|(?P<at>{_AT})|(?P<dot>{_DOT}|[ ,-]*\bdot\b[ ,-]*)"
                    rf"|{_CHARACTER}", re.I | re.S)
_CHARACTERS = re.compile(_CHARACTER, re.S)


def _plain_character(c: str) -> str:
    if c in LOOK_ALIKES:
        return LOOK_ALIKES[c]
    if c in "​‌‍⁠﻿":
        return ""
    if "٠" <= c <= "٩" or "۰" <= c <= "۹":
        return str(unicodedata.decimal(c))
    return unicodedata.normalize("NFKC", c) if "！" <= c <= "～" or c >= "\U0001D400" else c


def rewritten(text: str, start: int, end: int, spoken: bool = True) -> tuple[str, list[int], list[int]]:
    """A stretch of text without its disguises, and for each character the source it stands for.

    Words such as "at" and "two" are only rewritten where the stretch is ``spoken``.
    """
    out, firsts, lasts = [], [], []
    for match in (_RULES if spoken else _CHARACTERS).finditer(text, start, end):
        if match["dash"]:
            plain = "-"
        elif match["one"]:
            plain = _plain_character(match["one"])
        elif match["digit"]:
            plain = SPELLED_DIGITS[match["digit"].rstrip(" ,-").lower()]
        else:
            plain = "+" if match["plus"] else "@" if match["at"] else "."
        word = match[0].rstrip(" ,-") if spoken and match["digit"] else match[0]
        for c in plain:
            out.append(c)
            firsts.append(match.start())
            lasts.append(match.start() + len(word))
    return "".join(out), firsts, lasts


def _disguised(text: str) -> Iterator[tuple[int, int, bool]]:
    """Stretches that may hold disguised data, and whether the disguise is in words."""
    numbers = [m.span() for m in _DIGIT_RUN.finditer(text)
               if not m[0].isdecimal() and len(_DIGIT_PART.findall(m[0])) >= 7 and re.search("[a-z]", m[0], re.I)]
    yield from ((*span, True) for span in _merged([*numbers, *_addresses(text)]))
    if not text.isascii():
        odd = [(max(0, m.start() - 64), min(len(text), m.end() + 64)) for m in _ODD.finditer(text)]
        yield from ((*span, False) for span in _merged(odd))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, joined where they touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Disguised addresses, read outwards from each "at" or at sign.

    A bare "at" before a plain site name is ordinary English ("more at
    example.com"), so it counts only where a point is disguised too.
    """
    for sign in _SIGN.finditer(text):
        site = _SITE.match(text, sign.end())
        name = site and _NAME.search(text, max(0, sign.start() - 200), sign.start())
        if not name:
            continue
        ending = _LAST_LABEL.search(site[0])
        ending = ending[0].lower() if ending else ""
        if sign[0].strip().lower() != "at" or re.search(r"[\[({<]", site[0]):
            known = len(ending) > 1 and not ending.isdecimal()
        else:
            known = ending in TOP_DOMAINS and " dot " in (name[0] + site[0]).lower()
        if known:
            yield name.start(), site.end()


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """Plain spans, then disguised ones (``hidden_email`` and so on) that no plain one covers whole."""
    spans = plain_spans(text)
    taken = sorted((start, end) for _, start, end in spans)
    starts, reach = [start for start, _ in taken], [0, *accumulate((end for _, end in taken), max)]
    hidden = set()
    for start, end, spoken in _disguised(text):
        plain, firsts, lasts = rewritten(text, start, end, spoken)
        for kind, a, b in plain_spans(plain):
            if reach[bisect_right(starts, firsts[a])] < lasts[b - 1]:
                hidden.add((HIDDEN + kind, firsts[a], lasts[b - 1]))
    return spans + sorted(hidden, key=lambda s: (KINDS.index(s[0].removeprefix(HIDDEN)), s[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row: kind, start and end of each match in code points.

    A null text has no spans.  Repeated rows each get their own answer, and
    other columns are ignored.
    """
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in chunks(batches):
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in personal_spans(text or "")]
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, spans_type)],
                                             names=["doc_id", "spans"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")
