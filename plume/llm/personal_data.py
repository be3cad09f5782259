"""Personal data in running text, disguised identifiers included, with offsets into the source text.

A text is searched twice.  First as it stands, for plain identifiers.
Then transducers rewrite what disguises an identifier: characters that
only look like Latin ones, digits spelled as words, and ``at`` and ``dot``
in place of the signs.  Each rewrite keeps where its piece came from, so
an identifier found in the rewritten text is reported by its place in the
source text.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume.llm.text import extended

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
_SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])
)

# Every run of characters is read once, whether or not an identifier follows, so the time stays linear.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LONG_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9]){11}")

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(
    zip(
        "АВЕЅІЈКМНОРСТУХаеѕіјорсухԁһԛԝ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧανορ",
        "ABESIJKMHOPCTYXaesijopcyxdhqw" "ABEZHIKMNOPTYXavop",
        strict=True,
    )
)
#: Full stops, at signs, dashes and spaces of other scripts and widths.
SIGNS = {"\u2024": ".", "\u3002": ".", "\uff61": ".", "\ufe52": ".", "\ufe6b": "@"} | dict.fromkeys("\u2010\u2011\u2013\u2212", "-") | {"\u00a0": " "}

#: Digits from zero to nine as words, in English, German, French and Spanish.
SPELLED = [
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
]
#: Endings that a domain must have before a bare "at" between words is read as a sign.
ENDINGS = "com org net edu gov info biz name io co me us uk eu de at ch fr es it nl example test"

_DIGIT_OF = {word: str(digit) for words in SPELLED for digit, word in enumerate(words.split())}
_DIGIT = "|".join(sorted(_DIGIT_OF, key=len, reverse=True))
#: Soft hyphens, zero-width characters and byte-order marks.
_UNSEEN = r"\u00ad\u200b-\u200d\u2060\ufeff"
_OPEN, _CLOSE = r"[\[({<]\s{0,3}", r"\s{0,3}[\])}>]"
_DOT = rf"(?:\s{{1,3}}dot\s{{1,3}}|\s{{0,3}}{_OPEN}(?:dot|\.){_CLOSE}\s{{0,3}})"
_LABEL = "[a-z0-9-]{1,63}"

#: One of these is in every lower-cased text that the rewriting below could find an identifier in.
_DISGUISES = [
    re.compile(rf"\b(?:{_DIGIT})[\s,-]{{1,3}}(?:{_DIGIT})\b"),
    re.compile(rf"\bdot\b|{_OPEN}(?:at|dot|@|\.){_CLOSE}|[0-9][oli][0-9]|[{_UNSEEN}]"),
]
_REWRITE = re.compile(
    rf"""(?P<gone>[{_UNSEEN}]+)
    |(?P<at>\s{{0,3}}{_OPEN}(?:at|@){_CLOSE}\s{{0,3}}
        |(?<=[\w%+-])\s{{1,3}}at\s{{1,3}}(?={_LABEL}(?:(?:{_DOT}|\.){_LABEL}){{0,5}}{_DOT}(?:{"|".join(ENDINGS.split())})\b))
    |(?P<dot>(?<=\w){_DOT}(?=\w))
    |(?P<plus>\bplus\s{{1,3}}(?=[0-9]|(?:{_DIGIT})\b))
    |(?P<digit>\b(?:{_DIGIT})\b)(?:[\s,-]{{1,3}}(?=(?:{_DIGIT})\b))?
    |(?<=[0-9])(?P<round>[Oo])(?=[0-9])
    |(?<=[0-9])(?P<tall>[lI])(?=[0-9])""",
    re.IGNORECASE | re.VERBOSE,
)
_SIGN_OF = {"gone": "", "at": "@", "dot": ".", "plus": "+", "round": "0", "tall": "1"}


@cache
def _plain_characters() -> dict[int, str]:
    """One ASCII character for every character that passes for it."""
    table = {ord(c): plain for c, plain in (LOOKALIKES | SIGNS).items()}
    table |= {wide: chr(wide - 0xFEE0) for wide in range(0xFF01, 0xFF5F)}
    for point in range(128, sys.maxunicode + 1):
        if (digit := unicodedata.decimal(chr(point), None)) is not None:
            table[point] = str(digit)
    return table


def _western(text: str) -> bool:
    """Whether a text has Latin-1 characters only, of which just the no-break space passes for another."""
    try:
        return text.isascii() or "\u00a0" not in text and bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


def _luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every undisguised identifier; matches of one kind never overlap."""
    if "@" in text:
        yield from (("email", *m.span()) for m in _EMAIL.finditer(text) if m[1])
    if text.count(".") >= 3:
        for m in _IP.finditer(text):
            if m[1] and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                yield "ip", *m.span()
    if _LONG_NUMBER.search(text):
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                yield "card", *m.span()
    if "+" in text:
        yield from (("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15)


class Rewritten:
    """A text without disguises, and where each of its characters stood before."""

    def __init__(self, source: str):
        plain = source if _western(source) else source.translate(_plain_characters())
        self.changed = plain != source
        pieces, self.new, self.old_start, self.old_end = [], [0], [0], [0]
        length = at = 0
        lowered = plain.lower()
        for m in _REWRITE.finditer(plain) if any(d.search(lowered) for d in _DISGUISES) else ():
            sign = _DIGIT_OF[m["digit"].lower()] if m["digit"] else _SIGN_OF[m.lastgroup]
            pieces += [plain[at : m.start()], sign]
            length += m.start() - at
            self._mark(length, m.start(), m.end("digit") if m["digit"] else m.end())
            length += len(sign)
            self._mark(length, m.end(), m.end())
            at, self.changed = m.end(), True
        self.text = "".join([*pieces, plain[at:]]) if pieces else plain

    def _mark(self, new: int, start: int, end: int) -> None:
        self.new.append(new)
        self.old_start.append(start)
        self.old_end.append(end)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """The source characters that ``text[start:end]`` came from."""
        first, last = bisect_right(self.new, start) - 1, bisect_right(self.new, end - 1) - 1
        into = end - 1 - self.new[last]
        begins = self.old_start[first] + start - self.new[first]
        return begins, max(self.old_start[last] + into + 1, self.old_end[last] if into == 0 else 0)


def identifiers(text: str) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it was disguised, of all identifiers in a text, by start and kind.

    All plain identifiers are there.  A disguised one is left out where a
    plain one of its kind already covers it.
    """
    plain = list(plain_identifiers(text))
    found = [(*span, False) for span in plain]
    rewritten = Rewritten(text)
    if rewritten.changed:
        for kind, start, end in plain_identifiers(rewritten.text):
            start, end = rewritten.source_span(start, end)
            if not any(k == kind and a <= start and end <= b for k, a, b in plain):
                found.append((kind, start, end, True))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[3], s[2]))


def find_personal_data(documents: DataFrame, text_col: str = "text", out: str = "spans") -> DataFrame:
    """``documents`` with ``out``: the e-mail, IP, card and phone identifiers in each text.

    Offsets count characters (code points); ends are exclusive.  A text that
    is null or empty has an empty list.  All other columns stay as they are,
    except that one already named ``out`` is replaced.
    """
    kept = documents.drop(out)
    place = kept.columns.index(text_col)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "end", "disguised")
        for batch in batches:
            spans = [[dict(zip(names, s, strict=True)) for s in identifiers(t.as_py() or "")] for t in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, _SPAN_TYPE)], [*batch.schema.names, out])

    return kept.mapInArrow(search, extended(kept.schema, f"`{out}` {SPANS}"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
