"""Personal data in texts, plain or disguised, by its position in the source.

Plain identifiers are found as they stand.  Then small transducers rewrite
lookalike characters, spelled digits and "at" and "dot" disguises, keeping for
every character where it came from; identifiers found in the rewritten text
are mapped back to the characters that spell them.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.textscan import slices

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like a Latin one.
LOOKALIKES = dict(zip("АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονɡıⅼ", "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXovgil"))
#: Other dots, hyphens and at signs.
SIGNS = {"․": ".", "。": ".", "｡": ".", "‧": ".", "‐": "-", "‑": "-", "‒": "-", "–": "-", "—": "-", "−": "-", "﹫": "@", "\xa0": " "}
#: Invisible characters that break up an identifier.
INVISIBLE = "\u200b\u200c\u200d\u2060\ufeff\xad"
#: Digits as words in English, German, French and Spanish.
NUMBER_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}

_OTHER_DIGITS = "٠-٩۰-۹०-९！-～"
_CHARACTER = re.compile(f"[{''.join(LOOKALIKES)}{''.join(SIGNS)}{INVISIBLE}{_OTHER_DIGITS}]")
_NUMBER = "|".join(sorted(NUMBER_WORDS, key=len, reverse=True))
_SPELLED = re.compile(rf"(?<!\w)(?:(?:plus|\+)[ ,-]*)?(?:{_NUMBER})(?:[ ,.-]{{1,3}}(?:{_NUMBER})){{6,}}(?!\w)", re.I)
_WORD = re.compile(r"\w+|\+")
_AT = re.compile(r"\s{0,3}[\[({<]\s{0,3}(?:at|@|arroba)\s{0,3}[\])}>]\s{0,3}", re.I)
_DOT = re.compile(r"\s{0,3}[\[({<]\s{0,3}(?:dot|\.|punkt|point|punto)\s{0,3}[\])}>]\s{0,3}", re.I)
_SPOKEN = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}( at )[\w-]{1,63}(?:(?: dot |\.)[\w-]{1,63})* dot [\w-]{1,63}(?![\w-])", re.I)
#: Texts without any of these need no rewriting.  One pass of a linear-time matcher.
_DISGUISED = (
    f"[{''.join(LOOKALIKES)}{''.join(SIGNS)}{INVISIBLE}]|[\\x{{660}}-\\x{{669}}\\x{{6f0}}-\\x{{6f9}}\\x{{966}}-\\x{{96f}}\\x{{ff01}}-\\x{{ff5e}}]"
    rf"|(?i:[\[({{<]\s*(?:at|@|arroba|dot|\.|punkt|point|punto)\s*[\])}}>]| at .{{1,140}} dot |(?:{_NUMBER})(?:[ ,.-]{{1,3}}(?:{_NUMBER})){{6}})"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    plain: bool


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # no match starts before this
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def find_plain(text: str) -> list[Span]:
    """Identifiers as they stand, leftmost and without overlap within a kind, sorted by kind and start."""
    out = [Span("email", *span, True) for span in _emails(text)]
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in found[0].split(".")):
            out.append(Span("ip", *found.span(), True))
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            out.append(Span("card", *found.span(), True))
    for found in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, found[0])) <= 15:
            out.append(Span("phone", *found.span(), True))
    return out


class Rewritten:
    """A text with some spans replaced, and the way back from its characters to the source."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        parts, self.starts, self.sources, at, size = [], [0], [(0, None)], 0, 0
        for start, end, new in sorted(edits):
            if start < at:
                continue
            parts += [text[at:start], new]
            size += start - at
            self.starts += [size, size + len(new)]
            self.sources += [(start, end), (end, None)]
            size, at = size + len(new), end
        self.text = "".join([*parts, text[at:]])

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """Where a span comes from, and whether an edit had a part in it."""
        a, b = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        first, edited = self.sources[a]
        last, upto = self.sources[b]
        begin = first if edited is not None else first + start - self.starts[a]
        return begin, upto if upto is not None else last + end - self.starts[b], a != b or edited is not None


def _character(found: re.Match) -> str:
    c = found[0]
    if c in INVISIBLE:
        return ""
    return LOOKALIKES.get(c) or SIGNS.get(c) or unicodedata.normalize("NFKC", c if not c.isdigit() else str(unicodedata.digit(c)))


def _edits(text: str) -> Iterator[tuple[int, int, str]]:
    for found in _CHARACTER.finditer(text):
        yield *found.span(), _character(found)


def _disguises(text: str) -> Iterator[tuple[int, int, str]]:
    for found in _SPELLED.finditer(text):
        digits = "".join("+" if w.lower() in ("plus", "+") else NUMBER_WORDS[w.lower()] for w in _WORD.findall(found[0]))
        yield *found.span(), digits
    for found in _SPOKEN.finditer(text):
        yield *found.span(1), "@"
        for dot in re.compile(" dot ", re.I).finditer(text, found.end(1), found.end()):
            yield *dot.span(), "."
    for pattern, sign in ((_AT, "@"), (_DOT, ".")):
        for found in pattern.finditer(text):
            yield *found.span(), sign


def _covered(start: int, end: int, spans: list[Span]) -> bool:
    """Whether spans, sorted by start, hold every character from ``start`` to ``end``."""
    for span in spans:
        if span.start <= start < span.end:
            start = span.end
    return start >= end


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only rewriting shows in full; those that plain ones cover are left out."""
    letters = Rewritten(text, list(_edits(text)))
    words = Rewritten(letters.text, list(_disguises(letters.text)))
    out, known = [], sorted(plain, key=lambda s: s.start)
    for kind, start, end, _ in find_plain(words.text):
        start, end, by_word = words.source(start, end)
        start, end, by_letter = letters.source(start, end)
        if (by_word or by_letter) and not _covered(start, end, known):
            out.append(Span(kind, start, end, False))
    return out


def _found(texts: pa.Array) -> Iterator[list[Span]]:
    marked = pc.match_substring_regex(texts, "[0-9@]").fill_null(False).to_pylist()
    disguised = pc.match_substring_regex(texts, _DISGUISED).fill_null(False).to_pylist()
    for text, some, hidden in zip(texts.to_pylist(), marked, disguised):
        spans = find_plain(text) if some else []
        if hidden:
            spans = sorted(spans + find_disguised(text, spans), key=lambda s: (KINDS.index(s.kind), s.start))
        yield spans


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        spans = pa.array([[s._asdict() for s in found] for found in _found(batch.column("text"))], pa.list_(_SPAN))
        yield pa.RecordBatch.from_arrays([batch.column("id"), spans], ["id", "spans"])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, spans)`` for every row: kind, start and end in code points, and whether the span is plain.

    Spans are sorted by kind (email, ip, card, phone) and start.  A null text has none.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    kind = "id long, spans array<struct<kind string, start long, end long, plain boolean>>"
    return texts.mapInArrow(_spans, kind).withColumnRenamed("id", id_column)


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first stands for all."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at : span.start], f"[{span.kind}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]]) if spans else text


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal data in its texts masked; all other columns stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            texts = batch.column(text_column)
            new = pa.array([masked(t, s) for t, s in zip(texts.to_pylist(), _found(texts))], texts.type)
            yield batch.set_column(batch.schema.get_field_index(text_column), text_column, new)

    return docs.mapInArrow(run, docs.schema)
