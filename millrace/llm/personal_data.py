"""Finding e-mail and IP addresses, card numbers and phone numbers, also where they are disguised.

Plain occurrences are matched in the text itself.  For disguised ones, small transducers rewrite
look-alike letters, spelled digits and ``at``/``dot`` words, the same patterns run over the rewritten
text, and what they find is mapped back to the characters it came from.  Every pattern takes time in
proportion to the text, however long a run of letters or digits is.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from millrace.llm.tasks import schema_with, ship_code

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters, each followed by the Latin letter that looks like it.
_LOOKALIKES = "аa вb еe кk мm оo рp сc тt уy хx іi јj ѕs АA ВB ЕE КK МM НH ОO РP СC ТT ХX οo αa νv ρp ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX"
_DIGIT_WORDS = "zero one two three four five six seven eight nine".split()


def _plain_characters() -> dict[int, str]:
    """Look-alikes, and full-width and mathematical forms of ASCII, each as one plain character."""
    forms = (*range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800), *range(0x2460, 0x2469))
    plain = {code: form for code in forms if len(form := unicodedata.normalize("NFKC", chr(code))) == 1 and form.isascii()}
    return plain | {ord(pair[0]): pair[1] for pair in _LOOKALIKES.split()}


_PLAIN = _plain_characters()
_LOOKS_ODD = re.compile("[Α-ωЀ-џ①-⑨！-～\U0001d400-\U0001d7ff]")
_OPEN, _CLOSE = r"[ \t]{0,3}[\[({<][ \t]{0,3}", r"[ \t]{0,3}[\])}>][ \t]{0,3}"
_SPELLED = "|".join(_DIGIT_WORDS)
_DISGUISES = re.compile(
    rf"(?P<at>{_OPEN}at{_CLOSE}|[ ]at[ ](?=[a-z0-9-]{{1,63}}(?:[ ]dot[ ]|{_OPEN}dot{_CLOSE})))"
    rf"|(?P<dot>{_OPEN}dot{_CLOSE}|(?<=[a-z0-9])[ ]dot[ ](?=[a-z0-9]))"
    rf"|(?P<digits>\b(?:plus[ ])?(?:{_SPELLED})(?:[ ,-]{{1,2}}(?:{_SPELLED}|dot)){{3,}}\b)",
    re.IGNORECASE,
)
_HINTS = re.compile(rf"\bdot\b|[\[({{<][ \t]{{0,3}}at\b|\b(?:{_SPELLED})[ ,-]{{1,2}}(?:{_SPELLED})\b", re.IGNORECASE)
_SPELLED_WORD = re.compile(rf"{_SPELLED}|dot|plus", re.IGNORECASE)

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    doubled = [int(digit) * 2 for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(value - 9 if value > 9 else value for value in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - len(before) + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end(), "email"
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def plain_spans(text: str) -> list[Span]:
    """Start, end (exclusive) and kind of every undisguised occurrence, by start, then kind."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
            if all(len(part) < 4 and int(part) < 256 for part in parts):
                spans.append((*match.span(), "ip"))
        for match in _CARD.finditer(text):
            if match.end() - match.start() >= 12:
                digits = match[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    spans.append((*match.span(), "card"))
        for match in _PHONE.finditer(text) if "+" in text else ():
            if 9 <= len(_DIGIT.findall(match[0])) <= 15:
                spans.append((*match.span(), "phone"))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def _rewritten(match: re.Match[str]) -> str:
    if match["at"]:
        return "@"
    if match["dot"]:
        return "."
    signs = {"dot": ".", "plus": "+"} | {word: str(value) for value, word in enumerate(_DIGIT_WORDS)}
    return "".join(signs[word.lower()] for word in _SPELLED_WORD.findall(match[0]))


def disguised_spans(text: str) -> list[Span]:
    """Start, end and kind, in the text as given, of what shows only after undoing disguises."""
    odd = not text.isascii() and _LOOKS_ODD.search(text)
    if not odd and not _HINTS.search(text):
        return []
    plain = text.translate(_PLAIN) if odd else text
    pieces, written, source = [], 0, 0
    starts, origins, ends = [], [], []

    def add(piece: str, start: int, end: int) -> None:
        nonlocal written
        starts.append(written)
        origins.append(start)
        ends.append(end if len(piece) != end - start else -1)
        pieces.append(piece)
        written += len(piece)

    for match in _DISGUISES.finditer(plain):
        add(plain[source : match.start()], source, match.start())
        add(_rewritten(match), *match.span())
        source = match.end()
    add(plain[source:], source, len(plain))

    def origin(place: int, end: bool) -> int:
        piece = bisect_right(starts, place) - 1
        if ends[piece] < 0:
            return origins[piece] + place - starts[piece] + end
        return ends[piece] if end else origins[piece]

    return [(origin(start, False), origin(end - 1, True), kind) for start, end, kind in plain_spans("".join(pieces))]


def find_personal_data(texts: DataFrame, *, text: str = "text") -> DataFrame:
    """Add ``personal_data`` to every row: an array of kind, start, end (exclusive) and disguised.

    Places count characters (code points) of the text.  Entries are sorted by start, then kind in
    the order of ``KINDS``, then end.  A disguised entry is left out only if a plain one of its kind
    covers it; a longer one stands beside the plain fragments that it holds.  A null or empty text has
    none.  A column of that name is replaced; rows and other columns stay.
    """
    ship_code(texts.sparkSession)
    kept = texts.drop("personal_data")
    entries_type = "personal_data array<struct<kind: string, start: long, end: long, disguised: boolean>>"

    def entries(value: str | None) -> list[dict]:
        if not value:
            return []
        plain = plain_spans(value)
        hidden = [span for span in disguised_spans(value) if not any(own[0] <= span[0] and span[1] <= own[1] and own[2] == span[2] for own in plain)]
        found = [(*span, False) for span in plain] + [(*span, True) for span in hidden]
        found.sort(key=lambda span: (span[0], KINDS.index(span[2]), span[1]))
        return [{"kind": kind, "start": start, "end": end, "disguised": disguised} for start, end, kind, disguised in found]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(personal_data=[entries(value) for value in batch[text]])

    return kept.mapInPandas(find, schema_with(kept, entries_type))
