"""Personal data in texts, plain or disguised, as spans of the source text.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
in the text itself.  A transducer then rewrites disguises (look-alike
characters, spelled digits, ``(at)`` and ``dot``) to plain characters and notes
the source span of every character that it writes.  What the same detectors
find in the rewritten text maps back to exact spans of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

# Possessive repeats and the look-behind keep the scan linear; they match what the plain patterns match.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
               "six": "6", "seven": "7", "eight": "8", "nine": "9"}
# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ј": "j", "ѕ": "s",
               "к": "k", "м": "m", "т": "t", "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O",
               "Р": "P", "С": "C", "Т": "T", "Х": "X", "α": "a", "ο": "o", "ν": "v", "ρ": "p", "ι": "i", "Ο": "O"}
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Blocks with look-alikes: Greek and Cyrillic, full-width forms, mathematical letters and digits.
_ODD = rf"[{INVISIBLE}\u0370-\u04ff\uff01-\uff5e\U0001d400-\U0001d7ff]"

_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
# Several in a row, among them digits that stand alone, or one beside a spelled dot.
_DIGITS = rf"\b{_WORD}(?:[ -](?:{_WORD}|[0-9])\b)++|(?<=[ ]dot[ ]){_WORD}\b|\b{_WORD}(?=[ ]dot[ ])"
_AT = r"[ ]?[(\[{<][ ]?at[ ]?[)\]}>][ ]?"
_DOT = r"[ ]?[(\[{<][ ]?dot[ ]?[)\]}>][ ]?"
_PLAIN_AT = r"(?<=[A-Za-z0-9])[ ]at[ ](?=[A-Za-z0-9-]{1,63}(?:[ ]dot[ ]|[ ]?[(\[{<][ ]?dot)[ A-Za-z0-9)\]}>])"
_PLAIN_DOT = r"(?<=[A-Za-z0-9])[ ]dot[ ](?=[A-Za-z0-9])"
_DISGUISE = re.compile(rf"(?P<at>{_AT}|{_PLAIN_AT})|(?P<dot>{_DOT}|{_PLAIN_DOT})|(?P<digits>{_DIGITS})"
                       rf"|(?P<odd>{_ODD})",
                       re.IGNORECASE)
_HINT = re.compile(rf"[(\[{{<][ ]?(?:at|dot)\b|[ ]dot[ ]|\b{_WORD}[ -](?:{_WORD}\b|[0-9])"
                   rf"|{_ODD}", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping matches of each kind; a match that fails its check is dropped."""
    found, end = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append(("email", start, end))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


@lru_cache(maxsize=4096)
def _plain_character(char: str) -> str:
    """The ASCII character that ``char`` looks like; nothing if it is invisible; itself otherwise."""
    if char in INVISIBLE:
        return ""
    same = LOOK_ALIKES.get(char) or unicodedata.normalize("NFKC", char)
    return same if len(same) == 1 and same.isascii() else char


def undisguise(text: str) -> tuple[str, list[int], list[int], list[int]]:
    """Rewrite disguises; also give the source start and end of each character written, and what was rewritten."""
    out, starts, ends, changed, at = [], [], [], [], 0
    size = 0

    def write(new: str, start: int, end: int) -> None:
        nonlocal size
        out.append(new)
        starts.extend([start] * len(new))
        ends.extend([end] * len(new))
        changed.extend(range(size, size + len(new)))
        size += len(new)

    for m in _DISGUISE.finditer(text):
        out.append(text[at:m.start()])
        starts.extend(range(at, m.start()))
        ends.extend(range(at + 1, m.start() + 1))
        size += m.start() - at
        at = m.end()
        if m["at"]:
            write("@", m.start(), m.end())
        elif m["dot"]:
            write(".", m.start(), m.end())
        elif m["digits"]:
            for word in re.finditer(r"[A-Za-z]+|[0-9]", m[0]):
                write(DIGIT_WORDS.get(word[0].lower(), word[0]), m.start() + word.start(), m.start() + word.end())
        else:
            write(_plain_character(m[0]), m.start(), m.end())
    out.append(text[at:])
    starts.extend(range(at, len(text)))
    ends.extend(range(at + 1, len(text) + 1))
    return "".join(out), starts, ends, changed


def find_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All spans of a text by kind, then start, in code points, the end exclusive.

    A disguised one is added unless a plain span of its kind covers it: the plain
    patterns often match a fragment of a disguised address or number.
    """
    if not text:
        return []
    found = [(*span, False) for span in plain_spans(text)]
    if _HINT.search(text):
        plain, starts, ends, changed = undisguise(text)
        flags = bytearray(len(plain) + 1)
        for i in changed:
            flags[i] = 1
        taken = {kind: sorted(s[1:3] for s in found if s[0] == kind) for kind in KINDS}
        for kind, start, end in plain_spans(plain):
            if 1 in flags[start:end]:
                first, last = starts[start], ends[end - 1]
                before = bisect_right(taken[kind], (first, len(text)))  # plain spans that start no later than this one
                if not before or taken[kind][before - 1][1] < last:
                    found.append((kind, first, last, True))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_spans(text: Column) -> Column:
    """An array of the spans of personal data in a text; empty for a null or empty text."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "disguised"), s)) for s in find_spans(t)]
                          for t in texts])

    return spans(text)


def mask_text(text: Column) -> Column:
    """The text with each span of personal data replaced by its kind in angle brackets; null stays null."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([_masked(t) for t in texts], dtype=object)

    return mask(text)


def _masked(text: str | None) -> str | None:
    parts, at = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text
