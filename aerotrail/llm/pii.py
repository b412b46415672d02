"""Personal data in texts, plain and disguised, with offsets into the text as it was written.

Plain identifiers are found in the text itself. Then the text passes a chain of
transducers that undo disguises: look-alike letters and digits of other scripts
become ASCII, invisible characters go, spelled digits become digits, and forms
of "at" and "dot" become their signs. Each keeps, for every character it
writes, the stretch of source characters that it came from. Identifiers found
in the normalised text are mapped back through these stretches, and those that
touch no plain one of their kind are added.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrail.llm.common import send_library, with_text_ids

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
IP_HINT = re.compile(r"\.[0-9]+\.[0-9]+\.[0-9]")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[str, int, int]


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def luhn(digits: list[int]) -> bool:
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each sign is tried once with all local characters before it."""
    free, sign = 0, text.find("@")
    while sign >= 0:
        before = text[free:sign]
        local = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, sign + 1) if local else None
        if domain:
            yield sign - local, domain.end()
        free = domain.end() if domain else sign + 1
        sign = text.find("@", free)


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by kind and place."""
    found: list[Span] = [("email", *s) for s in emails(text)]
    if IP_HINT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


# Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(
    zip(
        "аАВсСеЕНіІјЈКмМоОрРѕЅТуУхХԁԛԝһΑΒΕΖΗΙΚΜΝΟΡΤΥΧονιı",
        "aABcCeEHiIjJKmMoOpPsSTyYxXdqwhABEZHIKMNOPTYXoviı".replace("ı", "i"),
        strict=True,
    )
)
# Digits as they are spelled in the corpus languages.
SPELLED = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9", "oh": "0",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7",
    "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7",
    "ocho": "8", "nueve": "9",
}
DIGIT_WORDS = {*SPELLED, "dot", "point", "plus"}
_DIGIT = "(?:" + "|".join(sorted(SPELLED, key=len, reverse=True)) + ")"
_WORD = r"[A-Za-z0-9_%+-]+"
_ONE = rf"(?:{_DIGIT}|[0-9]+)(?!\w)"
# Spelled and written digits in a row, perhaps after a plus sign and with points between them.
SPELLED_RUN = re.compile(
    rf"(?<!\w)(?:plus\x20{{1,3}})?{_ONE}(?:[\x20.,()-]{{1,3}}(?:(?:dot|point)\x20{{1,3}})?{_ONE})*+", re.IGNORECASE
)
SPELLED_WORD = re.compile(rf"(?<!\w)(?:{_DIGIT}|plus|dot|point)(?!\w)", re.IGNORECASE)
BRACKETED = re.compile(r"\s{0,3}([(\[{<])\s?(at|dot|punkt|point|punto|arroba|@|\.)\s?[)\]}>]\s{0,3}", re.IGNORECASE)
SPOKEN = re.compile(
    rf"(?<![A-Za-z0-9_%+.-]){_WORD}(?:(?:\x20dot\x20|\.){_WORD}){{0,4}}(\x20(?:at|arroba)\x20|\s?@\s?)"
    rf"{_WORD}(?:(?:\x20(?:dot|punkt|point|punto|\.)\x20|\.){_WORD}){{1,5}}",
    re.IGNORECASE,
)
SPOKEN_SIGN = re.compile(r"\x20(at|arroba|dot|punkt|point|punto|\.)\x20|\s?@\s?", re.IGNORECASE)
BRACKET_HINT = re.compile(r"[(\[{<]\s?(?:[aA@.]|[dD][oO][tT]|[pP][uUoO])")
SPOKEN_HINTS = (" dot ", " punkt ", " punto ", " point ", " arroba ", " @", "@ ")


@lru_cache(maxsize=4096)
def plain_character(c: str) -> str:
    """The ASCII character that ``c`` looks like; itself if there is none, nothing if it is invisible."""
    if c in LOOKALIKES:
        return LOOKALIKES[c]
    if unicodedata.category(c) == "Cf":
        return ""
    if (digit := unicodedata.decimal(c, None)) is not None:
        return str(digit)
    if unicodedata.category(c) == "Zs":
        return " "
    if unicodedata.category(c) == "Pd" or c == "−":
        return "-"
    wide = unicodedata.normalize("NFKC", c)
    return wide if len(wide) == 1 and wide.isascii() else c


class Mapped:
    """A text with the source stretch of each of its characters."""

    def __init__(self, text: str) -> None:
        self.text, self.begins, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def rewrite(self, changes: list[tuple[int, int, str]]) -> None:
        """Put each text in place of its stretch; changes come in order and don't overlap."""
        if not changes:
            return
        text, begins, ends, at = [], [], [], 0
        for start, end, new in changes:
            text += self.text[at:start], new
            begins += self.begins[at:start]
            ends += self.ends[at:start]
            begins += [self.begins[start]] * len(new)
            ends += [self.ends[end - 1]] * len(new)
            at = end
        self.text = "".join([*text, self.text[at:]])
        self.begins, self.ends = begins + list(self.begins[at:]), ends + list(self.ends[at:])


def _sign(word: str) -> str:
    return "@" if word.strip().lower() in ("at", "arroba", "@") else "."


def _spoken_changes(text: str) -> list[tuple[int, int, str]]:
    out = []
    for m in SPOKEN.finditer(text):
        spelled_at = not m[1].strip() == "@"
        if spelled_at and not re.search(r"\x20(?:dot|punkt|point|punto)\x20", m[0][m.start(1) - m.start() :], re.IGNORECASE):
            continue  # "meet me at example.com" names a site, not an address
        out += [(m.start() + s.start(), m.start() + s.end(), _sign(s[0])) for s in SPOKEN_SIGN.finditer(m[0])]
    return out


def _digit_changes(text: str) -> list[tuple[int, int, str]]:
    out = []
    for run in SPELLED_RUN.finditer(text):
        words = list(SPELLED_WORD.finditer(run[0]))
        if len(words) < 3 or not any(w[0].lower() in SPELLED for w in words):
            continue
        for w in words:
            low = w[0].lower()
            sign = SPELLED.get(low) or ("+" if low == "plus" else ".")
            start, end = run.start() + w.start(), run.start() + w.end()
            if sign in "+.":  # signs stand next to their digits
                end += text[end : end + 1] == " "
                start -= sign == "." and text[start - 1 : start] == " "
            out.append((start, end, sign))
    return out


def _disguises(text: str) -> tuple[bool, bool, bool]:
    """Whether bracketed signs, spoken signs and spelled digits can occur; cheap, and never wrongly false."""
    low = text.lower()
    apart = low
    for sign in ",.()-":
        apart = apart.replace(sign, " ")
    words = bytes(map(DIGIT_WORDS.__contains__, apart.split()))
    return bool(BRACKET_HINT.search(text)), any(h in low for h in SPOKEN_HINTS), b"\1\1" in words


def undisguised(text: str) -> Mapped | None:
    """The text with disguises undone, or None if it has none."""
    changes = []
    if not text.isascii() and any(plain_character(c) != c for c in set(text) if c > "\x7f"):
        changes = [(i, i + 1, new) for i, c in enumerate(text) if c > "\x7f" and (new := plain_character(c)) != c]
    mapped = Mapped(text)
    mapped.rewrite(changes)
    bracketed, spoken, spelled = _disguises(mapped.text)
    if not (changes or bracketed or spoken or spelled):
        return None
    if bracketed:
        mapped.rewrite([(m.start(), m.end(), _sign(m[2])) for m in BRACKETED.finditer(mapped.text)])
    if spoken:
        mapped.rewrite(_spoken_changes(mapped.text))
    if spelled:
        mapped.rewrite(_digit_changes(mapped.text))
    return mapped


def find_personal_data(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans, and all spans: the plain ones and disguised ones beside them, by kind and start."""
    base = plain_spans(text)
    mapped = undisguised(text)
    if mapped is None:
        return base, base
    everything = list(base)
    for kind, start, end in plain_spans(mapped.text):
        low, high = mapped.begins[start], mapped.ends[end - 1]
        if not any(k == kind and low < e and s < high for k, s, e in base):
            everything.append((kind, low, high))
    return base, sorted(everything, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per input row: ``doc_id``, and ``plain`` and ``found``, arrays of (kind, start, end).

    Offsets count code points, ends are exclusive. A null text has no spans.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [find_personal_data(t) for t in batch["text"].fillna("")]
            spans = [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in p[i]] for p in pairs] for i in (0, 1)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "plain": spans[0], "found": spans[1]})

    span = "array<struct<kind: string, start: int, end: int>>"
    send_library(docs.sparkSession)
    rows, kind = with_text_ids(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")), "doc_id")
    found = rows.mapInPandas(scan, f"doc_id string, plain {span}, found {span}")
    return found.withColumn("doc_id", F.col("doc_id").cast(kind))


def span_list(spans: str) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the plain spans and the list of all spans of every document."""

    def count(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data(docs).select(
        "doc_id", *(count(k) for k in KINDS), F.sha2(span_list("plain"), 256).alias("base_sha256"), span_list("found").alias("spans")
    )
