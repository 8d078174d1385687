"""Finding personal data, also where it is disguised, at its place in the source text.

E-mail addresses, IP addresses, payment cards and phone numbers are found as they
stand. Then small transducers undo disguises: look-alike letters and digits of
other scripts, invisible characters, spelled digits, and ``(at)`` or ``dot``. Each
output character remembers the source characters that it came from, so what is
found in the plain version is reported, and masked, where it stands in the
source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = {
    **dict(zip("АВЕКМНОРСТУХІЈЅ", "ABEKMHOPCTYXIJS", strict=True)),
    **dict(zip("авекмнорстухіјѕԁһӏ", "abekmhopctyxijsdhl", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
    **dict(zip("αικνορτυχ", "aikvoptux", strict=True)),
    **dict(zip("‐‑‒–—−․。", "------..", strict=True)),
}
#: Digits as words, by value, in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero oh null zéro cero",
    "one eins un uno",
    "two zwei deux dos",
    "three drei trois tres",
    "four vier quatre cuatro",
    "five fünf cinq cinco",
    "six sechs seis",
    "seven sieben sept siete",
    "eight acht huit ocho",
    "nine neun neuf nueve",
)
_DIGIT_OF = {word: str(value) for value, words in enumerate(DIGIT_WORDS) for word in words.split()} | {"plus": "+", "más": "+"}
_AT, _DOT = "at|ät|arroba|arobase", "dot|punkt|point|punto"
#: Endings that make ``name at host point ending`` an address, not prose like "at boiling point it"; after other words any ending does.
_ENDING = "com|org|net|edu|gov|info|io|co|us|uk|eu|de|fr|es"
#: Words before "dot" that belong to prose, as in "look at the dot here".
_NO_HOST = "the|this|that|a|an|one|each|every|any|some|which|what|my|your|his|her|its|our|their"

#: Signs that look like a hyphen or dot but, next to a whole address, separate it from prose.
_BREAKS = "–—。"

_FOREIGN = re.compile(r"[^\x00-\xac\xae-ſ]")
_DIGIT_WORD = "|".join(_DIGIT_OF)
_SPELLED = re.compile(rf"\b(?:(?:{_DIGIT_WORD})\b|[0-9]{{1,4}}(?=\x20(?:{_DOT})\x20))(?:(?:[\x20,-]{{1,3}}|\x20?\.\x20?|\x20(?:{_DOT})\x20)(?:{_DIGIT_WORD}|[0-9]{{1,4}})\b){{2,}}", re.I)
_SPELLED_PART = re.compile(rf"(?P<word>{_DIGIT_WORD})|(?P<dot>\x20?(?:\.|\b(?:{_DOT})\b)\x20?)|(?P<digits>[0-9]+)|(?P<gap>[\x20,-]+)", re.I)
_BRACKETED = re.compile(rf"\x20?[\[({{<]\x20?(?:(?P<at>{_AT}|@)|(?:{_DOT}|\.))\x20?[\])}}>]\x20?", re.I)
_HOST = rf"[A-Za-z0-9-]+(?:(?:\x20(?:{_DOT})\x20|\.)[A-Za-z0-9-]+)*"
_SPOKEN = re.compile(
    rf"(?<=[A-Za-z0-9])(?P<at>\x20(?:at|ät|(?P<sure>arroba|arobase))\x20)"
    rf"(?:(?!(?:{_NO_HOST})\x20){_HOST}\x20(?:dot|punkt|punto|(?(sure)point|(?!)))\x20[A-Za-z]{{2,}}|{_HOST}\x20(?:{_DOT})\x20(?:{_ENDING}))\b",
    re.I,
)
_SPOKEN_DOT = re.compile(rf"\x20(?:{_DOT})\x20", re.I)
_LETTER_IN_NUMBER = re.compile(r"(?<=[0-9])[OoIl](?=[0-9])")


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_plain(text: str) -> dict[str, list[Span]]:
    """The spans of each kind as they stand: leftmost, not overlapping within a kind."""

    def digits(found: re.Match) -> str:
        return re.sub("[^0-9]", "", found[0])

    return {
        "email": list(_emails(text)),
        "ip": [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in _CARD.finditer(text) if m.end() - m.start() >= 14 and 14 <= len(d := digits(m)) <= 19 and _passes_luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 10 <= len(digits(m)) <= 15] if "+" in text else [],
    }


Rewrite = tuple[int, int, str]


def _plain_letters(text: str) -> Iterator[Rewrite]:
    """Look-alikes and compatibility forms become ASCII; invisible characters vanish."""
    if not text.isascii():
        for found in _FOREIGN.finditer(text):
            char = found[0]
            if unicodedata.category(char) == "Cf":
                yield *found.span(), ""
            else:
                plain = LOOK_ALIKES.get(char) or unicodedata.normalize("NFKC", char)
                value = unicodedata.digit(char, None)
                plain = str(value) if value is not None else plain
                if plain != char and plain.isascii():
                    yield *found.span(), plain


def _plain_digits(text: str) -> Iterator[Rewrite]:
    """Runs of three or more spelled digits, or numerals with spoken dots, lose their gaps; letters inside numbers become digits."""
    for run in _SPELLED.finditer(text):
        for part in _SPELLED_PART.finditer(text, *run.span()):
            if part["word"]:
                yield *part.span(), _DIGIT_OF[part["word"].lower()]
            elif not part["digits"]:
                yield *part.span(), "." if part["dot"] else ""
    for found in _LETTER_IN_NUMBER.finditer(text):
        yield *found.span(), "0" if found[0] in "Oo" else "1"


def _plain_signs(text: str) -> Iterator[Rewrite]:
    """``[at]``, ``(dot)`` and ``name at host dot com`` get their signs back."""
    for found in _BRACKETED.finditer(text):
        yield *found.span(), "@" if found["at"] else "."
    lower = text.lower()
    for found in _SPOKEN.finditer(text) if any(f" {dot} " in lower for dot in _DOT.split("|")) else ():
        yield *found.span("at"), "@"
        for dot in _SPOKEN_DOT.finditer(text, found.end("at") - 1, found.end()):
            yield *dot.span(), "."


TRANSDUCERS: tuple[Callable[[str], Iterator[Rewrite]], ...] = (_plain_letters, _plain_digits, _plain_signs)


class Normalised:
    """A rewritten text that knows the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.sources: tuple[list[int], list[int]] | None = None

    def apply(self, rewrites: list[Rewrite]) -> None:
        if not rewrites:
            return
        old_starts, old_ends = self.sources or (list(range(len(self.text))), list(range(1, len(self.text) + 1)))
        pieces, starts, ends, at = [], [], [], 0
        for start, end, plain in sorted(rewrites):
            if start < at:
                continue
            pieces += [self.text[at:start], plain]
            starts += old_starts[at:start] + [old_starts[start]] * len(plain)
            ends += old_ends[at:start] + [old_ends[end - 1]] * len(plain)
            at = end
        self.text = "".join([*pieces, self.text[at:]])
        self.sources = starts + old_starts[at:], ends + old_ends[at:]

    def source_span(self, span: Span) -> Span:
        return (self.sources[0][span[0]], self.sources[1][span[1] - 1]) if self.sources else span


def find_disguised(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Source spans found only once the text is normalised; each covers more than the plain spans of its kind."""
    normal = Normalised(text)
    for transducer in TRANSDUCERS:
        normal.apply(list(transducer(normal.text)))
    if normal.sources is None:
        return {}
    found = {}
    for kind, spans in find_plain(normal.text).items():
        known = plain[kind]
        mapped, i = [], 0
        for start, end in map(normal.source_span, spans):
            while i < len(known) and known[i][1] <= start:
                i += 1
            inside = list(takewhile(lambda span, end=end: span[0] < end, islice(known, i, None)))
            if inside and kind == "email":
                first, last = inside[0][0], inside[-1][1]
                start = first if start < first and text[first - 1] in _BREAKS else start
                end = last if end > last and text[last] in _BREAKS else end
            if sum(min(e, end) - max(s, start) for s, e in inside) < end - start:
                mapped.append((start, end))
        found[kind] = mapped
    return found


def list_spans(spans: dict[str, list[Span]]) -> str:
    """``kind:start:end`` by start, then kind, joined by commas."""
    rows = sorted((start, k, end) for k, kind in enumerate(KINDS) for start, end in spans.get(kind, ()))
    return ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in rows)


def mask(text: str, spans: dict[str, list[Span]]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first names all."""
    pieces, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, found in spans.items() for s, e in found):
        if start >= at:
            pieces += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def scan_text(text: str | None) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """The plain spans, and all spans, of a text."""
    plain = find_plain(text or "")
    hidden = find_disguised(text or "", plain)
    return plain, {k: plain[k] + hidden.get(k, []) for k in KINDS}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [scan_text(t.as_py()) for t in batch.column(1)]
        counts = [pa.array([len(plain[k]) for plain, _ in found], pa.int64()) for k in KINDS]
        lists = [pa.array([list_spans(f[i]) for f in found], pa.string()) for i in (0, 1)]
        yield pa.record_batch([batch.column(0), *counts, *lists], ["doc_id", *(f"n_{k}" for k in KINDS), "plain_spans", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts of plain spans, ``plain_spans`` and ``spans`` (with the disguised ones) for every row of ``doc_id, text``.

    Spans count characters (code points), the end excluded. Null and empty texts have none.
    Repeated rows give repeated results, an empty table an empty one; other columns are ignored.
    """
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id long, {counts}, plain_spans string, spans string")


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() for t in batch.column("row").field("text")]
        masked = [mask(t, scan_text(t)[1]) if t else t for t in texts]
        yield batch.append_column("masked", pa.array(masked, pa.string()))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of its texts replaced by its kind, such as ``[EMAIL]``. Null texts stay null."""
    rows = docs.select(F.struct("*").alias("row"))
    schema = T.StructType([*rows.schema.fields, T.StructField("masked", T.StringType())])
    return rows.mapInArrow(_mask, schema).select(F.col("row").withField("text", F.col("masked")).alias("row")).select("row.*")


def find_personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scan every document under ``root``; ``base_sha256`` is the digest of the plain spans."""
    found = find_personal_data(spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("plain_spans", 256).alias("base_sha256"), "spans")
