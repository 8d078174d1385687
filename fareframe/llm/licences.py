"""Scanning texts for licences: identifier tags, notice phrases and the expressions that join them.

One Aho-Corasick automaton finds all tags and phrases in a text's lower-case words, however the
text spaces or punctuates them. A tag such as ``SPDX-License-Identifier:`` is followed by an
expression (``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``); notices joined by "and", "or"
or "with" form one too. A shunting-yard parser works out how restrictive an expression is.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices that every scan counts, with their labels.
BASE_NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further notices.
NOTICES = {
    "the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "general public license": "gpl",
    "general public license version 2": "gpl-2",
    "general public license version 3": "gpl-3",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "classpath exception": "classpath-exception",
    "dedicated to the public domain": "public-domain",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "all-rights-reserved",
}
#: Names of fields that hold a licence expression, as words.
TAGS = ["spdx license identifier", "license expression", "packagelicenseconcluded", "packagelicensedeclared", "licenseconcluded"]
#: How far a licence restricts the use of a text, from 0 (not at all) to 1; versions do not matter.
RESTRICTION = {
    "public-domain": 0.0,
    "classpath-exception": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "0bsd": 0.0,
    "mit": 0.1,
    "isc": 0.1,
    "bsd": 0.1,
    "bsd-2-clause": 0.1,
    "bsd-3-clause": 0.1,
    "bsl": 0.1,
    "apache": 0.1,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.4,
    "gpl": 0.6,
    "cc-by-sa": 0.6,
    "agpl": 0.7,
    "cc-by-nc": 0.9,
    "cc-by-nc-sa": 0.9,
    "cc-by-nd": 1.0,
    "cc-by-nc-nd": 1.0,
    "all-rights-reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.5
#: Binds tighter when higher.
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
#: Words between two notices that join them to an expression.
JOINTS = {(op, *rest): op for op in PRECEDENCE for rest in ((), ("the",), ("under", "the"))}

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_EXPRESSION_TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9][a-z0-9.+:-]*)", re.IGNORECASE)

NOTICE = pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string())])


def licence_label(identifier: str) -> str:
    """A licence identifier in lower case, without what its version adds: ``GPL-3.0-or-later`` is ``gpl-3``."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    return re.sub(r"-[\d.]+$", "", name) if name.startswith("cc") else re.sub(r"(\.0)+$", "", name)


def restriction_of(label: str) -> float:
    return RESTRICTION.get(label, RESTRICTION.get(re.sub(r"-[\d.]+$", "", label), UNKNOWN_RESTRICTION))


def evaluate(tokens: Iterable[str]) -> tuple[float, list[str]]:
    """How restrictive a licence expression is, and the labels of its licences.

    ``and`` puts all terms on the reader, so the most restrictive one counts; ``or`` leaves the
    choice, so the least restrictive one does; ``with`` names an exception, which halves the
    restriction. Reading stops where the expression does: at a token that cannot follow. An
    operator without a right side is left out, and open parentheses are closed at the end.
    """
    values: list[float] = []
    operators: list[str] = []
    labels: list[str] = []

    def apply() -> None:
        operator, right = operators.pop(), values.pop()
        left = values.pop()
        values.append({"and": max(left, right), "or": min(left, right), "with": left / 2}[operator])

    wants_value = True
    for token in map(str.lower, tokens):
        if wants_value:
            if token == "(":
                operators.append(token)
                continue
            if token == ")" or token in PRECEDENCE:
                break
            if not operators or operators[-1] != "with":
                labels.append(licence_label(token))
            values.append(restriction_of(licence_label(token)))
            wants_value = False
        elif token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif token in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                apply()
            operators.append(token)
            wants_value = True
        else:
            break
    if wants_value:  # the last operator, and parentheses opened after it, have no value
        while operators and operators[-1] == "(":
            operators.pop()
        del operators[-1:]
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return (values[0] if values else 0.0), labels


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in [*((tag, None) for tag in TAGS), *(BASE_NOTICES | NOTICES).items()]:
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def find_places(words: list[bytes]) -> list[tuple[int, str, str | None]]:
    """Word number, phrase and label of every tag (whose label is null) and notice, by place."""
    text = f" {b' '.join(words).decode('latin-1')} "
    hits = sorted((end + 1 - len(phrase) - 2, phrase, label) for end, (phrase, label) in _automaton().iter(text))
    places, word, at = [], 0, 0
    for start, phrase, label in hits:
        word += text.count(" ", at, start)
        at = start
        places.append((word, phrase, label))
    return places


def tagged_expressions(raw: bytes, places: list[tuple[int, str, str | None]]) -> Iterator[list[str]]:
    """The tokens after each tag that a colon follows, up to the end of the expression's characters."""
    last_words = [word + phrase.count(" ") for word, phrase, label in places if label is None]
    if not last_words:
        return
    in_word = np.frombuffer(raw.translate(_WORD_BYTES), np.uint8) != 32
    ends = np.flatnonzero(in_word & ~np.append(in_word[1:], False)) + 1
    for end in ends[last_words].tolist():
        colon = re.compile(rb"[ \t\"']*:[ \t\"']*").match(raw, end)
        at, tokens = colon and colon.end(), []
        while at is not None and (token := _EXPRESSION_TOKEN.match(raw, at)):
            tokens.append(token[1].decode())
            at = token.end()
        yield tokens


def joined_notices(words: list[bytes], places: list[tuple[int, str, str | None]]) -> Iterator[list[str]]:
    """Notices as expressions: of overlapping ones the first and longest, joined where "and", "or" or "with" stands between."""
    tokens: list[str] = []
    end = 0
    for word, phrase, label in sorted(places, key=lambda p: (p[0], -len(p[1]))):
        if label is None or (tokens and word < end):
            continue
        joint = JOINTS.get(tuple(w.decode("latin-1") for w in words[end:word])) if tokens and word - end <= 3 else None
        if tokens and not joint:
            yield tokens
            tokens = []
        tokens += [joint, label] if joint else [label]
        end = word + phrase.count(" ") + 1
    if tokens:
        yield tokens


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            raw = (text.as_py() or "").encode()
            words = raw.translate(_WORD_BYTES).split(b" ")
            words = [w for w in words if w]
            places = find_places(words)
            found = [evaluate(e) for e in [*tagged_expressions(raw, places), *joined_notices(words, places)]]
            notices = [{"word": w, "phrase": p, "label": label} for w, p, label in places if label]
            labels = {label for _, phrase, label in places if phrase in BASE_NOTICES}.union(*(labels for _, labels in found))
            rows.append((len(words), notices, sorted(labels), max((score for score, _ in found), default=0.0)))
        sizes, notices, labels, scores = zip(*rows, strict=True) if rows else ((),) * 4
        columns = [pa.array(sizes, pa.int64()), pa.array(notices, pa.list_(NOTICE)), pa.array(labels, pa.list_(pa.string())), pa.array(scores, pa.float64())]
        yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_words", "notices", "labels", "restriction"])


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, notices, labels, restriction`` for every row of ``doc_id, text``.

    ``notices`` lists every place where a phrase stands: the number of its first word from 0, the
    phrase, and its licence. ``labels`` has each licence of the text once, in order, those of tagged
    expressions included; a notice inside a longer one adds its licence only if it is a base notice. ``restriction`` is that of the most restrictive expression, from 0 to 1;
    0 if there is none. Words are runs of ASCII letters, digits and all non-ASCII characters. Null
    and empty texts have no words. Repeated rows give repeated results, an empty table an empty
    one; other columns are ignored.
    """
    schema = "doc_id long, n_words long, notices array<struct<word: long, phrase: string, label: string>>, labels array<string>, restriction double"
    return docs.select("doc_id", "text").mapInArrow(_scan, schema)


def scan_document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Per document under ``root``: how often and where it carries one of the base notices, and all its licences."""
    scanned = scan_licences(spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"))
    base = F.filter("notices", lambda n: n["phrase"].isin(*BASE_NOTICES))
    return scanned.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("restriction").alias("score"),
    )
