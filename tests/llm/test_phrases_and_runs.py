"""Repeating passages, phrases and licences, against plain versions over small tables with odd rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fareframe.llm import collocations, licences, periodic_runs
from tests.llm.rows import documents, frame, prose


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_runs(words):
    """Every stretch of at least six words and four smallest periods, by trying all periods and places."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            size = j + q - i
            long_enough = j > i and size >= max(6, 4 * q)
            if long_enough and not any(all(words[k] == words[k + p] for k in range(i, i + size - p)) for p in range(1, q)):
                found.append((i, size, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_search_of_all_periods():
    draw = random.Random(5)
    for _ in range(1500):
        kinds, n = draw.choice([1, 2, 3, 5]), draw.randrange(70)
        words = [draw.randrange(kinds) for _ in range(n)]
        if n > 8 and draw.random() < 0.6:
            a, p = draw.randrange(n), draw.randrange(1, n // 3)
            words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        assert [tuple(run) for run in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_collapsed_documents_keep_the_first_period(spark):
    loops = [(900, "a b c " * 5), (901, "go go go go go"), (902, "go " * 6 + "on " * 9), (902, "go " * 6 + "on " * 9), (None, "x y " * 4), (903, " ".join(prose(3, 40) * 4))]
    rows = [r for r in documents() if len(r[1] or "") < 5000] + loops
    found = sorted(map(tuple, periodic_runs.collapse_runs(frame(spark, rows)).collect()), key=str)
    expected = []
    for i, text in rows:
        words = words_of(text)
        runs = plain_runs(words)
        gone = {k for start, size, q in runs for k in range(start + q, start + size)}
        expected.append((i, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert found == sorted(expected, key=str)
    assert dict((r[0], r[3]) for r in found)[902] == "go on"


def test_strongest_run_is_the_first_of_equal_ones(spark):
    rows = [(1, "a a a a a a z b b b b b b"), (2, "a b a b a b a b a c c c c c c"), (3, "a b c"), (4, None)]
    found = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in periodic_runs.summarize_runs(frame(spark, rows)).collect()}
    assert found == {1: (2, 0, 6, 1, 6000), 2: (2, 9, 6, 1, 6000), 3: (0, None, None, None, None), 4: (0, None, None, None, None)}


def plain_collocations(rows, top):
    """All phrases counted and scored at once, nothing bounded."""
    tables = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in (1, 2, 3):
                tables[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in tables.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= 10}
        covered = {part for p, a in phrases.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * counts[part]}
        scored = []
        for p, a in phrases.items():
            score, k = min((1_000_000 * a * a // (counts[p[:i]] * counts[p[i:]]), i) for i in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        total = sum(a for p, a in counts.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [1, 12, 2000])
def test_collocations_match_a_full_count(spark, monkeypatch, top):
    """Small chunks, and few wanted phrases, so that the frontier moves on more than once."""
    monkeypatch.setattr(collocations, "CHUNK_CHARS", 3000)
    draw = random.Random(9)
    fixed = ["new york city", "as well as", "New York", "état de grâce", "a-b\tc", "ha ha ha"]
    texts = [" ".join(draw.choice(fixed) if draw.random() < 0.2 else draw.choice(prose(0, 30)) + draw.choice(["", "", ".", ",\n"]) for _ in range(60)) for _ in range(80)]
    rows = [(("en", "fr", None)[i % 3], t) for i, t in enumerate(texts)] + [("xx", "rare words"), ("en", None), ("en", ""), ("en", texts[0])]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = sorted(tuple(r) for r in collocations.mine_collocations(docs, top).collect())
    assert found == plain_collocations(rows, top)
    assert found


def test_collocations_of_no_documents(spark):
    assert collocations.mine_collocations(frame(spark, documents()).limit(0)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.range(1).selectExpr("999999999999L AS n", "1000000000001L AS l", "1000000000003L AS r")
    expected = 10**6 * 999999999999**2 // (1000000000001 * 1000000000003)
    assert row.select(collocations.cut_score("n", "l", "r")).first()[0] == expected


@pytest.mark.parametrize(
    ("expression", "restriction", "labels"),
    [
        ("MIT", 0.1, ["mit"]),
        ("GPL-3.0-or-later OR MIT", 0.1, ["gpl-3", "mit"]),
        ("MIT AND GPL-2.0-only OR CC-BY-NC-4.0", 0.6, ["mit", "gpl-2", "cc-by-nc"]),
        ("MIT AND ( GPL-2.0-only OR CC-BY-NC-4.0 )", 0.6, ["mit", "gpl-2", "cc-by-nc"]),
        ("CC-BY-NC-4.0 AND ( GPL-2.0+ OR MIT )", 0.9, ["cc-by-nc", "gpl-2", "mit"]),
        ("GPL-2.0 WITH Classpath-exception-2.0", 0.3, ["gpl-2"]),
        ("LicenseRef-Own", 0.5, ["licenseref-own"]),
        ("MIT OR", 0.1, ["mit"]),
        ("( MIT OR (", 0.1, ["mit"]),
        ("MIT in all parts", 0.1, ["mit"]),
        ("OR MIT", 0.0, []),
        ("", 0.0, []),
    ],
)
def test_licence_expressions(expression, restriction, labels):
    assert licences.evaluate(expression.split()) == (restriction, labels)


def test_licences_in_texts(spark):
    """All notices are made up for the test."""
    texts = [
        "Released UNDER the\nMIT-License. Not under the mit licenses.",
        "cc by nc cc BY-NC",
        "/* SPDX-License-Identifier: (MIT OR GPL-2.0-only) */ code",
        'License-Expression : "Apache-2.0"',
        "The SPDX license identifier names a licence",
        "Under the GNU General Public License, version 3, or the MIT License",
        "éunder the mit license",
    ]
    rows = documents() + list(enumerate(texts, 100)) + [(100, texts[0]), (None, texts[1])]
    found = defaultdict(list)
    for r in licences.scan_licences(frame(spark, rows)).collect():
        found[r.doc_id].append((r.n_words, [(n.word, n.phrase) for n in r.notices if n.phrase in licences.BASE_NOTICES], r.labels, r.restriction))
    assert found[100] == 2 * [(10, [(1, "under the mit license")], ["mit"], 0.1)]
    assert found[101] == found[None] == [(6, [(0, "cc by nc"), (3, "cc by nc")], ["cc-by-nc"], 0.9)]
    assert [found[i][0][2:] for i in range(102, 107)] == [(["gpl-2", "mit"], 0.1), (["apache-2"], 0.1), ([], 0.0), (["gpl-3", "mit"], 0.1), (["mit"], 0.1)]
    assert found[106][0][:2] == (4, [])
    for i, text in documents():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        assert found[i] == [(len(words), [], [], 0.0)]
    assert licences.scan_licences(frame(spark, documents()).limit(0)).collect() == []
