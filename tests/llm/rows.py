"""Small tables for the corpus operators; all texts are made up for the tests."""

import random

WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, Text_ string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n)]


def documents() -> list[tuple[int, str | None]]:
    """Copies, near copies, shared passages, ties, and null, empty, blank, short and long texts."""
    base, passage = prose(1, 200), prose(2, 60)
    light = base[:100] + ["changed"] + base[101:]
    heavy = [w if i % 9 else "other" for i, w in enumerate(base)]
    texts = [None, "", " \t\n", "one", "One", "two three four", " ".join(base), "\n".join(base).upper(), " ".join(light), " ".join(heavy)]
    texts += [" ".join(prose(10 + i, 80) + passage + prose(30 + i, 40)) for i in range(4)]
    texts += [" ".join(prose(50, 30_000)), "no break   wide", "x " * 500, " ".join(passage), "a" * 100_000]
    return list(enumerate(texts, start=5))


def frame(spark, rows):
    """Documents with a column whose name nearly clashes with ``text``."""
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 3 else None, "web", len(t or ""), "clash") for i, t in rows], DOCS)
