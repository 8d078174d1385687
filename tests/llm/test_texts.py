"""Operators on whole texts, against plain versions over small tables with odd rows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareframe.llm import bpe_tokens, components, near_duplicates, passage_classifier, personal_data, quality_rules, repeated_passages, source_mixing
from fareframe.llm.components import connected_components
from fareframe.llm.stored import store
from tests.llm.rows import documents, frame, prose


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, documents()).cache()


@pytest.fixture(scope="module")
def none(spark):
    return frame(spark, documents()).limit(0)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(docs):
    def shingle_set(text):
        words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingle_set(t) for i, t in documents()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    expected = {(i, len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert {tuple(r) for r in near_duplicates.find_near_duplicates(docs).collect()} == expected
    assert component[9] == 8 and component[13] == component[12] == 11


def test_large_candidate_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    base = prose(3, 100)
    rows = [(i, " ".join(base[:i] + [f"edit{i}"] + base[i + 1 :])) for i in range(20)]
    assert {r.component_id for r in near_duplicates.find_near_duplicates(frame(spark, rows)).collect()} == {0}


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (3, 900), (900, 4)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {3: 3, 4: 3, 900: 3}


def test_components_around_vertices_with_many_neighbours(spark):
    hub = [(5000, i) for i in range(1, 9000) if i != 5000]
    pairs = [(i, i + 1) for i in range(10_000, 14_000, 2)] + [(8999, 20_000), (20_000, 20_001)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(hub + pairs, "a long, b long")).collect()}
    assert found == {i: 1 for i in [*range(1, 9000), 20_000, 20_001]} | {i: i - i % 2 for i in range(10_000, 14_000)}


def test_component_plans_hold_one_join_each(spark, monkeypatch, capsys):
    joins = []

    def store_counted(df, name):
        capsys.readouterr()
        df.explain()
        joins.append(len(re.findall(r"Join ", capsys.readouterr().out)))
        return store(df, name)

    monkeypatch.setattr(components, "store", store_counted)
    edges = [(i, i + 1) for i in range(40)]
    assert {r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()} == {0}
    assert max(joins) == 1


@pytest.mark.parametrize("group", [200, 2_000_000])
def test_repeated_passages_match_a_window_table(docs, monkeypatch, group):
    monkeypatch.setattr(repeated_passages.group_prefixes, "__defaults__", (group,))
    first = {}
    for i, text in documents():
        words = words_of(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    for row in repeated_passages.remove_repeated_passages(docs).collect():
        words = words_of(dict(documents())[row.doc_id])
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < row.doc_id for j in range(13)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_texts_without_an_id_stay_whole(spark):
    text = " ".join(prose(1, 40))
    rows = repeated_passages.remove_repeated_passages(frame(spark, [(None, text), (3, text), (4, text), (None, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (0, 0), (3, 0), (4, 40)]


def test_prefixes_grow_until_groups_fit():
    counts = np.zeros(64**3, np.int64)
    counts[:64] = 10
    counts[64**2 :] = 1
    groups = repeated_passages.group_prefixes(counts, most=100)
    assert np.bincount(groups, counts).max() <= 100
    assert (np.diff(groups) >= 0).all()


def test_text_statistics_count_by_hand():
    text = "a b c d e\na b c d e\n\n#x é$\n#x é$"
    assert quality_rules.text_statistics(text) == (14, 18, 4, 2, 10)


def test_quality_rules_reject_outliers_and_keep_prose(spark):
    clean = [(i, " ".join(prose(i, 60))) for i in range(750)]
    odd = [(900 + i, " ".join(w + "%%%" for w in prose(i, 60))) for i in range(20)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(frame(spark, clean + odd + [(1000, None), (1001, "short")])).collect()}
    assert all(kept[i] for i, _ in clean)
    assert not any(kept[i] for i in kept if i >= 900)


@pytest.mark.parametrize(("n_english", "n_rare"), [(30, 0), (40, 40), (400, 40), (400, 230)])
def test_small_sources_and_rare_languages_are_judged_too(spark, n_english, n_rare):
    def rows(first, lang, source, n, ending=""):
        return [(first + i, " ".join(w + ending for w in prose(first + i, 60)), lang, source) for i in range(n)]

    clean = rows(0, "en", "hot", n_english) + rows(1000, "fr", "a", n_rare // 2) + rows(2000, "fr", "b", n_rare - n_rare // 2)
    odd = rows(5000, "en", "small", 2, "%%%") + rows(6000, "fr", None, 2, "%%%") + rows(7000, None, None, 2, "%%%")
    docs = spark.createDataFrame(clean + odd, "doc_id long, text string, lang string, source string")
    found = quality_rules.judge_quality(docs).collect()
    assert len(found) == len(clean + odd)
    assert all(r.distance is not None and r.kept == (r.doc_id < 5000) for r in found)


def test_one_more_text_hardly_moves_a_norm(spark):
    def distances(n):
        rows = [(i, " ".join(prose(i, 60)), "en", "hot") for i in range(400)]
        rows += [(1000 + i, " ".join(w + "%" * (k % 12 == 0) for k, w in enumerate(prose(i, 60))), "en", "symbols") for i in range(n)]
        found = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
        return {r.doc_id: r.distance for r in found}

    before, after = distances(quality_rules.FULL_NORM_ROWS - 1), distances(quality_rules.FULL_NORM_ROWS)
    assert max(abs(after[i] - d) for i, d in before.items()) < 2


def test_short_texts_full_of_symbols_are_rejected(spark):
    clean = [(i, " ".join(prose(i, 16 if i % 10 == 0 else 60))) for i in range(600)]
    odd = [(900 + i, " ".join(w + "%" * (k % 4 != 0) for k, w in enumerate(prose(i, 16)))) for i in range(20)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(frame(spark, clean + odd)).collect()}
    assert all(kept[i] == (i < 900) for i in kept)


def test_long_batches_are_decoded_in_parts(monkeypatch):
    monkeypatch.setattr(bpe_tokens, "DECODED_BYTES", 4_000)
    vocabulary = bpe_tokens.read_vocabulary()
    texts = ["", *(" ".join(prose(i, 100)) for i in range(50)), " ".join(prose(99, 3000)), "", "end"]
    library = Tokenizer.from_str(vocabulary)
    ids = [np.array(library.encode(t, add_special_tokens=False).ids, np.uint32).tobytes() for t in texts]
    parts = list(bpe_tokens._decode(vocabulary)([pa.record_batch({"doc_id": pa.array(range(len(ids))), "ids": pa.array(ids, pa.binary())})]))
    assert [t for p in parts for t in p.column("text").to_pylist()] == texts
    assert all(sum(map(len, p.column("ids").to_pylist()[1:])) <= 4_000 for p in parts)


@pytest.mark.parametrize("section_bytes", [bpe_tokens.SECTION_BYTES, 2_000])
def test_tokens_match_the_library(docs, monkeypatch, section_bytes):
    monkeypatch.setattr(bpe_tokens, "SECTION_BYTES", section_bytes)
    vocabulary = bpe_tokens.read_vocabulary()
    library = Tokenizer.from_str(vocabulary)
    texts = dict(documents())
    rows = bpe_tokens.decode_texts(bpe_tokens.encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row.ids, np.uint32).tolist() == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.text == (texts[row.doc_id] or "")


def test_words_split_like_the_library_does():
    vocabulary = bpe_tokens.read_vocabulary()
    library, split, draw = Tokenizer.from_str(vocabulary), bpe_tokens.word_splitter(bpe_tokens.special_tokens(vocabulary)), random.Random(4)
    for _ in range(2000):
        text = "".join(draw.choice(["a", "'s", "é", " ", "\n", " ", "1", "½", "漢", "<|endoftext|>", "<|", "_"]) for _ in range(draw.randrange(12)))
        assert [i for w in split(text) for i in library.encode(w, add_special_tokens=False).ids] == library.encode(text, add_special_tokens=False).ids


def test_plain_spans_match_the_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    draw = random.Random(6)
    for _ in range(20_000):
        text = "".join(draw.choice(["a", "@", ".", "1", "27", "0", "-", " ", "+", "é", "4111 1111 1111 1111"]) for _ in range(draw.randrange(25)))
        found = personal_data.find_plain(text)
        for kind, pattern in patterns.items():
            spans = [m.span() for m in re.finditer(pattern, text)]
            digits = [re.sub("[^0-9]", "", text[a:b]) for a, b in spans]
            ok = {
                "email": lambda s, d: True,
                "ip": lambda s, d: all(int(p) <= 255 for p in text[slice(*s)].split(".")),
                "card": lambda s, d: 14 <= len(d) <= 19 and sum(int(c) if k % 2 == 0 else sum(map(int, str(2 * int(c)))) for k, c in enumerate(d[::-1])) % 10 == 0,
                "phone": lambda s, d: 10 <= len(d) <= 15,
            }[kind]
            assert found[kind] == [s for s, d in zip(spans, digits, strict=True) if ok(s, d)]


# Addresses and numbers below are made up for the test.
@pytest.mark.parametrize(
    ("text", "kind", "hidden"),
    [
        ("mail jo [at] host (dot) com now", "email", "jo [at] host (dot) com"),
        ("mail jo at host dot com now", "email", "jo at host dot com"),
        ("mail jо@hоst.com now", "email", "jо@hоst.com"),
        ("call plus one five five five one two three four five six seven ok", "phone", "plus one five five five one two three four five six seven"),
        ("ip １０.0.0.１ end", "ip", "１０.0.0.１"),
        ("ip eight dot eight dot eight dot eight end", "ip", "eight dot eight dot eight dot eight"),
        ("ip (192 dot 168 dot 1 dot 1) end", "ip", "192 dot 168 dot 1 dot 1"),
        ("ip 192 dot one six eight dot 1 dot 1 end", "ip", "192 dot one six eight dot 1 dot 1"),
        ("mail jo at host dot ch now", "email", "jo at host dot ch"),
        ("mail jo at mail dot host dot co dot nz now", "email", "jo at mail dot host dot co dot nz"),
        ("écris à jo arobase host point ch vite", "email", "jo arobase host point ch"),
    ],
)
def test_disguised_data_is_found_in_place(text, kind, hidden):
    start = text.index(hidden)
    assert personal_data.scan_text(text)[1][kind] == [(start, start + len(hidden))]


@pytest.mark.parametrize("text", ["look at the dot here", "steam at boiling point it is", "we are at this point in time", "12, 15, 20, 4 dot", "un 12, 15 et 3 point 5"])
def test_prose_with_spoken_signs_holds_nothing(text):
    assert not any(personal_data.scan_text(text)[1].values())


# Addresses and numbers below are made up for the test; some letters are Cyrillic.
@pytest.mark.parametrize(
    ("text", "plain", "whole", "masked"),
    [
        ("to jоhn@host.com now", "hn@host.com", "jоhn@host.com", "to [EMAIL] now"),
        ("to john@host.cоm now", "john@host.c", "john@host.cоm", "to [EMAIL] now"),
        ("to jo (dot) doe@host.com now", "doe@host.com", "jo (dot) doe@host.com", "to [EMAIL] now"),
        ("mail—john@host.com—now", "john@host.com", "john@host.com", "mail—[EMAIL]—now"),
    ],
)
def test_partly_plain_addresses_are_found_whole(text, plain, whole, masked):
    found, spans = personal_data.scan_text(text)
    expected = [(text.index(part), text.index(part) + len(part)) for part in dict.fromkeys((plain, whole))]
    assert found["email"] == expected[:1]
    assert spans["email"] == expected
    assert personal_data.mask(text, spans) == masked


def test_masking_keeps_other_columns(spark):
    rows = personal_data.mask_personal_data(frame(spark, [(1, "to a@b.com, or +1 (222) 555-0100"), (2, None)])).collect()
    assert [(r.doc_id, r.text, r.Text_) for r in rows] == [(1, "to [EMAIL], or [PHONE]", "clash"), (2, None, "clash")]


def test_classifier_finds_bad_passages_in_unseen_documents(spark):
    good = [(i, " ".join(prose(i, 250))) for i in range(150)]
    bad = [(500 + i, " ".join(prose(i, 120) + ["##!" + w for w in prose(i, 100)])) for i in range(150)]
    rows = frame(spark, good + bad + [(999, None)])
    labels = spark.createDataFrame([(i, int(i < 500)) for i, _ in good + bad] + [(None, 1), (3, None)], "doc_id long, quality int")
    scored = passage_classifier.score_documents(rows, passage_classifier.train(rows, labels)).withColumn("held_out", passage_classifier.held_out(F.col("doc_id"))).collect()
    unseen = [r for r in scored if r.held_out and r.doc_id != 999]
    assert len(unseen) > 50
    assert np.mean([(r.score >= 0.5) == (r.doc_id < 500) for r in unseen]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored)


def test_classifier_tells_words_apart(spark):
    def text(i):
        words = prose(i, 350)
        if i % 2:  # one passage of a bad document has other words of the same kind
            words[100:200] = [("casino", "jackpot", "roulette")[k % 3] if k % 2 else w for k, w in enumerate(words[100:200])]
        else:
            words[100:200] = [("garden", "harvest", "orchards")[k % 3] if k % 2 else w for k, w in enumerate(words[100:200])]
        return " ".join(words)

    docs = frame(spark, [(i, text(i)) for i in range(600)])
    model = passage_classifier.train(docs, docs.selectExpr("doc_id", "CAST(1 - doc_id % 2 AS INT) AS quality"))
    unseen = passage_classifier.score_documents(docs.where(passage_classifier.held_out(docs.doc_id)), model).collect()
    assert len(unseen) > 100
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in unseen]) > 0.97


def test_classifier_gradients_match_small_steps():
    draw = np.random.default_rng(1)
    shapes = [(4, 3), (3,), (3, 3), (3, 3), (3,), (3,), (1,)]
    model = passage_classifier.Classifier(np.zeros(4), np.ones(4), [draw.normal(0, 0.5, s) for s in shapes])
    x, first, labels = draw.normal(size=(7, 4)), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])

    def loss():
        score = model.forward(x, first)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for weights, slope in zip(model.weights, model.gradients(model.forward(x, first), labels), strict=True):
        for at in np.ndindex(weights.shape):
            weights[at] += 1e-5
            above = loss()
            weights[at] -= 2e-5
            below = loss()
            weights[at] += 1e-5
            assert np.isclose((above - below) / 2e-5, slope[at], atol=1e-6)


def test_mixing_meets_every_margin(spark):
    rows = [(i, f"s{min(i % 7, 3)}", None if i % 5 == 0 else f"l{i % 2}", f"t{i % 3}", 1 + i % 50) for i in range(3000)] + [(9999, "s0", "l0", "t0", 0)]
    light = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, n_tokens long")
    found = source_mixing.keep_probabilities(light).toPandas()
    assert found.probability.between(0, 1).all() and found.probability.max() == 1
    for margin in source_mixing.MARGINS:
        key = found[margin].fillna(source_mixing.MISSING)
        target = found.groupby(key).n_tokens.sum() ** source_mixing.EVENNESS
        reached = (found.n_tokens * found.probability).groupby(key).sum()
        assert np.allclose(reached / reached.sum(), target / target.sum(), rtol=1e-3)


def test_a_tiny_source_does_not_shrink_the_corpus(spark):
    rows = [(i, " ".join(prose(i, 40)), "en" if i % 4 else "fr", "hot" if i % 3 else f"s{i % 5}") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9999, "three short words", "new", "new")], "doc_id long, text string, lang string, source string")
    found = source_mixing.mix_documents(docs).toPandas()
    taken = (found.n_tokens * found.copies).groupby(found.source).sum()
    assert abs(taken.sum() / found.n_tokens.sum() - 1) < 0.05
    assert found.copies.max() == source_mixing.MAX_COPIES == found.set_index("doc_id").copies[9999]
    assert taken["hot"] / taken.sum() < 0.55 < found.n_tokens[found.source == "hot"].sum() / found.n_tokens.sum()
    assert (found.sampled == (found.copies > 0)).all()


@pytest.mark.parametrize("max_copies", [1, 3, 50])
def test_others_make_up_for_scarce_documents(spark, max_copies):
    # In source "b", French is scarce; its language has enough elsewhere, but source "c" has nothing else.
    counts = {("a", "en"): 700, ("a", "fr"): 250, ("b", "en"): 200, ("b", "fr"): 2, ("c", "en"): 3}
    rows = [(s, g, "t", 10) for (s, g), n in counts.items() for _ in range(n)]
    light = spark.createDataFrame(rows, "source string, lang string, topic string, n_tokens long")
    wanted = {"source": {"a": 0.6, "b": 0.3, "c": 0.1}, "lang": {"en": 0.6, "fr": 0.4}, "topic": {"t": 1.0}}
    targets = {m: spark.createDataFrame(list(w.items()), f"{m} string, target double") for m, w in wanted.items()}
    rated = source_mixing.keep_probabilities(light, targets=targets, budget_share=0.5, max_copies=max_copies)
    found = {(r.margin, r.value): (r.target, r.reached) for r in source_mixing.compare_shares(rated, targets=targets).collect()}
    assert rated.agg(F.max("rate")).first()[0] <= max_copies
    assert {k: t for k, (t, _) in found.items()} == {(m, v): t for m, w in wanted.items() for v, t in w.items()}
    most = min(0.1, 3 * max_copies / (0.5 * len(rows)))
    assert abs(found["source", "c"][1] - most) < 0.002
    assert all(abs(reached - target) < 0.001 + 1.5 * (0.1 - most) for target, reached in found.values())


def test_empty_tables(none):
    vocabulary = bpe_tokens.read_vocabulary()
    labels = none.selectExpr("doc_id", "1 AS quality")
    for result in (
        near_duplicates.find_near_duplicates(none),
        repeated_passages.remove_repeated_passages(none),
        quality_rules.judge_quality(none),
        bpe_tokens.encode_texts(none, vocabulary),
        personal_data.find_personal_data(none),
        passage_classifier.score_documents(none, passage_classifier.train(none, labels)),
        source_mixing.mix_documents(none),
    ):
        assert result.collect() == []


def test_digests_cover_the_whole_text(docs):
    vocabulary = bpe_tokens.read_vocabulary()
    for row in bpe_tokens.digest_tokens(docs, vocabulary).collect():
        assert row.decoded_sha256 == hashlib.sha256((dict(documents())[row.doc_id] or "").encode()).hexdigest()
