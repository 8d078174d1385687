"""The text pipeline's stages, over small tables with odd rows."""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fareframe.llm import bpe_tokens
from fareframe.sources.storage import work_root
from tests.llm.rows import prose

#: Documents with own columns that are named like those which the stages work with.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, topic string, rate string, score string, copies string, n_tokens string, row string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "a", "b", "c", "d", "e", "f") for i, t in rows], COLUMNS)


def test_near_duplicates_leave_one_of_each_group(spark):
    base, other, third = (prose(i, 80) for i in (1, 2, 3))
    near = [*base[:40], "changed", *base[41:]]
    texts = {"base": base, "near": near, "other": other, "third": third}
    rows = [(7, "base"), (9, "near"), (None, "base"), (None, "other"), (None, "other"), (12, "third"), (12, "third"), (7, "third")]
    docs = table(spark, [(i, " ".join(texts[t])) for i, t in rows] + [(20, None), (21, None), (None, None), (None, "")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id or 0, r.text or "") for r in kept.collect()))
    # Under id 7 stand two texts; which of them goes by that id is open, but one row of each group stays.
    assert [i for i, t in found if t == ""] == [0, 0, 20, 21]
    assert sorted(t for _, t in found if t) in (sorted(" ".join(t) for t in (first, other, third)) for first in (base, near))
    assert {r[5:] for r in kept.collect()} == {("a", "b", "c", "d", "e", "f")}


def test_texts_are_not_shuffled_to_drop_few_of_them(spark, capsys):
    texts = [" ".join(prose(i, 12)) for i in range(4000)]
    docs = table(spark, [*((i * 1_000_003, t) for i, t in enumerate(texts)), (-5, texts[0]), (0, texts[0])])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")  # less than the ids of all documents take
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [-5, *(i * 1_000_003 for i in range(1, 4000))]
        capsys.readouterr()
        kept.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_encoding_stores_no_ids_in_between(spark):
    texts = {i: " ".join(prose(i, 50)) for i in range(20)}
    stored = Path(work_root(spark, "llm"))
    before = set(stored.glob("*"))
    rows = corpus_pipeline.encode_tokens(spark, table(spark, texts.items()), "").collect()
    assert {r.doc_id: r.text for r in rows} == texts and all(r.n_tokens == len(r.ids) // 4 for r in rows)
    assert set(stored.glob("*")) == before


@pytest.mark.parametrize("stage", [corpus_pipeline.mask_personal_data, corpus_pipeline.mix_sources])
def test_stages_keep_documents_as_they_came(spark, stage):
    docs = table(spark, [(i if i % 3 else None, " ".join(prose(i, 50))) for i in range(60)] + [(900, None)])
    result = stage(spark, docs, "")
    assert result.columns == docs.columns
    assert set(result.collect()) == set(docs.collect())
    assert stage(spark, docs.limit(0), "").collect() == []


def test_all_stages_in_turn(spark, scratch_dir):
    good = [(i, " ".join(prose(i, 250))) for i in range(150)]
    bad = [(500 + i, " ".join(prose(i, 120) + ["##!" + w for w in prose(i, 100)])) for i in range(150)]
    # The address is made up for the test.
    extra = [(None, " ".join([*prose(900, 250), "jo@host.com"])), (3000, good[3][1]), (None, good[4][1]), good[5]]
    table(spark, good + bad + extra).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 500)) for i, _ in good + bad], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    expected = {t for _, t in good} | {extra[0][1].replace("jo@host.com", "[EMAIL]")}
    assert {r.text for r in rows} == expected and len(rows) == len(expected)
    library = Tokenizer.from_str(bpe_tokens.read_vocabulary())
    assert all(np.frombuffer(r.ids, np.uint32).tolist() == library.encode(r.text, add_special_tokens=False).ids for r in rows)
