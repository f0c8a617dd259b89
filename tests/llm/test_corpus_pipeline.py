"""Stages over made-up documents: each removes what it is for, and packing keeps the rest."""

import pytest

import corpus_pipeline
from tests.llm.helpers import prose

COLUMNS = "doc_id long, text string, lang string, source string, score string, passages string, n long"


def write_tables(spark, folder, documents, labels):
    spark.createDataFrame(documents, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.fixture
def made_up(spark, scratch):
    """Clean prose, shouted noise and insults, each labelled; a copy and a shared passage."""
    documents, labels = [], []
    for i in range(240):
        words = prose(i, 120)
        if i % 4 == 1:
            words = [w.upper() + "$$##" for w in words]
        if i % 4 == 3:
            words[::6] = ["grobnik"] * 20
        documents.append((i, " ".join(words), "en", "site", "x", "y", i))
        labels.append((i, int(i % 4 != 1), int(i % 4 == 3)))
    documents.append((1000, documents[0][1], "en", "site", "x", "y", 1))
    documents.append((1001, " ".join(prose(900, 80) + prose(2, 120)[:90] + prose(901, 80)), "en", "site", "x", "y", 1))
    documents += [(None, "no id but kept words", None, None, None, None, None), (1002, None, None, None, None, None, None)]
    write_tables(spark, scratch, documents, labels)
    return scratch


def test_stages_take_effect_and_keep_all_columns(spark, made_up):
    docs = spark.read.parquet(f"{made_up}/documents.parquet")
    names, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, made_up).collect(), COLUMNS)
        assert docs.columns == names
        left.append({r.doc_id: r for r in docs.collect()})
    good, civil, single, cut = left
    assert {i for i in range(240) if i in good} == {i for i in range(240) if i % 4 != 1}
    assert {i for i in range(240) if i in civil} == {i for i in range(240) if i % 2 == 0}
    assert 0 in single and 1000 not in single
    assert cut[1001].text == " ".join(prose(900, 80) + prose(901, 80))
    assert (cut[2].text, cut[2].score, cut[2].passages, cut[2].n) == (" ".join(prose(2, 120)), "x", "y", 2)


def test_run_packs_what_is_left(spark, made_up):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, made_up).select("doc_id").distinct().collect()}
    assert {0, 2, 1001} <= packed and not {1, 3, 1000} & packed


def test_empty_tables(spark, scratch):
    write_tables(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
