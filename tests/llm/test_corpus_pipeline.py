"""Stages of the corpus pipeline on small rows made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents made up for the test, among them nulls, repeated rows and two texts under one id, and a benchmark."""
    root = str(tmp_path_factory.mktemp("corpus"))
    item = _prose(100, 30)
    texts = [(i, _prose(i)) for i in range(20)]
    texts += [(20, _prose(3)), (3, _prose(50)), (21, _prose(51)), (21, _prose(51)), (None, _prose(52)), (22, f"{_prose(53)} {item}"), (23, f"{_prose(54)} a.b@example.org"), (24, None), (25, ""), (26, "12 !"), (27, _prose(55, 5000))]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_one_document_of_each_group_stays_and_no_text_is_lost(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = sorted((r["text"] or "") for r in kept.where("doc_id is null or doc_id < 24 or doc_id = 27").collect())
    assert texts == sorted({r["text"] or "" for r in docs.where("doc_id is null or doc_id < 24 or doc_id = 27").collect()})
    assert {r["doc_id"] for r in kept.where("doc_id in (3, 20)").collect()} == {3} and kept.where("doc_id between 24 and 25").count() == 1
    assert corpus_pipeline.drop_near_duplicates(spark, docs.where("false"), folder).count() == 0


def test_benchmark_and_personal_data_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, folder)
    assert docs.count() - clean.count() == 1 and clean.where("doc_id = 22").isEmpty()
    hidden = corpus_pipeline.redact_personal_data(spark, docs, folder)
    assert hidden.columns == docs.columns and hidden.count() == docs.count()
    row = hidden.where("doc_id = 23").first()
    assert row["text"].endswith(" [EMAIL]") and row["n_chars"] == len(row["text"])


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    kept = set(pieces["doc_id"].dropna().astype(int))
    assert kept == {*range(20), 21, 23, 27} and pieces["doc_id"].isna().sum() == 1
    assert (pieces[pieces["doc_id"] == 3]["piece"] == 0).sum() == 2  # two texts under one id
    assert pieces.groupby("sequence_id")["length"].sum().max() <= corpus_pipeline.SEQUENCE_TOKENS


def test_documents_with_letters_stay_when_none_has_a_language(spark):
    texts = ["a river of stone", "é日本 ß", "12 !?", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]
