"""The cleaning stages and the whole pipeline on small made-up documents with odd rows and clashing columns."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spanlens.llm.queries import table

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, secrets string, changed int, n_hit int, hit_words string, score double, passed string"


def rows():
    prose = "The quiet river runs past the old mill and the children watch small boats drift under the wooden bridge at noon"
    passage = "which of these seven planets was the first one to be found by way of a written prediction alone"
    texts = [prose, prose, prose + " today", f"before {passage} after", "login with password=a1b2c3d4e5 please, it is made up", None, "... 123", "",
             "El perro duerme en la casa y el gato mira la calle"]
    langs = ["en", "en", "en", "en", None, "en", None, None, "es"]
    return passage, [(i, t, l, "s", len(t or ""), "kept", 7, 8, "kept", 0.5, None) for i, (t, l) in enumerate(zip(texts, langs))]


@pytest.fixture(scope="module")
def folder(spark):
    passage, docs = rows()
    path = tempfile.mkdtemp(prefix="spanlens-test-")
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", passage), (None, None)], "item_id string, text string").select(F.lit(1).cast("long").alias("item_id"), "text").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_columns_and_decide(spark, folder):
    docs = table(spark, folder, "documents")
    kept = {"language ID": {0, 1, 2, 3, 4, 8}, "near duplicates": {0, 3, 4, 5, 6, 7, 8}, "decontamination": {0, 1, 2, 4, 5, 6, 7, 8}, "secrets": set(range(9))}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        assert {r.doc_id for r in found.collect()} == kept[name], name
        assert {(r.secrets, r.changed, r.n_hit, r.hit_words, r.score) for r in found.collect()} == {("kept", 7, 8, "kept", 0.5)}
        assert stage(spark, docs.limit(0), folder).count() == 0
    clean = {r.doc_id: r for r in corpus_pipeline.redact_secrets(spark, docs, folder).collect()}
    assert clean[4].text == "login with [SECRET] please, it is made up" and clean[4].n_chars == len(clean[4].text)
    assert all(clean[i].text == text for i, text, *_ in rows()[1] if i != 4)


def test_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in found} == {0, 4, 8} and all(r.n_tokens == len(r.token_ids) > 0 for r in found)
    assert os.path.isdir(f"{folder}/documents.parquet")
