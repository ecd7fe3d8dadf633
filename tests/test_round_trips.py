"""What the jobs write is what they read back, on the small hand-made corpus."""

import json

import pytest
from pyspark.sql import functions as F

from corpus_fixture import blocks_df
from spanlens.functions.text import assemble_text, normalize_text
from spanlens.operators import dataset
from spanlens.plans import corpus, training
from spanlens.sources import messages


@pytest.fixture(scope="module")
def frames(spark):
    return training.training_frames(blocks_df(spark))


def test_corpus_without_denoising_keeps_original_spans(spark):
    rows = {r.block_id: [(e.start, e.end, e.text, e.type, e.concept_id) for e in r.entities]
            for r in corpus.clean_corpus(blocks_df(spark), denoise=False).collect()}
    assert (12, 21, "the liver", "ANATOMY", "C2") in rows[1]
    assert (42, 44, "TB", "DISEASE", "C5") in rows[2]


def test_exported_splits(spark, frames, tmp_path):
    out = str(tmp_path)
    training.export_splits(frames, out)
    span = training.read_span_splits(spark, out).drop("split")
    assert sorted(map(str, span.collect())) == sorted(map(str, frames.clean.select(*span.columns).collect()))
    loaded = training.split_load(spark, {"train": f"{out}/bio/train", "test": f"{out}/bio/test", "validation": f"{out}/bio/validation"})
    assert sorted(map(str, loaded.collect())) == sorted(map(str, frames.training_set.select(*loaded.columns).collect()))


def test_labels_weights_and_head(spark):
    rows = [("train", 3, ["x"], ["O"]), ("train", 1, ["y", "z"], ["B-DRUG", "I-DRUG"]), ("test", 0, ["w"], ["B-CELL_LINE"]), ("train", 2, ["v"], ["B-MISC"])]
    examples = spark.createDataFrame(rows, "split string, block_id long, tokens array<string>, ner_tags array<string>")
    labels = dataset.label_vocabulary(examples)
    assert [tuple(r) for r in labels.orderBy("label_id").collect()] == [(0, "B-DRUG"), (1, "B-MISC"), (2, "I-DRUG"), (3, "O")]
    weights = spark.createDataFrame([("DRUG", 2.345678)], "type string, weight double")
    assert {r.label: r.weight for r in dataset.tag_weights(labels, weights).collect()} == {"B-DRUG": 2.345678, "I-DRUG": 2.345678, "B-MISC": 1.0, "O": 1.0}
    assert [r.block_id for r in dataset.head_sample(examples, 2).collect()] == [1, 2]


def test_texts_are_normalised_and_assembled(spark):
    rows = spark.createDataFrame([("  HeLa\tCells \n", None), (None, "b"), (None, None), ("", "b")], "a string, b string")
    got = [tuple(r) for r in rows.select(normalize_text(F.col("a")), assemble_text(F.col("a"), F.col("b"))).collect()]
    assert got == [("hela\tcells", "  HeLa\tCells \n"), (None, "b"), (None, ""), ("", " b")]


def test_published_messages(spark, tmp_path):
    articles = spark.createDataFrame([("007", "é", "b"), (None, "t", None)], "pmid string, title string, abstract string")
    messages.publish_articles(articles, str(tmp_path / "articles"))
    sent = [(r.key and bytes(r.key).decode(), json.loads(bytes(r.value))) for r in spark.read.parquet(str(tmp_path / "articles")).collect()]
    assert sorted(sent, key=str) == sorted([("007", {"pmid": "007", "title": "é", "abstract": "b"}), (None, {"title": "t"})], key=str)
    texts = spark.createDataFrame([("d1", "x"), ("d2", None)], "doc_id string, text string")
    messages.publish_documents(texts, str(tmp_path / "texts"))
    sent = {r.doc_id: (r.key, json.loads(bytes(r.value))) for r in spark.read.parquet(str(tmp_path / "texts")).collect()}
    assert sent == {"d1": (None, {"doc_id": "d1", "text": "x"}), "d2": (None, {"doc_id": "d2", "text": None})}
