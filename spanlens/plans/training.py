"""End-to-end jobs from a corpus location to output folders.

Each job writes its intermediate products (cleaned corpus, splits, label list,
model) and continues from what it wrote: reading a written table back cuts the
lineage, so a lost executor recomputes from the last written step instead of
from the raw corpus, and several outputs share one cleaning pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlens.functions import rules
from spanlens.operators import cleaning, dataset, extraction, metrics, models, tagger
from spanlens.plans import corpus as corpus_plan
from spanlens.session import checkpoint_root, spread
from spanlens.sources import corpus_json, pubtator

BIO_SCHEMA = T.StructType([
    T.StructField("block_id", T.LongType()),
    T.StructField("tokens", T.ArrayType(T.StringType())),
    T.StructField("ner_tags", T.ArrayType(T.StringType())),
])


def _read_corpus_source(spark: SparkSession, corpus_path: str) -> DataFrame:
    if corpus_path.endswith(".parquet"):
        return spread(pubtator.read_blocks(spark, corpus_path))
    return spread(pubtator.read_pubtator_text(spark, corpus_path))


@dataclass
class TrainingFrames:
    """Tables of the training-set plan."""

    clean: DataFrame          # block_id, pmid, text, entities
    doc_tokens: DataFrame
    split: DataFrame          # block_id, stratum, split
    sequences: DataFrame      # block_id, tokens, ner_tags
    training_set: DataFrame   # split, block_id, tokens, ner_tags
    class_weights: DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    Several downstream plans read the same cleaned corpus and training set; reading a
    reliable checkpoint runs the cleaning once and lets a lost executor recompute
    from the checkpoint rather than from the raw corpus.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def training_frames(blocks: DataFrame, clean: DataFrame | None = None) -> TrainingFrames:
    """The training-set plan over a block table (or an already cleaned corpus)."""
    if clean is None:
        clean = materialize(corpus_plan.clean_corpus(blocks))
    doc_tokens = cleaning.document_tokens(clean.select("block_id", "text"))
    split = dataset.stratified_split(dataset.dominant_label(clean))
    sequences = materialize(dataset.bio_sequences(clean, doc_tokens))
    training_set = materialize(split.select("block_id", "split").join(sequences, "block_id").select(
        "split", "block_id", "tokens", "ner_tags"))
    weights = dataset.class_weights(dataset.class_distribution(clean))
    return TrainingFrames(clean, doc_tokens, split, sequences, training_set, weights)


def clean_corpus_job(spark: SparkSession, corpus_path: str, out: str, denoise: bool = True) -> DataFrame:
    """Clean a corpus into ``out/corpus`` (JSON documents) and ``out/report``; return the corpus read back."""
    blocks = _read_corpus_source(spark, corpus_path)
    f = corpus_plan.cleaning_frames(blocks, keep=materialize)
    corpus_plan.cleaning_report(f.conflicts, f.majority).coalesce(1).write.mode("overwrite").json(f"{out}/report")
    clean = corpus_plan.clean_corpus(blocks, denoise, f)
    corpus_json.write_corpus(clean, f"{out}/corpus")
    schema = corpus_json.DOCUMENT if denoise else T.StructType([
        T.StructField("block_id", T.LongType()), T.StructField("pmid", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("entities", T.ArrayType(corpus_plan.RAW_ENTITY))])
    return corpus_json.read_corpus_documents(spark, f"{out}/corpus", schema)


def collect_labels(vocab: DataFrame) -> list[str]:
    """The label list in id order; the vocabulary is bounded by the tag count."""
    return [r["label"] for r in vocab.orderBy("label_id").collect()]


def export_splits(t: TrainingFrames, out: str) -> None:
    """Span form to ``out/span/<split>`` and BIO form to ``out/bio/<split>``, as JSON."""
    span = t.split.select("block_id", "split").join(t.clean, "block_id")
    bio = t.training_set
    for name in rules.SPLITS:
        span.filter(F.col("split") == name).drop("split").write.mode("overwrite").json(f"{out}/span/{name}")
        bio.filter(F.col("split") == name).select("block_id", "tokens", "ner_tags") \
            .write.mode("overwrite").json(f"{out}/bio/{name}")


def read_span_splits(spark: SparkSession, out: str) -> DataFrame:
    parts = [corpus_json.read_corpus_documents(spark, f"{out}/span/{s}").withColumn("split", F.lit(s))
             for s in rules.SPLITS]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df.select("split", "block_id", "pmid", "text", "entities")


def split_load(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Load named BIO-form split folders as one dataset labelled by split."""
    parts = [spark.read.schema(BIO_SCHEMA).json(p).withColumn("split", F.lit(s)) for s, p in paths.items()]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df.select("split", "tokens", "ner_tags")


@dataclass
class TrainingSetRun:
    out: str
    bio: DataFrame
    labels: list[str]


def build_training_set_job(spark: SparkSession, corpus_path: str, out: str) -> TrainingSetRun:
    """Corpus -> cleaned corpus, span and BIO splits, label vocabulary of the train split."""
    clean = clean_corpus_job(spark, corpus_path, f"{out}/clean")
    t = training_frames(None, clean)
    t.training_set.write.mode("overwrite").partitionBy("split").parquet(f"{out}/training_set")
    written = spark.read.parquet(f"{out}/training_set")
    t = TrainingFrames(t.clean, t.doc_tokens, t.split, t.sequences, written, t.class_weights)
    export_splits(t, out)
    vocab = dataset.label_vocabulary(written)
    vocab.coalesce(1).write.mode("overwrite").json(f"{out}/labels")
    t.class_weights.coalesce(1).write.mode("overwrite").json(f"{out}/class_weights")
    bio = written.select("split", "block_id", "tokens", "ner_tags")
    return TrainingSetRun(out, bio, collect_labels(spark.read.schema("label_id int, label string").json(f"{out}/labels")))


@dataclass
class TaggerRun:
    out: str
    model: tagger.Tagger
    validation: DataFrame   # block_id, token_idx, gold, pred
    metrics: DataFrame


def _fit(training_set: DataFrame, labels: list[str], class_weights: DataFrame, split: str = "train",
         **kw) -> tagger.Tagger:
    spark = training_set.sparkSession
    vocab = spark.createDataFrame([(i, x) for i, x in enumerate(labels)], "label_id int, label string")
    weights = dataset.tag_weights(vocab, class_weights)
    rows = tagger.token_rows(spread(training_set.filter(F.col("split") == split)), ["block_id"])
    return tagger.train_tagger(rows, labels, weights, **kw)


def predict_sequences(model: tagger.Tagger, sequences: DataFrame) -> DataFrame:
    """block_id, token_idx, gold, pred, score for every token of the sequences."""
    rows = tagger.token_rows(sequences, ["block_id"])
    return model.transform(rows).select("block_id", "token_idx", F.col("tag").alias("gold"), "pred", "score")


def train_tagger_job(spark: SparkSession, corpus_path: str, out: str, **kw) -> TaggerRun:
    """Training data -> saved model with its label list, validation predictions and metrics."""
    run = build_training_set_job(spark, corpus_path, f"{out}/data")
    weights = spark.read.schema("type string, n long, total long, calculation string, weight double, "
                                "weight_2dp double").json(f"{out}/data/class_weights")
    model = _fit(run.bio, run.labels, weights, **kw)
    model.save(f"{out}/tagger")
    val = predict_sequences(model, run.bio.filter(F.col("split") == "validation"))
    val.write.mode("overwrite").parquet(f"{out}/validation")
    val = spark.read.parquet(f"{out}/validation")
    m = metrics.sequence_metrics(val, ["block_id"], "token_idx")
    m.coalesce(1).write.mode("overwrite").json(f"{out}/metrics")
    return TaggerRun(out, model, val.select("block_id", "token_idx", "gold", "pred"), m)


def tagger_test_job(spark: SparkSession, corpus_path: str, out: str) -> DataFrame:
    """Train a tagger, then score it on the test split, which the training never saw: overall and per entity class."""
    run = train_tagger_job(spark, corpus_path, out)
    test = spark.read.parquet(f"{out}/data/training_set").filter(F.col("split") == "test")
    predict_sequences(run.model, test).write.mode("overwrite").parquet(f"{out}/test")
    report = metrics.class_report(spark.read.parquet(f"{out}/test"), ["block_id"], "token_idx")
    report.coalesce(1).write.mode("overwrite").json(f"{out}/test_report")
    return spark.read.schema(report.schema).json(f"{out}/test_report")


def entity_database_job(spark: SparkSession, corpus_path: str, texts_path: str, out: str) -> DataFrame:
    """From an annotated corpus and plain texts to an entity database in ``out/records``.

    The tagger is trained on the cleaned corpus and saved with its labels in
    ``out/tagger``; the saved model then extracts the entities of every text that isn't
    blank. Returns the JSON records read back.
    """
    train_tagger_job(spark, corpus_path, out)
    records = models.entity_records(spark.read.parquet(texts_path), tagger.row_model(spark, f"{out}/tagger"))
    return write_records(spark, records, f"{out}/records")


def model_roundtrip_job(spark: SparkSession, corpus_path: str, out: str) -> DataFrame:
    """Train, save, load back; report status and whether labels and predictions agree."""
    run = train_tagger_job(spark, corpus_path, out)
    loaded, status = tagger.load_tagger(spark, f"{out}/tagger", fallback=run.model)
    bio = spark.read.parquet(f"{out}/data/training_set")
    saved_pred = spark.read.parquet(f"{out}/validation").select("block_id", "token_idx", F.col("pred").alias("a"))
    new_pred = predict_sequences(loaded, bio.filter(F.col("split") == "validation")).select(
        "block_id", "token_idx", F.col("pred").alias("b"))
    diff = saved_pred.join(new_pred, ["block_id", "token_idx"], "full_outer").agg(
        F.sum(F.when(F.col("a").eqNullSafe(F.col("b")), 0).otherwise(1)).alias("d"))
    return diff.select(
        F.lit(status).alias("status"),
        F.lit(loaded.labels == run.model.labels).alias("labels_equal"),
        (F.coalesce(F.col("d"), F.lit(0)) == 0).alias("predictions_equal"),
    )


def score_texts(spark: SparkSession, model_path: str, texts: DataFrame) -> DataFrame:
    """Tag and confidence for every word of the texts: doc_id, token_idx, start, end, word, tag, score."""
    model = tagger.Tagger.load(spark, model_path)
    docs = cleaning.document_tokens(texts.select(F.col("doc_id").alias("block_id"), "text"))
    seq = docs.select("block_id", F.col("tok_text").alias("tokens"), "tok_start", "tok_end")
    rows = seq.select(
        "block_id", F.posexplode(F.arrays_zip(
            F.col("tokens").alias("token"), tagger.feature_column(F.col("tokens")).alias("feats"),
            F.col("tok_start").alias("start"), F.col("tok_end").alias("end"))).alias("token_idx", "z"),
    ).select("block_id", F.col("token_idx").cast("int"), "z.token", "z.feats", "z.start", "z.end")
    scored = model.transform(rows)
    return scored.select(F.col("block_id").alias("doc_id"), "token_idx", "start", "end",
                         F.col("token").alias("word"), F.col("pred").alias("tag"), "score")


def overfit_check(t: TrainingFrames, n: int = 8) -> DataFrame:
    """Fit a fresh tagger on the first n training examples and score it on them."""
    head = dataset.head_sample(t.training_set, n).withColumn("split", F.lit("train")).cache()
    labels = sorted({x for r in head.select(F.explode("ner_tags").alias("t")).distinct().collect() for x in [r["t"]]})
    model = _fit(head, labels, t.class_weights, max_iter=200, reg=0.0)
    pred = predict_sequences(model, head)
    return metrics.sequence_metrics(pred, ["block_id"], "token_idx").select("precision", "recall", "f1", "accuracy")


def write_records(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Write extraction records as JSON and read them back with a declared schema."""
    records.write.mode("overwrite").option("ignoreNullFields", "false").json(out)
    schema = T.StructType([
        T.StructField("doc_id", T.StringType()), T.StructField("original_text", T.StringType()),
        T.StructField("extracted_entities", T.ArrayType(extraction.RECORD_ENTITY))])
    return spark.read.schema(schema).json(out)


def batch_extraction_job(spark: SparkSession, texts_path: str, predictions_path: str, out: str) -> DataFrame:
    """Texts and word predictions -> one JSON record per non-blank text in ``out``."""
    texts = spark.read.parquet(texts_path)
    kept = extraction.filter_blank_text(texts)
    ents = extraction.group_entities(spark.read.parquet(predictions_path), kept)
    records = extraction.extraction_records(kept, ents)
    return write_records(spark, records, out)
