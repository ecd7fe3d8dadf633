"""Entry points that read the project tables from a folder and run one job each.

Every function takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns a DataFrame. Jobs that write output do so under a
fresh folder inside the session's checkpoint root and return what they wrote,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.functions import rules
from spanlens.functions.text import assemble_text as assemble_text_column
from spanlens.operators import cleaning, dataset, extraction, matching, metrics, subwords
from spanlens.plans import corpus as corpus_plan
from spanlens.plans import training
from spanlens.session import compact, spread, work_dir
from spanlens.sources import corpus_json, messages, pubtator
from spanlens.sources.dictionary import dictionary_load as load_terms


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _blocks(spark, root):
    return spread(pubtator.read_blocks(spark, f"{root.rstrip('/')}/pubtator_blocks.parquet"))


# ----- corpus ingest and cleaning -------------------------------------------------

def pubtator_documents(spark, root):
    return pubtator.pubtator_documents(_blocks(spark, root))


def pubtator_mentions(spark, root):
    return pubtator.pubtator_mentions(_blocks(spark, root))


def map_semantic_types(spark, root):
    return cleaning.map_semantic_types(pubtator.pubtator_mentions(_blocks(spark, root)))


def surface_type_conflicts(spark, root):
    return cleaning.surface_type_conflicts(map_semantic_types(spark, root))


def resolve_ambiguity(spark, root):
    return cleaning.resolve_ambiguity(map_semantic_types(spark, root))


def dedupe_mentions(spark, root):
    return cleaning.dedupe_mentions(map_semantic_types(spark, root))


def concept_majority(spark, root):
    return corpus_plan.cleaning_frames(_blocks(spark, root)).majority


def relabel_by_concept(spark, root):
    return corpus_plan.cleaning_frames(_blocks(spark, root)).relabeled


def resolve_overlaps(spark, root):
    f = corpus_plan.cleaning_frames(_blocks(spark, root))
    return f.overlap_free.select("block_id", F.inline("ms")).select(*cleaning.MENTION_COLS)


def tokenize(spark, root):
    docs = pubtator.pubtator_documents(_blocks(spark, root))
    return cleaning.document_tokens(docs).select(
        "block_id",
        F.posexplode(F.arrays_zip(F.col("tok_text").alias("token"), F.col("tok_start").alias("start"),
                                  F.col("tok_end").alias("end"))).alias("token_idx", "t"),
    ).select("block_id", F.col("token_idx").cast("int"), "t.token", "t.start", "t.end")


def _per_document(spark, root, column):
    f = corpus_plan.cleaning_frames(_blocks(spark, root))
    j = cleaning._joined(f.overlap_free, f.doc_tokens)
    return j.select("block_id", F.inline(column(F.col("ms"))))


def align_spans(spark, root):
    return _per_document(spark, root, cleaning._align).select(
        "block_id", "mention_ord", "start", "end", "text", "type", "first_token", "last_token")


def trim_boundaries(spark, root):
    return _per_document(spark, root, lambda ms: cleaning._trim(cleaning._align(ms), rules.TRIM_WORDS)).select(
        "block_id", "mention_ord", "start", "end", "text", "type")


def filter_short_mentions(spark, root):
    return cleaning.filter_short_mentions(trim_boundaries(spark, root))


def filter_stop_mentions(spark, root):
    return cleaning.filter_stop_mentions(trim_boundaries(spark, root))


def filter_noise(spark, root):
    return _per_document(spark, root, cleaning.denoise_column).select(
        "block_id", "mention_ord", "start", "end", "text", "type")


def normalize_text(spark, root):
    return cleaning.normalize_mentions(pubtator.pubtator_mentions(_blocks(spark, root)))


def clean_corpus(spark, root):
    out = work_dir(spark, "clean_corpus")
    return training.clean_corpus_job(spark, f"{root.rstrip('/')}/pubtator_blocks.parquet", out)


def clean_corpus_without_denoise(spark, root):
    out = work_dir(spark, "clean_corpus_without_denoise")
    return training.clean_corpus_job(spark, f"{root.rstrip('/')}/pubtator_blocks.parquet", out, denoise=False)


def cleaning_report(spark, root):
    f = corpus_plan.cleaning_frames(_blocks(spark, root))
    return corpus_plan.cleaning_report(f.conflicts, f.majority)


def corpus_json_write(spark, root):
    out = work_dir(spark, "corpus_json_write")
    corpus_json.write_corpus(corpus_plan.clean_corpus(_blocks(spark, root)), out)
    return corpus_json.read_corpus_documents(spark, out)


# ----- dataset -------------------------------------------------------------------

def _clean(spark, root):
    return corpus_plan.clean_corpus(_blocks(spark, root))


def class_distribution(spark, root):
    return dataset.class_distribution(_clean(spark, root))


def class_weights(spark, root):
    return dataset.class_weights(dataset.class_distribution(_clean(spark, root)))


def dominant_label(spark, root):
    return dataset.dominant_label(_clean(spark, root))


def stratified_split(spark, root):
    return dataset.stratified_split(dataset.dominant_label(_clean(spark, root)))


def split_sizes(spark, root):
    return dataset.split_sizes(stratified_split(spark, root))


def bio_tags(spark, root):
    return dataset.bio_tags(training.training_frames(_blocks(spark, root)).sequences)


def build_training_set(spark, root):
    out = work_dir(spark, "build_training_set")
    return training.build_training_set_job(spark, f"{root.rstrip('/')}/pubtator_blocks.parquet", out).bio


def label_vocabulary(spark, root):
    return dataset.label_vocabulary(training.training_frames(_blocks(spark, root)).training_set)


def head_sample(spark, root):
    return dataset.head_sample(training.training_frames(_blocks(spark, root)).training_set)


def tag_weights(spark, root):
    t = training.training_frames(_blocks(spark, root))
    return dataset.tag_weights(dataset.label_vocabulary(t.training_set), t.class_weights)


def split_export(spark, root):
    out = work_dir(spark, "split_export")
    t = training.training_frames(_blocks(spark, root))
    training.export_splits(t, out)
    return training.read_span_splits(spark, out)


def split_load(spark, root):
    out = work_dir(spark, "split_load")
    training.export_splits(training.training_frames(_blocks(spark, root)), out)
    return training.split_load(spark, {s: f"{out}/bio/{s}" for s in rules.SPLITS})


def _encoded(spark, root, labelled=True):
    t = training.training_frames(_blocks(spark, root))
    labels = training.collect_labels(dataset.label_vocabulary(t.training_set)) if labelled else None
    vocab = table(spark, root, "wordpiece_vocab")
    return subwords.encode_examples(t.training_set, vocab, labels)


def subword_encode(spark, root):
    return subwords.subword_positions(_encoded(spark, root, labelled=False)).select("block_id", "piece_idx", "piece_id", "word_idx")


def align_subword_labels(spark, root):
    return subwords.subword_positions(_encoded(spark, root)).select(
        "block_id", "piece_idx", "piece_id", F.col("label").cast("int"))


def encode_training_set(spark, root):
    out = work_dir(spark, "encode_training_set")
    arrays = subwords.encoded_arrays(_encoded(spark, root))
    arrays.write.mode("overwrite").partitionBy("split").parquet(out)
    return spark.read.parquet(out).select("split", "block_id", "input_ids", "attention_mask", "labels")


def pad_batches(spark, root):
    return subwords.pad_batches(subwords.encoded_arrays(_encoded(spark, root)))


# ----- evaluation and trainer logs ---------------------------------------------------

def decode_predictions(spark, root):
    return metrics.decode_predictions(table(spark, root, "eval_positions"))


def entity_prf(spark, root):
    return metrics.entity_prf(decode_predictions(spark, root))


def token_accuracy(spark, root):
    return metrics.token_accuracy(decode_predictions(spark, root))


def _eval_tag_weights(spark, root):
    weights = dataset.class_weights(dataset.class_distribution(_clean(spark, root)))
    return metrics.tag_weight_table(spark, weights)


def weighted_loss(spark, root):
    return metrics.weighted_loss(table(spark, root, "eval_positions"), _eval_tag_weights(spark, root))


def evaluation_report(spark, root):
    return metrics.evaluation_report(table(spark, root, "eval_positions"), _eval_tag_weights(spark, root))


def eval_history(spark, root):
    return metrics.eval_history(table(spark, root, "training_log"))


def train_loss_history(spark, root):
    return metrics.train_loss_history(table(spark, root, "training_log"))


def best_checkpoint(spark, root):
    return metrics.best_checkpoint(metrics.eval_history(table(spark, root, "training_log")))


# ----- tagger --------------------------------------------------------------------

def train_tagger(spark, root):
    out = work_dir(spark, "train_tagger")
    return training.train_tagger_job(spark, f"{root.rstrip('/')}/pubtator_blocks.parquet", out).validation


def tagger_validation_metrics(spark, root):
    """The validation metrics that a training run writes next to its model, read back."""
    out = work_dir(spark, "tagger_validation_metrics")
    training.train_tagger_job(spark, f"{root.rstrip('/')}/pubtator_blocks.parquet", out)
    kinds = {"precision": "double", "recall": "double", "f1": "double", "accuracy": "double",
             "n_gold": "long", "n_pred": "long", "n_correct": "long", "n_tokens": "long"}
    return spark.read.schema(", ".join(f"{c} {k}" for c, k in kinds.items())).json(f"{out}/metrics")


def tagger_test_report(spark, root):
    """How well a freshly trained tagger finds the entities of the test split, overall and per class."""
    return training.tagger_test_job(spark, f"{root.rstrip('/')}/pubtator_blocks.parquet", work_dir(spark, "tagger_test_report"))


def corpus_to_entity_database(spark, root):
    """The whole way from the annotated corpus to entity records of the submitted texts."""
    return training.entity_database_job(spark, f"{root.rstrip('/')}/pubtator_blocks.parquet", f"{root.rstrip('/')}/inference_docs.parquet",
                                        work_dir(spark, "corpus_to_entity_database"))


def latest_article_entities(spark, root):
    """The current entity index of the article topic: each article once, in its latest version."""
    envelopes = messages.read_envelopes(spark, f"{root.rstrip('/')}/article_messages.parquet")
    return matching.entity_index(messages.latest_articles(envelopes), load_terms(table(spark, root, "dictionary_lines")))


def model_roundtrip(spark, root):
    out = work_dir(spark, "model_roundtrip")
    return training.model_roundtrip_job(spark, f"{root.rstrip('/')}/pubtator_blocks.parquet", out)


def score_tokens(spark, root):
    out = work_dir(spark, "score_tokens")
    run = training.train_tagger_job(spark, f"{root.rstrip('/')}/pubtator_blocks.parquet", out)
    texts = extraction.filter_blank_text(table(spark, root, "inference_docs"))
    return training.score_texts(spark, f"{out}/tagger", texts)


def overfit_check(spark, root):
    return training.overfit_check(training.training_frames(_blocks(spark, root)))


# ----- extraction ------------------------------------------------------------------

def filter_blank_text(spark, root):
    return extraction.filter_blank_text(table(spark, root, "inference_docs"))


def group_entities(spark, root):
    return extraction.group_entities(table(spark, root, "token_predictions"), table(spark, root, "inference_docs"))


def entity_database(spark, root):
    out = work_dir(spark, "entity_database")
    records = extraction.extraction_records(table(spark, root, "inference_docs"), group_entities(spark, root))
    return training.write_records(spark, records, out)


def entity_table(spark, root):
    return extraction.entity_table(group_entities(spark, root))


def extraction_summary(spark, root):
    kept = extraction.filter_blank_text(table(spark, root, "inference_docs"))
    return extraction.extraction_summary(kept, group_entities(spark, root))


def batch_entity_extraction(spark, root):
    out = work_dir(spark, "batch_entity_extraction")
    return training.batch_extraction_job(spark, f"{root.rstrip('/')}/inference_docs.parquet",
                                         f"{root.rstrip('/')}/token_predictions.parquet", out)


# ----- publishing ------------------------------------------------------------------

def publish_articles(spark, root):
    out = work_dir(spark, "publish_articles")
    messages.publish_articles(pubtator.pubtator_documents(_blocks(spark, root)), out)
    return spark.read.parquet(out).select("key", "value")


def publish_documents(spark, root):
    out = work_dir(spark, "publish_documents")
    messages.publish_documents(table(spark, root, "inference_docs"), out)
    return spark.read.parquet(out).select("doc_id", "key", "value")


# ----- dictionary and articles -------------------------------------------------------

def dictionary_load(spark, root):
    return load_terms(table(spark, root, "dictionary_lines"))


def dictionary_match(spark, root):
    return matching.dictionary_match(pubtator.pubtator_documents(_blocks(spark, root)), dictionary_load(spark, root))


def decode_articles(spark, root):
    return messages.decode_articles(spread(messages.read_envelopes(spark, f"{root.rstrip('/')}/article_messages.parquet")))


def assemble_text(spark, root):
    d = decode_articles(spark, root)
    return d.select("partition", "offset", "pmid", assemble_text_column(F.col("title"), F.col("abstract")).alias("text"))


def flatten_entities(spark, root):
    spark = compact(spark)
    return matching.flatten_entities(decode_articles(spark, root), dictionary_load(spark, root))


def stamp_archive_rows(spark, root):
    return matching.stamp_archive_rows(flatten_entities(spark, root))


def entities_per_article(spark, root):
    return matching.delivered_entities(decode_articles(spark, root), dictionary_load(spark, root))


def encode_enriched(spark, root):
    return matching.encode_enriched(entities_per_article(spark, root))


def dictionary_term_counts(spark, root):
    """Which dictionary terms occur in the corpus, how often, and in how many documents."""
    return matching.term_counts(pubtator.pubtator_documents(_blocks(spark, root)), dictionary_load(spark, root))


def dictionary_gold_comparison(spark, root):
    """How well dictionary matching finds the annotated entities of the cleaned corpus."""
    gold = _clean(spark, root).select("block_id", F.inline("entities"))
    return metrics.span_comparison(gold, dictionary_match(spark, root), ["block_id", "start", "end"])
