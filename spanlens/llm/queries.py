"""Each operator applied to its whole table, for a folder of tables.

Every function takes ``(spark, root)`` and returns one row per input row unless its
docstring says otherwise; digests stand for long values.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.llm import (byte_bpe, chat_format, class_lm, decontamination, importance_sampling, jaccard_join, language_id, license_scan, secret_scan,
                          suffix_dedup, vector_codes, vector_search, warc_archive)
from spanlens.session import work_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str, share: int):
    """True for one in ``share`` documents, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % share == 0


def rank_file(spark: SparkSession, folder: str | None = None) -> bytes:
    """The byte-level BPE ranks in ``folder`` (default: TOKENIZER_DIR), read where the job is started."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth is held out of the training."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang", held_out("doc_id", 5).alias("held_out"))
    model = language_id.fit(docs.where("not held_out"))
    return language_id.predict(docs.select("doc_id", "text", "held_out"), model).drop("text")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes decoded from them."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, rank_file(spark), keep_ids=False).drop("text")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from a content-addressed archive that this job writes."""
    path = work_dir(spark, "warc")
    warc_archive.write_archive(table(spark, root, "pages"), path)
    return warc_archive.read_archive(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.nullif(F.col("refers_to"), F.lit("")).cast("long").alias("refers_to"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """One row per conversation: digests of its turns and of its loss text, read back from the formatted text."""
    chats = chat_format.format_chats(conversations)
    turns = chat_format.parse(F.col("formatted"))
    loss = chat_format.loss_text(F.col("formatted"), F.col("loss_spans"))
    return (chats.select("conv_id", turns.alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, one row each."""
    vectors = table(spark, root, "embeddings")
    return vector_search.nearest_neighbors(vectors, vectors.where("vec_id % 100 = 0"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and in which items'."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.decontaminate(docs, table(spark, root, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Class-model and word-frequency log probabilities of every document; a tenth is held out of the training."""
    docs = table(spark, root, "documents").select("doc_id", "text", held_out("doc_id", 10).alias("held_out"))
    return class_lm.score(docs, class_lm.fit(docs.where("not held_out")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return jaccard_join.near_duplicates(table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by known pattern, and all spans as ``kind:start:end``."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs, secret_scan.learn_formats(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "format")
    counts = [number(kind) for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are a known licence or name one in a line of their own; one row per such document."""
    return license_scan.scan_licenses(table(spark, root, "documents"), license_scan.known_licenses(spark))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The code of every whole vector with its error, the error of all vectors with its label, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(table(spark, root, "embeddings"), "embedding", "vec_id", ["vec_id", "label"])
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    rows = coded.select("vec_id", "label", code.alias("code"), "error")
    return vector_codes.group_totals(rows, "label", "error", "label_error").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Likeness of every document to the benchmark, and the ranks of the tenth that is drawn by it."""
    return importance_sampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands earlier in the collection, and a digest of the rest."""
    found = suffix_dedup.remove_repeats(table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
