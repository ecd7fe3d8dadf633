"""Cleaning of a text corpus for training: five stages over a ``documents`` table.

Each stage takes the documents that the one before it kept and returns a table with
the same columns; the last one returns the tokens. Between stages the documents are
written as Parquet, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.llm import byte_bpe, decontamination, jaccard_join, language_id, secret_scan
from spanlens.llm.queries import rank_file, table
from spanlens.llm.storage import stored


def aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with every column that a stage doesn't use packed away, so that no name can clash with the stage's own."""
    return docs.select(*used, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in used)).alias("passed_on"))


def restored(found: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, after ``aside``."""
    return found.select(*(F.col(c) if c in used else F.col(f"passed_on.`{c}`") for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without any letter. Fill in missing ``lang``.

    If no document has a language to learn from, ``lang`` stays null.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict(aside(docs, "text", "lang"), model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return restored(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs, "text", "lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component."""
    kept = jaccard_join.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.decontaminate(aside(docs, "text"), table(spark, sf_dir, "benchmark"))
    return restored(found.where("n_hit = 0"), docs, "text")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its secrets replaced by a mark and ``n_chars`` brought up to date."""
    found = secret_scan.scan(aside(docs, "text", "n_chars"), secret_scan.learn_formats(docs)).withColumn("changed", F.size("secrets") > 0)
    n_chars = F.when(F.col("changed"), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return restored(secret_scan.redact(found).withColumn("n_chars", n_chars), docs, "text", "n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the digest of the bytes they decode to."""
    return byte_bpe.encode(docs, rank_file(spark)).select("doc_id", "lang", "source", "n_tokens", "token_ids", "decoded_sha256")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
