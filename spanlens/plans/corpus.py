"""The corpus cleaning plan, from block table to nested clean documents.

Order of steps: parse, map classes, resolve surface conflicts (then dedupe),
relabel by concept, resolve overlaps, and (optionally) denoise. Every
corpus-wide rule sees the whole corpus; everything is one lazy plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlens.operators import cleaning
from spanlens.sources import pubtator

CLEAN_ENTITY = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
])
RAW_ENTITY = T.StructType([
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("concept_id", T.StringType()),
])


@dataclass
class CleaningFrames:
    """Named intermediate tables of one cleaning plan."""

    documents: DataFrame
    raw_mentions: DataFrame
    mapped: DataFrame
    conflicts: DataFrame
    resolved: DataFrame
    majority: DataFrame
    relabeled: DataFrame
    overlap_free: DataFrame  # nested: (block_id, ms)
    doc_tokens: DataFrame


def cleaning_frames(blocks: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda mentions: mentions) -> CleaningFrames:
    """All steps of the plan over a block table.

    ``keep`` is applied to the mentions once their surface conflicts are settled. A job
    with several outputs passes a function that writes them, so that the corpus is parsed
    and its conflicts are looked up once.
    """
    documents = pubtator.pubtator_documents(blocks)
    raw = pubtator.pubtator_mentions(blocks)
    mapped = cleaning.map_semantic_types(raw)
    conflicts = cleaning.surface_type_conflicts(mapped)
    resolved = keep(cleaning.resolve_ambiguity(mapped, conflicts))
    majority = cleaning.concept_majority(resolved)
    relabeled = cleaning.relabel_by_concept(resolved, majority)
    overlap_free = cleaning.resolve_overlaps_nested(relabeled)
    doc_tokens = cleaning.document_tokens(documents)
    return CleaningFrames(documents, raw, mapped, conflicts, resolved, majority, relabeled,
                          overlap_free, doc_tokens)


def _nested_output(documents: DataFrame, ms: DataFrame, fields: list[str], schema: T.StructType) -> DataFrame:
    ents = F.transform(
        F.array_sort(F.transform("ms", lambda m: F.struct(m["start"].alias("sort_start"), m["mention_ord"].alias("sort_ord"), *[m[f].alias(f) for f in fields]))),
        lambda m: F.struct(*[m[f].alias(f) for f in fields]),
    )
    per_doc = ms.select("block_id", ents.alias("entities"))
    empty = F.array().cast(T.ArrayType(schema))
    return (
        documents.select("block_id", "pmid", "text")
        .join(per_doc, "block_id", "left")
        .select("block_id", "pmid", "text", F.coalesce(F.col("entities"), empty).alias("entities"))
    )


def clean_corpus(blocks: DataFrame, denoise: bool = True, frames: CleaningFrames | None = None) -> DataFrame:
    """Nested clean documents: block_id, pmid, text, entities.

    With ``denoise`` the entities are {text, type, start, end} after token
    alignment, trimming and filters; without it they are the overlap-free spans
    {start, end, text, type, concept_id} with their original offsets and text.
    ``frames`` are the steps over these blocks if the caller has them already.
    """
    f = frames or cleaning_frames(blocks)
    if denoise:
        denoised = cleaning.filter_noise_nested(f.overlap_free, f.doc_tokens)
        return _nested_output(f.documents, denoised, ["text", "type", "start", "end"], CLEAN_ENTITY)
    return _nested_output(f.documents, f.overlap_free, ["start", "end", "text", "type", "concept_id"], RAW_ENTITY)


def cleaning_report(conflicts: DataFrame, majority: DataFrame) -> DataFrame:
    """Numbers of surface-form and concept conflicts the cleaning resolved."""
    return (
        conflicts.agg(F.count(F.lit(1)).alias("n")).select(F.lit("surface_conflicts").alias("step"), "n")
        .unionByName(majority.agg(F.count(F.lit(1)).alias("n")).select(F.lit("concept_conflicts").alias("step"), "n"))
    )
