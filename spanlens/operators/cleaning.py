"""Corpus cleaning: class mapping, conflict resolution, overlap removal and denoising.

Corpus-wide rules (surface-form and concept conflicts) are partial-aggregating
``groupBy`` jobs whose small winner tables are joined back; adaptive execution
broadcasts them when they are small and falls back to a shuffle join (with skew
splitting for hot texts or concepts) when they are not. Per-document rules run
after one grouping by ``block_id``: the overlap fold and the token alignment,
trimming and filters work on each document's arrays, so the token table is never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlens.functions import rules
from spanlens.functions.arrays import longest_first, positions
from spanlens.functions.text import token_arrays

MENTION_COLS = ["block_id", "mention_ord", "start", "end", "text", "type", "concept_id"]


def type_map_column(codes: Column, type_codes: dict[str, tuple[str, ...]] = rules.TYPE_CODES,
                    default: str = rules.DEFAULT_TYPE) -> Column:
    """Class of the first comma-separated code, compared exactly; unknown codes get ``default``."""
    pairs = []
    for cls, codes_of in type_codes.items():
        for code in codes_of:
            pairs += [F.lit(code), F.lit(cls)]
    first = F.substring_index(codes, ",", 1)
    return F.coalesce(F.try_element_at(F.create_map(*pairs), first), F.lit(default))


def map_semantic_types(raw_mentions: DataFrame, type_codes=rules.TYPE_CODES,
                       default: str = rules.DEFAULT_TYPE) -> DataFrame:
    """Give every raw mention an entity class from the first of its codes."""
    return raw_mentions.select(
        "block_id", "mention_ord", "start", "end", "text",
        type_map_column(F.col("codes"), type_codes, default).alias("type"),
        "concept_id",
    )


def _rank(type_col: Column, precedence=rules.PRECEDENCE) -> Column:
    pairs = []
    for i, cls in enumerate(precedence):
        pairs += [F.lit(cls), F.lit(i)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), type_col), F.lit(len(precedence) + 999))


def surface_type_conflicts(mentions: DataFrame, precedence=rules.PRECEDENCE) -> DataFrame:
    """Texts seen with two or more classes: text, types (ascending), winner by precedence."""
    return (
        mentions.groupBy("text")
        .agg(
            F.array_sort(F.collect_set("type")).alias("types"),
            F.min(F.struct(_rank(F.col("type"), precedence).alias("r"), F.col("type").alias("t"))).alias("best"),
        )
        .filter(F.size("types") > 1)
        .select("text", "types", F.col("best.t").alias("winner"))
    )


def dedupe_mentions(mentions: DataFrame) -> DataFrame:
    """Keep the lowest mention_ord of mentions with equal (block_id, start, end, text)."""
    kept = (
        mentions.groupBy("block_id", "start", "end", "text")
        .agg(F.min(F.struct("mention_ord", "type", "concept_id")).alias("k"))
    )
    return kept.select("block_id", "k.mention_ord", "start", "end", "text", "k.type", "k.concept_id")


def resolve_ambiguity(mentions: DataFrame, conflicts: DataFrame | None = None,
                      precedence=rules.PRECEDENCE) -> DataFrame:
    """Drop mentions whose class lost a surface conflict, then dedupe spans per document."""
    if conflicts is None:
        conflicts = surface_type_conflicts(mentions, precedence)
    winners = conflicts.select("text", "winner")
    survivors = (
        mentions.join(winners, "text", "left")
        .filter(F.col("winner").isNull() | (F.col("type") == F.col("winner")))
        .select(*MENTION_COLS)
    )
    # Everything after this point is per document or keyed by concept: one
    # hash layout on block_id serves the dedupe and the later overlap fold.
    return dedupe_mentions(survivors.repartition("block_id")).select(*MENTION_COLS)


def concept_majority(mentions: DataFrame) -> DataFrame:
    """Per concept seen with several classes: the class most of its mentions carry.

    Ties go to the class whose first mention comes earliest (block_id, mention_ord).
    """
    per_type = (
        mentions.filter(F.col("concept_id") != "-1")
        .groupBy("concept_id", "type")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("block_id", "mention_ord")).alias("first"))
    )
    return (
        per_type.groupBy("concept_id")
        .agg(
            F.count(F.lit(1)).alias("n_types"),
            F.sum("n").alias("n_mentions"),
            F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("first"), F.col("type"))).alias("best"),
        )
        .filter(F.col("n_types") >= 2)
        .select("concept_id", F.col("best.type").alias("winner"), F.col("n_mentions").cast("long"))
    )


def relabel_by_concept(mentions: DataFrame, majority: DataFrame | None = None) -> DataFrame:
    """Relabel mentions of a conflicting concept to its majority class; rows are kept as is otherwise."""
    if majority is None:
        majority = concept_majority(mentions)
    return (
        mentions.join(majority.select("concept_id", "winner"), "concept_id", "left")
        .withColumn("type", F.coalesce(F.col("winner"), F.col("type")))
        .select(*MENTION_COLS)
    )


def _mention_struct(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def nest_mentions(mentions: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(block_id, ms): each document's mentions as an array sorted by (start, mention_ord)."""
    cols = cols or ["start", "mention_ord", "end", "text", "type", "concept_id"]
    return mentions.groupBy("block_id").agg(F.array_sort(F.collect_list(_mention_struct(cols))).alias("ms"))


def overlap_fold(sorted_ms: Column) -> Column:
    """Greedy left-to-right pass: a mention overlapping the last kept one replaces it
    when strictly longer, otherwise it is dropped; touching spans both stay.

    ``sorted_ms`` must be a column, not an expression, so that each kept mention is read
    from a stored array.
    """
    return F.transform(longest_first(sorted_ms["start"], sorted_ms["end"]), lambda i: F.get(sorted_ms, i))


def resolve_overlaps_nested(mentions: DataFrame) -> DataFrame:
    """(block_id, ms) with each document's overlap-free mentions in start order."""
    return nest_mentions(mentions).select("block_id", overlap_fold(F.col("ms")).alias("ms"))


def resolve_overlaps(mentions: DataFrame) -> DataFrame:
    """Remove overlapping mentions per document by the greedy longest-span-wins rule."""
    return resolve_overlaps_nested(mentions).select("block_id", F.inline("ms")).select(*MENTION_COLS)


def document_tokens(documents: DataFrame) -> DataFrame:
    """(block_id, text, tok_text, tok_start, tok_end, tok_lower) token arrays per document."""
    arrays = token_arrays(F.col("text"))
    return (
        documents.select("block_id", "text", arrays.alias("tok"))
        .select(
            "block_id", "text",
            F.col("tok.token").alias("tok_text"),
            F.col("tok.start").alias("tok_start"),
            F.col("tok.end").alias("tok_end"),
        )
        .withColumn("tok_lower", F.transform("tok_text", lambda t: F.lower(t)))
    )


def _align(ms: Column) -> Column:
    """Attach first and last token indices; keep spans whose ends are token boundaries."""
    first, last = positions(ms["start"], F.col("tok_start")), positions(ms["end"], F.col("tok_end"))
    with_first = F.zip_with(ms, first, lambda m, i: m.withField("first_token", i))
    with_both = F.zip_with(with_first, last, lambda m, i: m.withField("last_token", i))
    return F.filter(with_both, lambda m: (m["start"] < m["end"]) & (m["first_token"] >= 0) & (m["last_token"] >= 0))


def _trim(aligned: Column, trim_words) -> Column:
    """Drop leading tokens whose key is in ``trim_words`` (the last token stays); re-slice text from the document."""
    words = list(trim_words)

    def one(m: Column) -> Column:
        lead = F.slice(F.col("tok_key"), m["first_token"] + 1, m["last_token"] - m["first_token"])
        p = F.array_position(F.transform(lead, lambda w: ~w.isin(words)), True)
        new_first = F.when(p == 0, m["last_token"]).otherwise(m["first_token"] + p - 1).cast("int")
        new_start = F.element_at(F.col("tok_start"), new_first + 1)
        return (
            m.withField("first_token", new_first)
            .withField("start", new_start)
            .withField("text", F.substring(F.col("text_doc"), new_start + 1, m["end"] - new_start))
        )

    return F.transform(aligned, one)


def _joined(nested: DataFrame, doc_tokens: DataFrame, trim_by: str = "tok_lower") -> DataFrame:
    """Mentions next to their document's text and tokens; trimming goes by the array ``trim_by``."""
    return nested.join(
        doc_tokens.select("block_id", F.col("text").alias("text_doc"), "tok_start", "tok_end", F.col(trim_by).alias("tok_key")),
        "block_id",
    )


def align_spans(overlap_free: DataFrame, doc_tokens: DataFrame) -> DataFrame:
    """Mentions whose ends fall on token boundaries, with first_token and last_token."""
    j = _joined(nest_mentions(overlap_free), doc_tokens)
    return j.select("block_id", F.inline(_align(F.col("ms")))).select(
        "block_id", "mention_ord", "start", "end", "text", "type", "first_token", "last_token")


def trim_boundaries(overlap_free: DataFrame, doc_tokens: DataFrame,
                    trim_words=rules.TRIM_WORDS) -> DataFrame:
    """Aligned mentions with leading function words trimmed and text re-sliced."""
    j = _joined(nest_mentions(overlap_free), doc_tokens)
    return j.select("block_id", F.inline(_trim(_align(F.col("ms")), trim_words))).select(
        "block_id", "mention_ord", "start", "end", "text", "type")


def short_mention_filter(text: Column, min_chars: int = rules.MIN_MENTION_CHARS) -> Column:
    return F.length(text) >= min_chars


def stop_mention_filter(text: Column, stop_list=rules.STOP_MENTIONS) -> Column:
    return ~F.lower(text).isin(list(stop_list))


def filter_short_mentions(mentions: DataFrame, min_chars: int = rules.MIN_MENTION_CHARS) -> DataFrame:
    """Drop mentions shorter than ``min_chars`` code points."""
    return mentions.filter(short_mention_filter(F.col("text"), min_chars))


def filter_stop_mentions(mentions: DataFrame, stop_list=rules.STOP_MENTIONS) -> DataFrame:
    """Drop mentions whose whole lowercased text is a stop word."""
    return mentions.filter(stop_mention_filter(F.col("text"), stop_list))


def denoise_column(ms: Column, trim_words=rules.TRIM_WORDS, stop_list=rules.STOP_MENTIONS,
                   min_chars: int = rules.MIN_MENTION_CHARS) -> Column:
    """Align, trim, then drop short and stop-word mentions of one document's array."""
    trimmed = _trim(_align(ms), trim_words)
    return F.filter(trimmed, lambda m: short_mention_filter(m["text"], min_chars)
                    & stop_mention_filter(m["text"], stop_list))


def filter_noise_nested(nested: DataFrame, doc_tokens: DataFrame, trim_by: str = "tok_lower", **kw) -> DataFrame:
    """(block_id, ms) of denoised mentions, from nested overlap-free mentions."""
    return _joined(nested, doc_tokens, trim_by).select("block_id", denoise_column(F.col("ms"), **kw).alias("ms"))


def filter_noise_by_pos(nested: DataFrame, documents: DataFrame, tokens: DataFrame, trim_pos=rules.TRIM_POS) -> DataFrame:
    """Denoise mentions with the caller's tokens (block_id, start, end, pos), trimming by part of speech.

    Alignment, length and stop-word filters are those of ``filter_noise``. While a span
    has several tokens and the first one's ``pos`` is in ``trim_pos``, that token goes.
    Documents without tokens keep no mention.
    """
    arrays = tokens.groupBy("block_id").agg(F.array_sort(F.collect_list(F.struct("start", "end", "pos"))).alias("t")).select(
        "block_id", F.col("t.start").alias("tok_start"), F.col("t.end").alias("tok_end"), F.col("t.pos").alias("tok_pos"))
    found = filter_noise_nested(nested, documents.select("block_id", "text").join(arrays, "block_id"), "tok_pos", trim_words=trim_pos)
    return found.select("block_id", F.inline("ms")).select("block_id", "mention_ord", "start", "end", "text", "type")


def filter_noise(overlap_free: DataFrame, doc_tokens: DataFrame, **kw) -> DataFrame:
    """Token alignment, boundary trimming, then length and stop-word filters; concept_id dropped."""
    return filter_noise_nested(nest_mentions(overlap_free), doc_tokens, **kw).select(
        "block_id", F.inline("ms")).select("block_id", "mention_ord", "start", "end", "text", "type")


def normalize_mentions(raw_mentions: DataFrame) -> DataFrame:
    """Mention text lowercased and stripped, next to the original."""
    from spanlens.functions.text import normalize_text

    return raw_mentions.select("block_id", "mention_ord", "text", normalize_text(F.col("text")).alias("normalized"))
