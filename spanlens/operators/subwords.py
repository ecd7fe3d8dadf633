"""Subword encoding of tagged examples against a WordPiece vocabulary.

Each word is split greedily: the longest vocabulary piece that prefixes it, then
repeatedly the longest ``##`` piece matching the rest; a word with no full split,
or longer than 100 characters, becomes ``[UNK]``. The split runs in an Arrow UDF
over each document's word array (row-local, with a per-worker cache of words
already seen, so frequent words cost one lookup); ids, truncation, special
pieces, label alignment and padding are JVM array expressions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlens.functions import rules
from spanlens.functions.arrays import row_function

_CACHE_LIMIT = 500_000


class WordPiece:
    """Greedy longest-match WordPiece over a piece -> id mapping."""

    def __init__(self, vocab: dict[str, int], unk_id: int = rules.UNK_ID, max_chars: int = rules.MAX_WORD_CHARS):
        self.vocab = vocab
        self.unk_id = unk_id
        self.max_chars = max_chars
        self.max_len = max((len(p) for p in vocab), default=1)
        self.cache: dict[str, list[int]] = {}

    def split(self, word: str) -> list[int]:
        hit = self.cache.get(word)
        if hit is not None:
            return hit
        ids = self._split(word)
        if len(self.cache) < _CACHE_LIMIT:
            self.cache[word] = ids
        return ids

    def _split(self, word: str) -> list[int]:
        if len(word) > self.max_chars:
            return [self.unk_id]
        ids, pos, n = [], 0, len(word)
        while pos < n:
            prefix = "##" if pos > 0 else ""
            found = None
            for end in range(min(n, pos + self.max_len), pos, -1):
                piece_id = self.vocab.get(prefix + word[pos:end])
                if piece_id is not None:
                    found = (piece_id, end)
                    break
            if found is None:
                return [self.unk_id]
            ids.append(found[0])
            pos = found[1]
        return ids or [self.unk_id]


def vocabulary_dict(vocab: DataFrame) -> dict[str, int]:
    """Collect the vocabulary (bounded by the model's vocabulary size) into a dict."""
    return {r["piece"]: int(r["piece_id"]) for r in vocab.select("piece", "piece_id").collect()}


def word_pieces_udf(spark, vocab: dict[str, int]):
    """Arrow UDF: array<string> of words -> array<array<int>> of piece ids per word."""
    shared = spark.sparkContext.broadcast(vocab)
    state: dict[str, WordPiece] = {}

    def pieces(words: pa.Array) -> pa.Array:
        wp = state.get("wp")
        if wp is None:
            wp = state["wp"] = WordPiece(shared.value)
        return pa.array([[wp.split(w) for w in ws or []] for ws in words.to_pylist()], pa.list_(pa.list_(pa.int32())))

    return row_function(pieces, T.ArrayType(T.ArrayType(T.IntegerType())))


def encode_column(pieces_per_word: Column, label_ids: Column | None, max_length: int = rules.MAX_SEQUENCE) -> Column:
    """Array of (piece_id, word_idx, label) with [CLS] ... [SEP], truncated to max_length.

    Word pieces and word labels are zipped once, so each piece reads its word's
    label from the zipped element instead of indexing an array per piece.
    """
    labels = label_ids if label_ids is not None else F.transform(pieces_per_word, lambda p: F.lit(None).cast("int"))
    zipped = F.arrays_zip(pieces_per_word.alias("pieces"), labels.alias("label"))
    flat = F.flatten(F.transform(zipped, lambda z, i: F.transform(
        z["pieces"], lambda x, j: F.struct(
            x.alias("piece_id"), i.alias("word_idx"),
            F.when(j == 0, z["label"]).otherwise(F.lit(rules.IGNORE_LABEL)).alias("label"),
        ))))
    body = F.slice(flat, 1, max_length - 2)
    cls = F.struct(F.lit(rules.CLS_ID).alias("piece_id"), F.lit(None).cast("int").alias("word_idx"),
                   F.lit(rules.IGNORE_LABEL).alias("label"))
    sep = F.struct(F.lit(rules.SEP_ID).alias("piece_id"), F.lit(None).cast("int").alias("word_idx"),
                   F.lit(rules.IGNORE_LABEL).alias("label"))
    return F.concat(F.array(cls), body, F.array(sep))


def label_id_column(tags: Column, labels: list[str]) -> Column:
    """Tag -> label id through a literal map of the (small) label vocabulary; an unknown tag fails the job."""
    pairs = []
    for i, lab in enumerate(labels):
        pairs += [F.lit(lab), F.lit(i)]
    mapping = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")
    return F.transform(tags, lambda t: F.coalesce(
        F.try_element_at(mapping, t),
        F.raise_error(F.concat(F.lit("tag missing from the label vocabulary: "), F.coalesce(t, F.lit("null")))).cast("int"),
    ))


def encode_examples(examples: DataFrame, vocab: DataFrame, labels: list[str] | None,
                    max_length: int = rules.MAX_SEQUENCE) -> DataFrame:
    """Examples (block_id, tokens, ner_tags, ...) with an ``enc`` array of (piece_id, word_idx, label)."""
    spark = examples.sparkSession
    pieces = word_pieces_udf(spark, vocabulary_dict(vocab))
    with_pieces = examples.withColumn("_pieces", pieces(F.col("tokens")))
    label_ids = label_id_column(F.col("ner_tags"), labels) if labels is not None else None
    return with_pieces.withColumn("enc", encode_column(F.col("_pieces"), label_ids, max_length)).drop("_pieces")


def subword_positions(encoded: DataFrame) -> DataFrame:
    """One row per position: block_id, piece_idx, piece_id, word_idx, label."""
    return encoded.select("block_id", F.posexplode("enc").alias("piece_idx", "p")).select(
        "block_id", F.col("piece_idx").cast("int"), "p.piece_id", "p.word_idx", "p.label")


def encoded_arrays(encoded: DataFrame) -> DataFrame:
    """split, block_id, input_ids, attention_mask, labels: one array row per document."""
    return encoded.select(
        "split", "block_id",
        F.transform("enc", lambda p: p["piece_id"]).alias("input_ids"),
        F.transform("enc", lambda p: F.lit(1)).alias("attention_mask"),
        F.transform("enc", lambda p: p["label"]).alias("labels"),
    )


def pad_batches(encoded: DataFrame, batch_size: int = 8) -> DataFrame:
    """Right-pad each example to the longest of its batch of ``batch_size`` consecutive block_ids.

    Ranks by block_id are computed in range buckets (no single-task sort); the batch
    maximum is a window per batch, whose size is the batch size.
    """
    from pyspark.sql.window import Window

    from spanlens.operators.ranking import with_rank

    ranked = with_rank(encoded, "block_id")
    batched = ranked.withColumn("batch_id", F.floor(F.col("rank") / batch_size).cast("int"))
    width = F.max(F.size("input_ids")).over(Window.partitionBy("batch_id"))
    b = batched.withColumn("_w", width).withColumn("_pad", F.col("_w") - F.size("input_ids"))
    return b.select(
        "batch_id", "block_id",
        F.concat("input_ids", F.array_repeat(F.lit(rules.PAD_ID), F.col("_pad"))).alias("input_ids"),
        F.concat("attention_mask", F.array_repeat(F.lit(0), F.col("_pad"))).alias("attention_mask"),
        F.concat("labels", F.array_repeat(F.lit(rules.IGNORE_LABEL), F.col("_pad"))).alias("labels"),
    )
