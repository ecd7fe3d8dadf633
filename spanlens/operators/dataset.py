"""Training-set preparation: class statistics, strata, stratified split, BIO tags, labels.

Per-document steps (strata, BIO tags) are row-local array expressions on the
nested corpus; corpus-wide steps aggregate partially and return tables bounded
by the number of classes or tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from spanlens.functions import rules
from spanlens.functions.arrays import positions, round_even, span_tags

ENTITY_TYPE = T.ArrayType(T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
]))


def class_distribution(corpus: DataFrame) -> DataFrame:
    """Mentions per class over every document, most frequent first, then by name."""
    return (
        corpus.select(F.explode("entities").alias("e"))
        .groupBy(F.col("e.type").alias("type"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("type"))
    )


def class_weights(distribution: DataFrame) -> DataFrame:
    """weight = total / n per class (0 and 'N/A' when n = 0); weight_2dp for display only.

    The distribution has one row per class, so the total is a window over that tiny table.
    """
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    d = distribution.select("type", F.col("n").cast("long").alias("n"), total.cast("long").alias("total"))
    weight = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("total").cast("double") / F.col("n"))
    return d.select(
        "type", "n", "total",
        F.when(F.col("n") == 0, F.lit("N/A"))
        .otherwise(F.concat(F.col("total").cast("string"), F.lit(" / "), F.col("n").cast("string")))
        .alias("calculation"),
        weight.alias("weight"),
        round_even(weight, 2).alias("weight_2dp"),
    )


def dominant_label_column(entities: Column) -> Column:
    """Most frequent class of a document's entities; ties go to the class seen first."""
    types = F.transform(entities, lambda e: e["type"])
    distinct = F.array_distinct(types)
    # Count over the entity column itself so the per-type count reads a stored value.
    init = F.struct(F.lit(rules.NO_ENTITY).alias("t"), F.lit(0).alias("n"))

    def pick(acc: Column, t: Column) -> Column:
        n = F.size(F.filter(entities, lambda x: x["type"] == t))
        return F.when(n > acc["n"], F.struct(t.alias("t"), n.alias("n"))).otherwise(acc)

    return F.aggregate(distinct, init, pick)["t"]


def dominant_label(corpus: DataFrame) -> DataFrame:
    """(block_id, stratum) per document; NO_ENTITY for documents without entities."""
    ordered = F.array_sort(F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["type"].alias("type"))))
    with_types = corpus.select("block_id", F.transform(ordered, lambda e: F.struct(e["type"].alias("type"))).alias("_e"))
    return with_types.select("block_id", dominant_label_column(F.col("_e")).alias("stratum"))


def stratified_split(strata: DataFrame, seed: int = rules.SPLIT_SEED, buckets: int = 256) -> DataFrame:
    """Assign train/validation/test with exact per-stratum quotas.

    For a stratum of n documents: held = (2n + 5) div 10, test = (held + 1) div 2,
    validation = held - test, train = n - held. Documents are ordered by a seeded
    hash of block_id. To keep a hot stratum from landing in one task, ranks are
    taken within (stratum, hash bucket) and shifted by the counts of the earlier
    buckets, a table of at most strata x buckets rows.
    """
    h = F.xxhash64(F.lit(seed), F.col("block_id"))
    keyed = strata.select("block_id", "stratum", h.alias("h")).withColumn("bucket", F.pmod(F.col("h"), F.lit(buckets)))
    local = keyed.withColumn(
        "local_rank",
        F.row_number().over(Window.partitionBy("stratum", "bucket").orderBy("h", "block_id")) - 1,
    )
    counts = keyed.groupBy("stratum", "bucket").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("stratum").orderBy("bucket")
    offsets = counts.select(
        "stratum", "bucket",
        F.coalesce(F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.sum("c").over(Window.partitionBy("stratum")).alias("n"),
    )
    ranked = local.join(F.broadcast(offsets), ["stratum", "bucket"])
    held = F.floor((2 * F.col("n") + 5) / 10)
    test = F.floor((held + 1) / 2)
    validation = held - test
    train = F.col("n") - held
    rank = F.col("offset") + F.col("local_rank")
    split = F.when(rank < train, "train").when(rank < train + validation, "validation").otherwise("test")
    return ranked.select("block_id", "stratum", split.alias("split"))


def split_sizes(split: DataFrame) -> DataFrame:
    """Documents per split."""
    return split.groupBy("split").agg(F.count(F.lit(1)).alias("n"))


def bio_sequences(corpus: DataFrame, doc_tokens: DataFrame) -> DataFrame:
    """(block_id, tokens, ner_tags) for every document of the nested corpus.

    Entities whose ends are not token boundaries are left out; a later entity overwrites
    an earlier one.
    """
    j = corpus.select("block_id", "entities").join(
        doc_tokens.select("block_id", "tok_text", "tok_start", "tok_end"), "block_id")
    spans = F.arrays_zip(positions(F.col("entities.start"), F.col("tok_start")).alias("first"),
                         positions(F.col("entities.end"), F.col("tok_end")).alias("last"), F.col("entities.type").alias("type"))
    placed = j.select("block_id", "tok_text", F.filter(spans, lambda s: (s["first"] >= 0) & (s["last"] >= s["first"])).alias("spans"))
    return placed.select("block_id", F.col("tok_text").alias("tokens"),
                         span_tags(F.size("tok_text"), F.col("spans.first"), F.col("spans.last"), F.col("spans.type")).alias("ner_tags"))


def bio_tags(sequences: DataFrame) -> DataFrame:
    """One row per token: block_id, token_idx, token, tag."""
    return sequences.select(
        "block_id",
        F.posexplode(F.arrays_zip(F.col("tokens").alias("token"), F.col("ner_tags").alias("tag"))).alias("token_idx", "z"),
    ).select("block_id", F.col("token_idx").cast("int"), "z.token", "z.tag")


def label_vocabulary(training_set: DataFrame, split: str = "train") -> DataFrame:
    """Sorted distinct tags of one split with 0-based ids.

    The distinct tag set is bounded by the class count, so one sorted array of it is small.
    """
    tags = training_set.filter(F.col("split") == split).select(F.explode("ner_tags").alias("tag"))
    return (
        tags.agg(F.array_sort(F.collect_set("tag")).alias("labels"))
        .select(F.posexplode("labels").alias("label_id", "label"))
        .select(F.col("label_id").cast("int"), "label")
    )


def head_sample(training_set: DataFrame, n: int = 8, split: str = "train") -> DataFrame:
    """The n training examples with the smallest block_id (a top-n, not a full sort)."""
    return (
        training_set.filter(F.col("split") == split)
        .orderBy("block_id").limit(n)
        .select("block_id", "tokens", "ner_tags")
    )


def tag_class(label: Column) -> Column:
    return F.when(label.rlike("^[BI]-"), F.substring(label, 3, 1 << 20))


def tag_weights(labels: DataFrame, weights: DataFrame) -> DataFrame:
    """Weight per label: its class's unrounded weight for B-X and I-X, 1.0 otherwise.

    Both inputs are bounded by the tag and class counts, so the class side is broadcast.
    """
    w = F.broadcast(weights.select(F.col("type").alias("cls"), F.col("weight").alias("w")))
    return (
        labels.withColumn("cls", tag_class(F.col("label")))
        .join(w, "cls", "left")
        .select("label_id", "label", F.coalesce(F.col("w"), F.lit(1.0)).alias("weight"))
    )
