"""Draw the documents that look most like a target collection.

Words (or word n-grams) are counted in hash buckets, once over all documents and once
over the target. A bucket's gain is the scaled log ratio of the two shares, and a
document's weight is the sum of the gains of its features, looked up in one array.
Gumbel noise from a hash of the id turns the highest scores into a weighted sample
without replacement.

The order comes from a distributed radix sort: one stable counting pass for each digit
of score and id, least significant digit first. Every pass counts digits per block,
adds the counts up to global offsets and sends each row straight to its new place, so
no task ever holds more than a block and no row is compared with another.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spanlens.llm.storage import stored
from spanlens.llm.words import sliced

# Digits 0-9, letters a-z and every byte of a non-ASCII character.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BUCKETS = 10_000
DIGIT_BITS = 16
BLOCK_ROWS = 1 << 20


def feature_buckets(text: bytes | None, max_words: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each run of 1 to ``max_words`` words, repeats included."""
    words = WORD.findall(text.lower()) if text else []
    runs = [crc32(word) for word in words]
    for size in range(2, max_words + 1):
        runs += [crc32(b" ".join(words[i:i + size])) for i in range(len(words) - size + 1)]
    return len(words), np.array(runs, np.int64) % buckets


def bucket_counts(texts: DataFrame, max_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Features per bucket over the whole column ``text``; null counts as empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in sliced(batches):
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                total += np.bincount(feature_buckets(text, max_words, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found


def gains(docs: DataFrame, target: DataFrame, max_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Gain of every bucket, in thousandths: how much more common it is in ``target`` than in ``docs``."""
    source, wanted = (bucket_counts(table, max_words, buckets).tolist() for table in (docs, target))
    all_source, all_wanted = sum(source) + buckets, sum(wanted) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * float(all_source) / ((s + 1) * float(all_wanted)))) for s, t in zip(source, wanted)])


def _scored(docs: DataFrame, gain: np.ndarray, max_words: int, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            n_words, n_features, weights, scores = [], [], [], []
            for text, h in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("hash").to_pylist()):
                words, found = feature_buckets(text, max_words, len(gain))
                n_words.append(words)
                n_features.append(len(found))
                weights.append(int(gain[found].sum()))
                scores.append(weights[-1] + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v, pa.int64()) for v in (n_words, n_features, weights, scores))],
                names=["doc_id", "n_words", "n_features", "weight", "score"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").alias("hash"))
    return rows.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def counting_pass(rows: DataFrame, digit: Column, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One stable counting pass: ``rows`` with the places (``block``, ``slot``) they take when ordered by ``digit``.

    A row's new place is the number of rows with a smaller digit, plus those with its
    digit in earlier blocks, plus those before it in its own block.
    """
    rows = rows.withColumn("digit", digit)
    counts = rows.groupBy("digit", "block").agg(F.count("*").alias("n"))
    # One row for each digit value, so at most 2 ** DIGIT_BITS rows meet here.
    smaller = counts.groupBy("digit").agg(F.sum("n").alias("n")).select(
        "digit", (F.sum("n").over(Window.orderBy("digit")) - F.col("n")).alias("smaller"))
    earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
    offsets = counts.withColumn("earlier", earlier).join(smaller, "digit").select("block", "digit", (F.col("smaller") + F.col("earlier")).alias("offset"))
    within = F.row_number().over(Window.partitionBy("block", "digit").orderBy("slot")) - 1
    place = F.col("offset") + F.col("within")
    return (rows.withColumn("within", within).join(offsets, ["block", "digit"])
            .withColumn("place", place).withColumn("block", F.floor(F.col("place") / block_rows)).withColumn("slot", F.col("place") % block_rows)
            .drop("digit", "within", "offset", "place"))


def radix_ranks(rows: DataFrame, keys: list[str], block_rows: int = BLOCK_ROWS, digit_bits: int = DIGIT_BITS) -> DataFrame:
    """``rows`` with their ``rank`` from 1, ascending by ``keys``: longs from 0 up, the first one most significant.

    Rows with equal keys take neighbouring ranks in any order. Each pass is written to
    the shared folder, so a lost executor costs one pass at most.
    """
    size = rows.agg(F.count("*").alias("n"), *(F.max(key).alias(key) for key in keys)).first()
    blocks = max(1, -(-size.n // block_rows))
    rows = rows.withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(blocks))).withColumn("slot", F.lit(0).cast("long"))
    for key in reversed(keys):
        for shift in range(0, (size[key] or 0).bit_length(), digit_bits):
            digit = F.shiftright(key, shift).bitwiseAND(F.lit((1 << digit_bits) - 1))
            rows = stored(counting_pass(rows, digit, block_rows), "counting-pass")
    return rows.withColumn("rank", F.col("block") * block_rows + F.col("slot") + 1).drop("block", "slot")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; those drawn have a rank, best first.

    ``percent`` of the documents with ``min_words`` words or more are drawn. Equal scores
    go to the smaller id, and a missing id comes last. Null texts have no features and
    weight 0. Repeated rows are scored and drawn one by one. Other columns are ignored.
    """
    scored = stored(_scored(docs, gains(docs, target, max_words, buckets), max_words, seed), "scored")
    long_enough = F.col("n_words") >= min_words
    eligible = scored.where(long_enough)
    ends = eligible.agg(F.count("*").alias("n"), F.max("score").alias("best"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    low, high = ends.low or 0, ends.high or 0
    keyed = eligible.withColumn("below_best", F.lit(ends.best) - F.col("score")).withColumn(
        "id_place", F.coalesce(F.col("doc_id") - F.lit(low), F.lit(high - low + 1)))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = radix_ranks(keyed, ["below_best", "id_place"]) if ends.n else keyed.withColumn("rank", F.lit(None).cast("long"))
    drawn = F.when(F.col("rank") <= percent * ends.n // 100, F.col("rank"))
    rest = scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, drawn.alias("rank")).union(rest)
