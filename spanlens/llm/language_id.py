"""Language identification with multinomial naive Bayes over hashed character n-grams.

Texts are reduced to lower-case letters with single spaces between words. Every
run of one to three characters is hashed into a fixed number of buckets; the model
is one log probability for each bucket and language, small enough to broadcast. A
text's score is the sum over its n-grams, taken in numpy for a whole batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.llm.words import sliced

UNDETERMINED = "und"
BUCKET_BITS = 15
ORDERS = (1, 2, 3)
CHUNK_CHARS = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[b, k]``: log probability of bucket ``b`` in language ``k``; the last row is 0."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def ngram_buckets(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """(first row, rows with letters, their starts, buckets for each order) of runs of texts.

    An n-gram that would reach into the next text gets the bucket past the last one.
    """
    row = 0
    while row < len(texts):
        end, size = row, 0
        while end < len(texts) and (end == row or size + len(texts[end] or "") <= CHUNK_CHARS):
            size += len(texts[end] or "")
            end += 1
        part = [t or "" for t in texts[row:end]]
        codes = _letters()[np.frombuffer("".join(part).encode("utf-32-le"), np.uint32)]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in part])])
        keep = codes != 32
        keep[1:] |= codes[:-1] != 32
        # A text starts as if after a space, whatever the text before it ends with.
        opening = offsets[:-1][np.diff(offsets) > 0]
        keep[opening] = codes[opening] != 32
        new = np.concatenate([[0], np.cumsum(keep)])[offsets]
        has_letters = np.add.reduceat(np.append(codes != 32, False), offsets[:-1]) > 0 if len(codes) else np.zeros(len(part), bool)
        has_letters &= np.diff(offsets) > 0
        codes = codes[keep]
        rows = np.flatnonzero(has_letters & (np.diff(new) > 0))
        hashed, grams = np.zeros(len(codes), np.uint32), []
        ends = new[1:][np.diff(new) > 0]
        for n in ORDERS:
            hashed = hashed[: len(codes) - n + 1] * np.uint32(0x01000193) + (codes[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
            spread = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            bucket = np.full(len(codes), 1 << BUCKET_BITS, np.int64)
            bucket[: len(hashed)] = spread >> np.uint32(32 - BUCKET_BITS)
            for back in range(1, n):
                bucket[np.maximum(ends - back, 0)] = 1 << BUCKET_BITS
            grams.append(bucket)
        yield row, rows, new, grams
        row = end


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", max_rows: int = 50_000,
        smoothing: float = 0.1) -> LanguageModel:
    """Learn from the rows whose text and label are not null.

    At most about ``max_rows`` rows are learned from, chosen by a hash of the text.
    Only counts by language and bucket reach the driver. Without labelled rows the
    model knows no language and every prediction is ``und``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("string").alias("label")).dropna()
    total = rows.select("label").count()
    if total > max_rows:
        share = int(max_rows / total * 1_000_000)
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in sliced(batches):
            texts, labels = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, found, offsets, grams in ngram_buckets(texts):
                for i in found.tolist():
                    own = counts.setdefault(labels[first + i], np.zeros((1 << BUCKET_BITS) + 2, np.int64))
                    own[-1] += 1
                    for bucket in grams:
                        own += np.bincount(bucket[offsets[i] : offsets[i + 1]], minlength=len(own))
        for name, own in counts.items():
            own[-2] = 0
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(own[at])],
                                             names=["label", "bucket", "n"])

    table = (rows.mapInArrow(count, "label string, bucket long, n long")
             .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(table["label"].unique()))
    counts = np.zeros(((1 << BUCKET_BITS) + 2, len(languages)))
    counts[table["bucket"], table["label"].map({x: k for k, x in enumerate(languages)}).astype(int)] = table["n"]
    texts, counts = counts[-1], counts[:-2] + smoothing
    log_prob = np.vstack([np.log(counts / counts.sum(axis=0)), np.zeros(len(languages))])
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)), log_prob)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability of the prediction.

    Null texts, and texts without any letter, get ``und`` with score 0. Equal scores
    go to the language that sorts first. All other columns pass through; ``lang_pred``
    and ``score`` are replaced if the input has them.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in sliced(batches):
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            best, share = np.full(len(texts), len(known.languages)), np.zeros(len(texts))
            for first, rows, offsets, grams in ngram_buckets(texts):
                if not len(rows) or not known.languages:
                    continue
                # Texts without characters take no room, so the kept starts follow each other.
                filled = np.flatnonzero(np.diff(offsets) > 0)
                total = sum(np.add.reduceat(known.log_prob[g], offsets[filled], axis=0) for g in grams)
                total = total[np.searchsorted(filled, rows)] + known.log_prior
                best[first + rows] = total.argmax(axis=1)
                share[first + rows] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best], pa.string()), pa.array(share)],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(score, schema)
