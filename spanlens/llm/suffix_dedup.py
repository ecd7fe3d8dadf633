"""Remove passages that already stand in an earlier document or earlier in the same one.

A passage is any string of ``length`` bytes. Every place where one starts is marked by
the smallest hash among the shorter strings inside it, so equal passages have equal
marks wherever they stand. Neighbouring starts with the same mark form one string:

1. Equal strings are merged; only the first one is a candidate for new text.
2. Strings that share a mark meet in one shard, and so does a string that has its mark
   in two places, such as a row of dashes. The shard's suffix array brings equal passages
   together, and common prefixes of ``length`` bytes or more show which ones repeat.
3. A mark with very many strings, such as a phrase that opens every page, would fill a
   shard. Its passages are compared by their hashes instead, spread over all tasks.
4. Each document gets the places of its new passages back and loses all other bytes
   that a passage covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.llm.storage import stored
from spanlens.llm.suffix_array import permuted_common_prefixes, suffix_array
from spanlens.llm.words import SEED, mix, sliced

LENGTH = 100
MARK_BYTES = 32
SEGMENT = 1 << 18
LONGEST_STRING = 128
SHARD_BYTES = 1 << 20
CROWD = 20_000
SEPARATOR = 0xFF
_BASE = 0x9E3779B97F4A7C15

# What a row says about the starts of passages in [start, stop).
FIRST_STRING, REPEATED, FIRST_PASSAGE = 0, 1, 2
PLACES = "doc_id long, start long, stop long, says int"


class Hashes:
    """64-bit hashes of any stretch of a byte string, from running sums."""

    _byte = np.random.default_rng(SEED).integers(1, 2**63, 256, dtype=np.uint64)
    _up = np.zeros(0, np.uint64)
    _down = np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self._up) <= len(data):
            for name, base in (("_up", _BASE), ("_down", pow(_BASE, -1, 2**64))):
                powers = np.full(max(len(data) + 1, SEGMENT + 2 * LENGTH), base, np.uint64)
                powers[0] = 1
                setattr(Hashes, name, np.cumprod(powers, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._byte[data] * self._up[:len(data)], out=self.sums[1:])

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self._down[start])

    def of_length(self, length: int) -> np.ndarray:
        return mix((self.sums[length:] - self.sums[:-length]) * self._down[:len(self.sums) - length])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


def marked_strings(data: np.ndarray, length: int, mark_bytes: int) -> tuple[np.ndarray, ...]:
    """mark, digest, start and stop (of the passages' starts) of every different string of one text, where it stands first.

    The last column tells whether the mark stands in the string more than once. Only then
    can the string hold a passage twice.
    """
    width = length - mark_bytes + 1
    found = []
    for first in range(0, max(1, len(data) - length + 1), SEGMENT):
        if len(data) < length:
            return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, bool),)
        hashes = Hashes(data[first:first + SEGMENT + length - 1])
        grams = hashes.of_length(mark_bytes)
        marks = _smallest(grams, width)
        new = np.append(True, marks[1:] != marks[:-1])
        start = np.flatnonzero(new)
        size = np.diff(start, append=len(marks))
        for i in np.flatnonzero(size > LONGEST_STRING):
            new[start[i]:start[i] + size[i]:LONGEST_STRING] = True
        start = np.flatnonzero(new)
        stop = np.append(start[1:], len(marks))
        digest = hashes.between(start, stop + length - 1) + mix((stop - start).astype(np.uint64))
        mark = marks[start]
        # Half of each hash will do here: a chance match only sends a string to the search.
        windows = sliding_window_view(grams.astype(np.uint32), width)
        short = mark.astype(np.uint32)[:, None]
        leftmost = start + (windows[start] == short).argmax(1)
        rightmost = stop + width - 2 - (windows[stop - 1] == short)[:, ::-1].argmax(1)
        found.append((mark.view(np.int64), digest.view(np.int64), start + first, stop + first, leftmost < rightmost))
    columns = [np.concatenate(column) for column in zip(*found)]
    _, first = np.unique(columns[0] + columns[1], return_index=True)
    return tuple(column[first] for column in columns)


def _first_strings(docs: DataFrame, length: int, mark_bytes: int) -> DataFrame:
    """Every different string with its first place: mark, doc_id, start, stop, and whether its mark comes ``again`` inside it."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                columns = marked_strings(np.frombuffer(text or b"", np.uint8), length, mark_bytes)
                found.append((*columns, np.full(len(columns[0]), doc_id, np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["mark", "digest", "start", "stop", "again", "doc_id"])

    strings = docs.mapInArrow(find, "mark long, digest long, start long, stop long, again boolean, doc_id long")
    # A document lists a string once, so the smallest id alone decides.
    return strings.groupBy("mark", "digest").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start"), F.min_by("stop", "doc_id").alias("stop"),
        F.max("again").alias("again")).drop("digest")


def _lists(column: pa.ListArray) -> Iterator[dict[str, np.ndarray]]:
    """For each row its list of structs as one array for each field; empty for null."""
    fields = {field.name: column.values.field(field.name).to_numpy(zero_copy_only=False) for field in column.type.value_type}
    offsets = column.offsets.to_pylist()
    for a, b, there in zip(offsets, offsets[1:], column.is_valid().to_pylist()):
        yield {name: values[a:b] if there else values[:0] for name, values in fields.items()}


def _cut(docs: DataFrame, strings: DataFrame, length: int) -> DataFrame:
    """The bytes of the given strings, fetched from their documents."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 100):
            for doc_id, text, strings in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), _lists(batch.column("strings"))):
                pieces = [(text or b"")[a:b] for a, b in zip(strings["start"].tolist(), (strings["stop"] + length - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(strings[c]) for c in ("mark", "crowded", "start", "stop")), pa.array(pieces, pa.binary()), pa.array(np.full(len(pieces), doc_id, np.int64))],
                    names=["mark", "crowded", "start", "stop", "piece", "doc_id"])

    wanted = strings.groupBy("doc_id").agg(F.collect_list(F.struct("mark", "crowded", "start", "stop")).alias("strings"))
    return docs.join(wanted, "doc_id").select("doc_id", "text", "strings").mapInArrow(
        cut, "mark long, crowded boolean, start long, stop long, piece binary, doc_id long")


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and stop of each run of true values."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece the starts of passages that an earlier piece, or an earlier place of it, holds too.

    Found in the suffix array of all pieces: suffixes with a common prefix of ``length``
    bytes stand side by side.
    """
    text = np.frombuffer(bytes([SEPARATOR]).join(pieces), np.uint8)
    order = suffix_array(text)
    groups = np.flatnonzero(permuted_common_prefixes(text, order)[order] < length)
    earliest = np.repeat(np.minimum.reduceat(order, groups), np.diff(groups, append=len(order)))
    repeated = np.zeros(len(text), bool)
    repeated[order] = order != earliest
    offsets = np.cumsum([0] + [len(piece) + 1 for piece in pieces])
    return [repeated[a:a + len(piece) - length + 1] for a, piece in zip(offsets, pieces)]


def _search_shards(strings: DataFrame, length: int) -> DataFrame:
    """Repeated passages among strings with equal marks; a shard ends with the first mark that fills it."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            rows = [(doc_id, start + a, start + b) for (doc_id, start), flags in zip(places, repeated_starts(pieces, length)) for a, b in zip(*_runs(flags))]
            ids, starts, stops = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in (ids, starts, stops)), pa.array([REPEATED] * len(rows), pa.int32())],
                                              names=["doc_id", "start", "stop", "says"])

        places, pieces, size, last = [], [], 0, None
        for batch in batches:
            for mark, doc_id, start, piece in zip(*(batch.column(c).to_pylist() for c in ("mark", "doc_id", "start", "piece"))):
                if size >= SHARD_BYTES and mark != last:
                    yield found()
                    places, pieces, size = [], [], 0
                # Rows that repeat a document bring the same place twice.
                if mark != last or places[-1] != (doc_id, start):
                    places.append((doc_id, start))
                    pieces.append(piece)
                    size += len(piece)
                last = mark
        if pieces:
            yield found()

    # A fixed number of shares: merged small ones would leave the search to a few tasks.
    shares = int(strings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return strings.repartition(shares, "mark").sortWithinPartitions("mark", "doc_id", "start").select("mark", "doc_id", "start", "piece").mapInArrow(search, PLACES)


def _first_passages(strings: DataFrame, length: int) -> DataFrame:
    """The first place of every passage in the given strings, by two hashes of the passage."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, start, piece in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "piece"))):
                hashes = Hashes(np.frombuffer(piece, np.uint8))
                whole = hashes.of_length(length)
                half = hashes.of_length(length // 2)[:len(whole)]
                found.append((whole.view(np.int64), half.view(np.int64), np.full(len(whole), doc_id), start + np.arange(len(whole))))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["whole", "half", "doc_id", "start"])

    passages = strings.select("doc_id", "start", "piece").mapInArrow(hashed, "whole long, half long, doc_id long, start long")
    first = passages.groupBy("whole", "half").agg(F.min(F.struct("doc_id", "start")).alias("at")).select("at.*")
    return first.select("doc_id", "start", (F.col("start") + 1).alias("stop"), F.lit(FIRST_PASSAGE).alias("says"))


def _removed(size: int, length: int, places: dict[str, np.ndarray]) -> np.ndarray:
    """Flags of the bytes that repeated passages of a text of ``size`` bytes cover."""
    starts = max(0, size - length + 1)
    if not starts:
        return np.zeros(size, bool)
    said = []
    for kind in (FIRST_STRING, REPEATED, FIRST_PASSAGE):
        change = np.zeros(starts + 1, np.int32)
        np.add.at(change, places["start"][places["says"] == kind], 1)
        np.add.at(change, places["stop"][places["says"] == kind], -1)
        said.append(np.cumsum(change)[:-1] > 0)
    repeated = (~said[FIRST_STRING] | said[REPEATED]) & ~said[FIRST_PASSAGE]
    change = np.zeros(size + 1, np.int32)
    change[:starts] += repeated
    change[length:length + starts] -= repeated
    return np.cumsum(change)[:-1] > 0


def remove_repeats(docs: DataFrame, length: int = LENGTH, mark_bytes: int = MARK_BYTES, crowd: int = CROWD) -> DataFrame:
    """doc_id, n_bytes, n_removed, ``removed`` (byte spans) and ``kept`` (the other bytes) of every document.

    A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a
    document with a smaller ``doc_id``, or further left in its own. Strings are judged on
    the given texts. A null text counts as empty. Documents without an id take no part
    and stay whole; ids should be unique, and rows with the same id and text count as one
    document. Other columns are ignored. A cut may split a character, so ``kept`` is
    binary.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = docs.where("doc_id is not null")
    first = stored(_first_strings(known, length, mark_bytes), "strings")
    marks = first.groupBy("mark").agg(F.count("*").alias("n"), F.max("again").alias("twice")).where("n > 1 or twice")
    shared = first.join(marks, "mark").withColumn("crowded", F.col("n") > crowd)
    pieces = stored(_cut(known, shared, length), "pieces")
    crowded = pieces.where("crowded")
    places = (first.select("doc_id", "start", "stop", F.lit(FIRST_STRING).alias("says"))
              .union(_search_shards(pieces.where("not crowded"), length))
              .union(crowded.select("doc_id", "start", "stop", F.lit(REPEATED).alias("says")))
              .union(_first_passages(crowded, length)))
    by_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "says")).alias("places"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 100):
            sizes, removed, kept = [], [], []
            for doc_id, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), _lists(batch.column("places"))):
                data = np.frombuffer(text or b"", np.uint8)
                # A document without any place holds nothing new.
                gone = np.zeros(len(data), bool) if doc_id is None else _removed(len(data), length, places)
                sizes.append(len(data))
                removed.append([{"start": a, "stop": b} for a, b in zip(*(edge.tolist() for edge in _runs(gone)))])
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([sum(s["stop"] - s["start"] for s in spans) for spans in removed], pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "removed", "kept"])

    alone = docs.where("doc_id is null").withColumn("places", F.lit(None).cast(by_doc.schema["places"].dataType))
    return known.join(by_doc, "doc_id", "left").select("doc_id", "text", "places").union(alone).mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,stop:long>>, kept binary")
