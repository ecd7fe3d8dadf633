"""Documents linked by the Jaccard similarity of their word n-grams, without losing a link.

A document's set holds its distinct shingles; documents with equal sets are one set
from then on. Shingles are ordered from rare to frequent. Two sets that are similar
enough share a shingle among the first ones of each, so only these are indexed. The
search then has two parts:

1. Where many sets share an indexed shingle, they are searched in groups of bounded
   size. A T-occurrence search (DivideSkip) over inverted lists finds links: short
   lists are merged, and only what can still reach the overlap is looked up in the
   long lists. Sets already connected aren't compared again.
2. Sets that share indexed shingles but are still in different components meet if
   the places of these shingles leave room for the overlap. Small parity bitmaps rule
   out most of these pairs; the others are compared in full.

The size of a group of near copies therefore never turns into all its pairs.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanlens.llm.components import components
from spanlens.llm.storage import stored
from spanlens.llm.words import shingles, sliced, words

ORDER_SAMPLE_ROWS = 20_000
ORDER_SHINGLES = 300_000
BLOCK_SHINGLES = 500_000
CROWDED = 8
BROADCAST_ROWS = 1_000_000
SIZE_STEP = 1.05


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` shares at least with any similar set."""
    return -(-size * percent // 100)


def frequent_shingles(docs: DataFrame, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles seen in several documents of a bounded sample, sorted, with their counts.

    They only decide which shingles are indexed first; links don't depend on them.
    """
    total = docs.count()
    if total > ORDER_SAMPLE_ROWS:
        docs = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(ORDER_SAMPLE_ROWS / total * 1_000_000))

    def count(batches):
        for batch in sliced(batches):
            found = [s for w in words(batch.column(0)) for s in shingles(w, size)]
            if found:
                value, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(n)], names=["shingle", "n"])

    table = (docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .where("n > 2").orderBy(F.desc("n"), "shingle").limit(ORDER_SHINGLES).toPandas())
    value = table["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(value)
    return value[order], table["n"].to_numpy(np.int64)[order]


def indexed(shingle: np.ndarray, known: np.ndarray, seen: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, as many as any similar set must share one of."""
    keep = len(shingle) - least_overlap(len(shingle), percent) + 1
    if len(known):
        at = np.minimum(np.searchsorted(known, shingle), len(known) - 1)
        count = np.where(known[at] == shingle, seen[at], 0)
        if count.any():
            shingle = shingle[np.argsort(count, kind="stable")]
    return shingle[:keep]


def set_digest(shingle: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingle.tobytes(), digest_size=8).digest(), "little", signed=True)


def parity_bits(shingle: np.ndarray) -> bytes:
    """One bit for each remainder of the hashes: whether an odd number of shingles has it.

    Bits that differ between two sets each stand for a shingle that only one of them has.
    """
    size = max(64, 1 << (len(shingle) - 1).bit_length())
    return np.packbits((np.bincount((shingle & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).astype(bool)).tobytes()


def most_shared(a: bytes, b: bytes, n_a: int, n_b: int) -> int:
    """Upper bound of what sets of ``n_a`` and ``n_b`` shingles with these parity bits share."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(x) != len(y):
        if len(x) < len(y):
            x, y = y, x
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return (n_a + n_b - int(np.bitwise_count(x ^ y).sum())) // 2


def shingle_sets(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``set_id`` (digest of the set, null if empty), ``n_shingles``, the indexed shingles and parity bits.

    A task gives the last two only the first time it meets the set.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, text, size))

    def run(batches):
        met: set[int] = set()
        for batch in sliced(batches):
            set_ids, sizes, index, parity = [], [], [], []
            for found in words(batch.column(1)):
                for own in shingles(found, size):
                    set_id = set_digest(own) if len(own) else None
                    set_ids.append(set_id)
                    sizes.append(len(own))
                    seen = not len(own) or set_id in met
                    index.append(own[:0] if seen else indexed(own, *shared.value, percent))
                    parity.append(None if seen else parity_bits(own))
                    met.add(set_id)
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in index])]), pa.int32())
            values = pa.array(np.concatenate([*index, np.zeros(0, np.uint64)]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(set_ids, pa.int64()), pa.array(sizes, pa.int64()),
                                              pa.ListArray.from_arrays(offsets, values), pa.array(parity, pa.binary())],
                                             names=["doc_id", "set_id", "n_shingles", "index", "parity"])

    return docs.select("doc_id", text).mapInArrow(run, "doc_id long, set_id long, n_shingles long, index array<long>, parity binary")


def similar(shared, a, b, percent: int):
    return 100 * shared >= percent * (a + b - shared)


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index it is connected with, by a T-occurrence search for every set."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingle = np.concatenate(sets)
    order = np.argsort(shingle, kind="stable")
    owner, (value, first, length) = owner[order], np.unique(shingle[order], return_index=True, return_counts=True)
    root = np.arange(len(sets))
    for i, own in enumerate(sets):
        lists = np.searchsorted(value, own)
        lists = lists[np.argsort(length[lists], kind="stable")]
        needed = least_overlap(len(own), percent)
        # The longest lists are left for lookups; a similar set is in at least one of the others.
        short, long = lists[: len(lists) - needed + 1], lists[len(lists) - needed + 1 :]
        short = short[length[short] > 1]
        if not len(short):
            continue
        count = np.bincount(np.concatenate([owner[first[x] : first[x] + length[x]] for x in short]), minlength=len(sets))
        # Even in all of the long lists, a set with too few hits so far would miss the overlap.
        near = np.flatnonzero((count > 0) & (root != root[i]) & (sizes >= needed) & (sizes * percent <= 100 * len(own))
                              & similar(count + len(long), sizes, len(own), percent))
        # Whatever is connected by one link needs no other, so the likeliest sets are looked up first.
        near = near[np.argsort(-count[near], kind="stable")]
        step = 16
        while len(near):
            part, near = near[:step], near[step:]
            step *= 2
            total = count[part]
            for x in long:
                members = owner[first[x] : first[x] + length[x]]
                at = np.minimum(np.searchsorted(members, part), len(members) - 1)
                total = total + (members[at] == part)
            for other in part[similar(total, sizes[part], len(own), percent)]:
                low, high = sorted((root[i], root[other]))
                root[root == high] = low
            near = near[root[near] != root[i]]
    return root


def _block_links(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_id").sort_values("set_id")
        root = linked_sets([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
        ids = rows["set_id"].to_numpy()
        moved = root != np.arange(len(root))
        return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})
    return run


def full_sets(docs: DataFrame, wanted: DataFrame, text: str, size: int) -> DataFrame:
    """``wanted`` (with the ``doc_id`` of one document per set) with all shingles of each set."""
    extra = [c for c in wanted.columns if c != "doc_id"]
    if wanted.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    rows = docs.select("doc_id", text).join(wanted, "doc_id").select(text, *extra)

    def run(batches):
        for batch in sliced(batches):
            found = [s for w in words(batch.column(0)) for s in shingles(w, size)]
            # A repeated id may bring another text along.
            own = [len(s) > 0 and set_digest(s) == i for s, i in zip(found, batch.column(batch.schema.get_field_index("set_id")).to_pylist())]
            whole = pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array([s.tobytes() for s in found], pa.binary())], names=[*extra, "shingles"])
            yield whole.filter(pa.array(own, pa.bool_()))

    return rows.mapInArrow(run, rows.select(*extra, F.lit(b"").alias("shingles")).schema)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents link when their sets' Jaccard similarity is ``percent`` or more;
    ``component_id`` is the smallest id reachable by links. A text of fewer words than
    ``size`` is one shingle. Null texts and texts without words have an empty set and
    link with nothing. Ids are whole numbers and expected to be unique; rows that
    repeat an id give one row each, in the component of their own text.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = stored(shingle_sets(docs, "text", size, percent), "shingle-sets")
    distinct = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    same = Window.partitionBy("shingle")
    postings = sets.select(F.posexplode("index").alias("at", "shingle"), "set_id", F.col("n_shingles").alias("n")).select(
        "*", F.min("set_id").over(same).alias("low"), F.max("set_id").over(same).alias("high"), F.count("*").over(same).alias("users"))
    postings = stored(postings.where("low != high").drop("low", "high").distinct(), "shared-shingles")

    # Two of its widely shared shingles put a set next to most of its copies.
    home = postings.where(F.col("users") >= CROWDED).groupBy("set_id").agg(
        F.max(F.struct("users", "shingle"))["shingle"].alias("widest"), F.max("shingle").alias("last"), F.max("n").alias("n"))
    home = home.select("set_id", "n", F.explode(F.array_distinct(F.array("widest", "last"))).alias("shingle"))
    crowd = home.groupBy("shingle").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"), F.count("*").alias("members")).where(
        F.col("members") >= CROWDED)
    home = home.join(crowd, "shingle").withColumn("part", F.pmod(F.xxhash64("set_id", "shingle"), F.col("parts"))).drop("n", "parts", "members")
    blocks = full_sets(docs, distinct.drop("n").join(home, "set_id"), "text", size)
    links = stored(blocks.groupBy("shingle", "part").applyInPandas(_block_links(percent), "a long, b long"), "links")

    pairs = stored(_open_pairs(postings, components(links), percent), "open-pairs")
    parity = sets.where("parity is not null").select("set_id", F.col("parity").alias("value")).join(_ends(pairs), "set_id", "left_semi")
    pairs = stored(_pairs_within(pairs, parity.dropDuplicates(["set_id"]), most_shared, percent), "near-pairs")
    whole = stored(full_sets(docs, distinct.drop("n").join(_ends(pairs), "set_id"), "text", size), "full-sets")
    similar_pairs = _pairs_within(pairs, whole.withColumnRenamed("shingles", "value"), shared_shingles, percent)
    links = stored(links.union(similar_pairs.select("a", "b")), "links")

    grouped = distinct.join(components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = grouped.select("set_id", "component").join(smallest, "component").select("set_id", "component_id")
    return sets.join(by_set, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _open_pairs(postings: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Pairs in different components so far that can still share enough shingles to be similar.

    What two sets share lies at or after the first shingle they have in common, so its place
    ``at`` in the order bounds the overlap, and with it the sizes that a partner can have.
    Sets therefore meet by shingle and size class, the larger one looking for the smaller.
    """
    postings = postings.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    sizes = postings.groupBy("shingle", "component").agg(F.count("*").alias("members"))
    main = sizes.groupBy("shingle").agg(F.max(F.struct("members", "component"))["component"].alias("main"), F.count("*").alias("components"))
    postings = postings.join(main.where("components > 1"), "shingle").withColumn("rest", F.col("n") - F.col("at"))
    open_ = stored(postings.select("shingle", "set_id", "n", "at", "rest", "component", (F.col("component") == F.col("main")).alias("is_main")), "open-shingles")

    def size_class(n):
        return F.floor(F.log(n) / math.log(SIZE_STEP)).cast("int")

    largest = F.least("n", F.floor(((100 + percent) * F.col("rest") - percent * F.col("n")) / percent))
    smallest = F.ceil(F.col("n") * percent / 100)
    larger = open_.where(largest >= smallest).select("*", F.explode(F.sequence(size_class(smallest), size_class(largest))).alias("class"))
    smaller = open_.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("n")).withColumn("class", size_class(F.col("n")))

    def meet(a: DataFrame, b: DataFrame) -> DataFrame:
        a, b = (side.select("shingle", "class", *(F.col(c).alias(f"{c}_{end}") for c in ("set_id", "n", "at", "rest", "component")))
                for side, end in ((a, "a"), (b, "b")))
        needed = percent * (F.col("n_a") + F.col("n_b"))
        return a.join(b, ["shingle", "class"]).where(
            (F.col("component_a") != F.col("component_b")) & (F.struct("n_a", "set_id_a") > F.struct("n_b", "set_id_b"))
            & ((100 + percent) * F.least("rest_a", "rest_b") >= needed))

    # The largest component of a shingle is only searched by the others, never against itself.
    pairs = meet(larger.where("not is_main"), smaller).union(meet(larger.where("is_main"), smaller.where("not is_main")))
    pairs = pairs.groupBy(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"), "n_a", "n_b").agg(
        F.count("*").alias("met"), F.min("rest_a").alias("rest_a"), F.min("rest_b").alias("rest_b"))
    most = F.col("met") - 1 + F.least("rest_a", "rest_b")
    return pairs.where((100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b", "n_a", "n_b")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()


def shared_shingles(a: bytes, b: bytes, n_a: int, n_b: int) -> int:
    return len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))


def _pairs_within(pairs: DataFrame, values: DataFrame, shared, percent: int) -> DataFrame:
    """The pairs that are similar if they share what ``shared`` tells from the ``value`` of both sets."""
    rows = (pairs.join(values.select(F.col("set_id").alias("a"), F.col("value").alias("left")), "a")
            .join(values.select(F.col("set_id").alias("b"), F.col("value").alias("right")), "b").select("a", "b", "n_a", "n_b", "left", "right"))

    def compare(batches):
        for batch in sliced(batches):
            n_a, n_b, left, right = (batch.column(i).to_pylist() for i in range(2, 6))
            keep = [bool(similar(shared(x, y, i, j), i, j, percent)) for x, y, i, j in zip(left, right, n_a, n_b)]
            yield batch.select(["a", "b", "n_a", "n_b"]).filter(pa.array(keep, pa.bool_()))

    return rows.mapInArrow(compare, "a long, b long, n_a long, n_b long")
