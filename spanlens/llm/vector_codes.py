"""Compress vectors to a few small codes by product quantisation.

Vectors become integers and are cut into equal parts; each part position has a codebook
of a few entries, moved by Lloyd's rounds. Every block of rows keeps one cover tree for
each part: a node's points all lie within its radius, and they are neighbours in the
stored order, so running sums give the total of any subtree. If the triangle inequality
proves that one entry is the nearest for a whole subtree, the subtree is assigned at
once. Only ambiguous nodes are opened, down to exact comparisons of single points.

All arithmetic on components is exact, so codes and codebooks don't depend on how the
rows are dealt out.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.llm.storage import stored

BLOCK_ROWS = 8192
LEAF_POINTS = 16


class CoverTree(NamedTuple):
    """Nodes in level order; node ``i`` holds the points ``low[i]:high[i]`` and its centre is the first of them."""

    order: np.ndarray         # row of each point
    points: np.ndarray        # in tree order
    low: np.ndarray
    high: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray   # its children end where those of the next node start; -1 for a leaf
    children: np.ndarray


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each point to each entry."""
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(-1)


def _split(points: np.ndarray, rows: np.ndarray, reach: float) -> list[tuple[np.ndarray, float]]:
    """Groups of ``rows`` within ``reach`` of their first row; first rows lie further apart than that."""
    groups = []
    while len(rows):
        away = np.sqrt(((points[rows] - points[rows[0]]) ** 2).sum(1))
        near = away <= reach
        groups.append((rows[near], float(away[near].max())))
        rows = rows[~near]
    return groups


def cover_tree(points: np.ndarray) -> CoverTree:
    """Build the tree from the root: each level halves the reach of a centre."""
    order = np.arange(len(points))
    level = _split(points, order, np.inf)
    low, high, radius, first_child, children = [0], [len(points)], [level[0][1]], [], []
    node = 0
    while node < len(low):
        a, b, r = low[node], high[node], radius[node]
        first_child.append(len(low))
        if b - a <= LEAF_POINTS or r == 0:
            first_child[-1] = -1
            children.append(0)
        else:
            groups = _split(points, order[a:b], r / 2)
            children.append(len(groups))
            order[a:b] = np.concatenate([rows for rows, _ in groups])
            for rows, reach in groups:
                low.append(a)
                a += len(rows)
                high.append(a)
                radius.append(reach)
        node += 1
    return CoverTree(order, points[order], *(np.array(v) for v in (low, high, radius, first_child, children)))


def assign(tree: CoverTree, entries: np.ndarray) -> np.ndarray:
    """Index of the nearest entry of every point in tree order; the lower index on ties."""
    labels = np.zeros(len(tree.points), np.int64)
    nodes = np.zeros(1, np.int64)
    while len(nodes):
        away = np.sqrt(squared(tree.points[tree.low[nodes]], entries))
        best = away.argmin(1)
        nearest = away[np.arange(len(nodes)), best]
        away[np.arange(len(nodes)), best] = np.inf
        # The margin covers rounding of the square roots; ties are never settled here.
        settled = away.min(1) - nearest > 2 * tree.radius[nodes] + 1e-6 * (1 + nearest)
        for node, entry in zip(nodes[settled], best[settled]):
            labels[tree.low[node]:tree.high[node]] = entry
        nodes = nodes[~settled]
        leaf = tree.first_child[nodes] < 0
        if leaf.any():
            low, size = tree.low[nodes[leaf]], tree.high[nodes[leaf]] - tree.low[nodes[leaf]]
            places = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
            labels[places] = squared(tree.points[places], entries).argmin(1)
        nodes = nodes[~leaf]
        size = tree.children[nodes]
        nodes = np.repeat(tree.first_child[nodes] - np.cumsum(size) + size, size) + np.arange(size.sum())
    return labels


def entry_sums(tree: CoverTree, labels: np.ndarray, entries: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of the points of each entry, from running sums over stretches of equal labels."""
    running = np.concatenate([np.zeros((1, tree.points.shape[1]), np.int64), np.cumsum(tree.points, 0)])
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(labels)) + 1, [len(labels)]])
    count, total = np.zeros(entries, np.int64), np.zeros((entries, tree.points.shape[1]), np.int64)
    np.add.at(count, labels[cuts[:-1]], np.diff(cuts))
    np.add.at(total, labels[cuts[:-1]], running[cuts[1:]] - running[cuts[:-1]])
    return count, total


def whole_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and has only finite components."""
    return vectors.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))))


def _integers(column: pa.Array, scale: int) -> np.ndarray:
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return flat.astype(np.int64).reshape(len(column), -1)


def _trees(rows: DataFrame, vector: str, parts: int, scale: int) -> DataFrame:
    """One row for each block of vectors: its other columns and the cover tree of each part."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                points = _integers(block.column(vector), scale)
                trees = [cover_tree(part) for part in np.split(points, parts, axis=1)]
                others = pa.Table.from_batches([block]).drop_columns([vector])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, others.schema) as writer:
                    writer.write_table(others)
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()]), pa.array([pickle.dumps([tuple(tree) for tree in trees])])], names=["others", "trees"])

    return stored(rows.mapInArrow(build, "others binary, trees binary"), "cover-trees")


def _unpacked(trees: bytes) -> list[CoverTree]:
    return [CoverTree(*arrays) for arrays in pickle.loads(trees)]


def _next_codebooks(trees: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry moved to the floor of the mean of its points; an entry without points stays."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("trees").to_pylist():
                for part, (tree, entries) in enumerate(zip(_unpacked(packed), codebooks)):
                    count, total = entry_sums(tree, assign(tree, entries), len(entries))
                    entry, place = np.divmod(np.arange(total.size), total.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(total.size, part)), pa.array(entry), pa.array(place), pa.array(count[entry]), pa.array(total.ravel())],
                        names=["part", "entry", "place", "n", "total"])

    moved = [entries.copy() for entries in codebooks]
    found = trees.select("trees").mapInArrow(sums, "part long, entry long, place long, n long, total long")
    for row in found.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0").collect():
        moved[row.part][row.entry, row.place] = row.total // row.n
    return moved


def compress(vectors: DataFrame, vector: str, order_by: str, keep: list[str], parts: int = 8, entries: int = 16,
             rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """The columns ``keep`` of every usable vector with its ``codes`` and squared ``error``; and the final codebooks.

    Components are multiplied by ``scale`` and rounded down. Codebooks start from the
    ``entries`` rows that come first by ``order_by`` (nulls last). Vectors that are null
    or hold null or non-finite components are left out; all others need the same length,
    a multiple of ``parts``. Repeated rows count one by one. Without usable vectors the
    result is empty and there are no codebooks.
    """
    rows = whole_vectors(vectors, vector).select(vector, *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)), F.col(order_by).alias("place"))
    kind = rows.schema
    first = rows.orderBy(F.asc_nulls_last("place"), vector).limit(entries).select(vector).collect()
    fields = [f"`{name}` {kind[f'kept_{i}'].dataType.simpleString()}" for i, name in enumerate(keep)]
    schema = ", ".join([*fields, "codes array<int>", "error long"])
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), []
    start = np.array([np.floor(np.array(row[0], np.float64) * scale) for row in first]).astype(np.int64)
    codebooks = [part.copy() for part in np.split(start, parts, axis=1)]
    trees = _trees(rows.drop("place"), vector, parts, scale)
    for _ in range(rounds):
        codebooks = _next_codebooks(trees, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for others, packed in zip(batch.column("others").to_pylist(), batch.column("trees").to_pylist()):
                block = pa.ipc.open_stream(others).read_all().combine_chunks()
                codes, error = np.zeros((len(block), parts), np.int32), np.zeros(len(block), np.int64)
                for part, (tree, book) in enumerate(zip(_unpacked(packed), codebooks)):
                    labels = assign(tree, book)
                    codes[tree.order, part] = labels
                    error[tree.order] += ((tree.points - book[labels]) ** 2).sum(1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * parts), pa.array(codes.ravel()))
                yield from pa.table([*block.columns, lists, pa.array(error)], names=[*keep, "codes", "error"]).to_batches()

    return trees.mapInArrow(encode, schema), codebooks


def group_totals(rows: DataFrame, group: str, value: str, name: str, copies: int = 32) -> DataFrame:
    """``rows`` with the sum of ``value`` over their ``group`` (nulls form one) as ``name``.

    Each total is there ``copies`` times, so the rows of a very large group are spread
    over as many tasks.
    """
    totals = rows.groupBy(group).agg(F.sum(value).alias(name)).select(
        F.struct(group).alias("_group"), name, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("_copy"))
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(copies)).cast("int")
    return rows.withColumn("_group", F.struct(group)).withColumn("_copy", spread).join(totals, ["_group", "_copy"]).drop("_group", "_copy")
