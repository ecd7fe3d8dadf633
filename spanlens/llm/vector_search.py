"""Approximate nearest neighbours with one navigable small-world graph per shard.

Vectors are dealt into shards of bounded size. Each shard's hierarchical graph is
built by one task and written as flat arrays. Queries go to every shard in blocks,
and the shards' nearest vectors are merged by exact distance. Equal vectors are one
node of the graph, whatever their number.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanlens.llm.storage import stored

LINKS = 24
NEW_LINKS = 12
INDEX_SCHEMA = "dim int, shard long, nodes binary, vectors binary, first_slot binary, links binary, entry int"


class Graph:
    """A hierarchical small-world graph; node ``i`` has the link rows ``first_slot[i] + level``."""

    def __init__(self, vectors: np.ndarray, first_slot: np.ndarray, links: np.ndarray, entry: int):
        self.vectors, self.first_slot, self.links, self.entry = vectors, first_slot, links, entry
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        self.seen, self.stamp = np.zeros(len(vectors), np.int32), 0

    @classmethod
    def build(cls, vectors: np.ndarray, width: int = 48, seed: int = 7) -> Graph:
        draws = np.random.default_rng(seed).random(len(vectors))
        levels = (-np.log(1 - draws) / math.log(NEW_LINKS)).astype(np.int32)
        first_slot = np.concatenate([[0], np.cumsum(levels + 1)]).astype(np.int32)
        graph = cls(vectors, first_slot, np.full((int(first_slot[-1]), LINKS), -1, np.int32), 0)
        for node in range(1, len(vectors)):
            graph._insert(node, int(levels[node]), width)
        return graph

    def level(self, node: int) -> int:
        return int(self.first_slot[node + 1] - self.first_slot[node]) - 1

    def _insert(self, node: int, level: int, width: int) -> None:
        top, near = self.level(self.entry), [(0.0, self.entry)]
        for at in range(top, -1, -1):
            near = self._search(self.vectors[node], [n for _, n in near], width if at <= level else 1, at)
            if at <= level:
                chosen = self._spread(node, np.array([n for _, n in near]), NEW_LINKS)
                self.links[self.first_slot[node] + at, : len(chosen)] = chosen
                for other in chosen.tolist():
                    self._link(other, node, at)
        if level > top:
            self.entry = node

    def _link(self, node: int, new: int, level: int) -> None:
        row = self.links[self.first_slot[node] + level]
        if row[-1] < 0:
            row[np.argmax(row < 0)] = new
            return
        kept = self._spread(node, np.append(row, new), LINKS)
        row[:] = -1
        row[: len(kept)] = kept

    def _spread(self, node: int, others: np.ndarray, most: int) -> np.ndarray:
        """Nearest first, without those nearer to one already chosen than to ``node``."""
        points = self.vectors[others]
        squares = self.squares[others]
        away = squares - 2 * points @ self.vectors[node] + self.squares[node]
        order = np.argsort(away, kind="stable")
        others, away, points, squares = others[order], away[order], points[order], squares[order]
        between = squares[:, None] + squares[None, :] - 2 * points @ points.T
        free, chosen = np.ones(len(others), bool), []
        while len(chosen) < most and free.any():
            i = int(free.argmax())
            chosen.append(i)
            free &= between[i] >= away
            free[: i + 1] = False
        return others[chosen]

    def _search(self, query: np.ndarray, starts: list[int], width: int, level: int) -> list[tuple[float, int]]:
        """The ``width`` nearest nodes found from ``starts``, nearest first; distances are squared, less the query's square."""
        self.stamp += 1
        self.seen[starts] = self.stamp
        distance = (self.squares[starts] - 2 * self.vectors[starts] @ query).tolist()
        ahead = list(zip(distance, starts))
        heapq.heapify(ahead)
        best = [(-d, n) for d, n in ahead]
        heapq.heapify(best)
        while ahead:
            d, node = heapq.heappop(ahead)
            if d > -best[0][0] and len(best) >= width:
                break
            new = self.links[self.first_slot[node] + level]
            new = new[new >= 0]
            new = new[self.seen[new] != self.stamp]
            if not len(new):
                continue
            self.seen[new] = self.stamp
            for d, n in zip((self.squares[new] - 2 * self.vectors[new] @ query).tolist(), new.tolist()):
                if len(best) < width:
                    heapq.heappush(best, (-d, n))
                    heapq.heappush(ahead, (d, n))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, n))
                    heapq.heappush(ahead, (d, n))
        return sorted((-d, n) for d, n in best)

    def nearest(self, query: np.ndarray, count: int, width: int) -> np.ndarray:
        near = [(0.0, self.entry)]
        for at in range(self.level(self.entry), -1, -1):
            near = self._search(query, [n for _, n in near], max(width, count) if at == 0 else 1, at)
        return np.array([n for _, n in near[:count]])


def usable(vector: Column) -> Column:
    """Not null, not empty, not all zero, without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _build(key, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("node")
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float32)
    graph = Graph.build(vectors)
    return pd.DataFrame([[key[0], key[1], rows["node"].to_numpy(np.int64).tobytes(), np.stack(rows["vector"].to_numpy()).astype(np.float64).tobytes(),
                          graph.first_slot.tobytes(), graph.links.tobytes(), graph.entry]],
                        columns=["dim", "shard", "nodes", "vectors", "first_slot", "links", "entry"])


def build_index(nodes: DataFrame, shard_rows: int = 4096) -> DataFrame:
    """One row of flat arrays per shard of ``node`` and ``vector``; vectors of different lengths never share a shard."""
    shards = max(1, math.ceil(nodes.count() / shard_rows))
    placed = nodes.select("node", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("node"), F.lit(shards)).alias("shard"))
    return stored(placed.groupBy("dim", "shard").applyInPandas(_build, INDEX_SCHEMA), "vector-index")


def nearest_neighbors(table: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
                      shard_rows: int = 4096, width: int = 96, block_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest rows of ``table`` for each row of ``queries``: query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance in double precision; nearest first, ties to
    the smaller id. A row never finds its own id. Vectors that are null, empty, zero,
    or hold null or non-finite components take no part on either side; vectors are
    compared only with vectors of their length. Ids are expected to be unique; rows
    that repeat an id and its vector count once.
    """
    def clean(df):
        return df.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(usable(F.col("vector")))

    by_vector = Window.partitionBy("vector").orderBy("id")
    # Of equal vectors, no query needs more than the first k besides itself.
    members = clean(table).withColumn("place", F.dense_rank().over(by_vector)).where(F.col("place") <= k + 1).distinct()
    members = stored(members.withColumn("node", F.min("id").over(Window.partitionBy("vector"))), "vectors")
    index = build_index(members.where("place = 1").select("node", "vector"), shard_rows)
    asked = clean(queries).distinct()
    asked = stored(asked.join(asked.groupBy("vector").agg(F.min("id").alias("query")), "vector"), "vector-queries")
    distinct = asked.where("id = query").select("query", "vector", F.size("vector").alias("dim"))
    blocks = max(1, math.ceil(distinct.count() / block_rows))
    sent = distinct.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks))).join(
        index.select("dim", F.col("shard").alias("to_shard")), "dim")
    shards = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(graphs: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(graphs) and len(wanted):
            row = graphs.iloc[0]
            nodes = np.frombuffer(row["nodes"], np.int64)
            exact = np.frombuffer(row["vectors"], np.float64).reshape(len(nodes), -1)
            graph = Graph(exact.astype(np.float32), np.frombuffer(row["first_slot"], np.int32),
                          np.frombuffer(row["links"], np.int32).reshape(-1, LINKS), int(row["entry"]))
            for query, value in zip(wanted["query"], wanted["vector"]):
                value = np.asarray(value, np.float64)
                found = graph.nearest(value.astype(np.float32), k + 1, width)
                away = np.sqrt(((exact[found] - value) ** 2).sum(axis=1))
                out.append(pd.DataFrame({"query": query, "node": nodes[found], "score": away}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "node": [], "score": []})

    near = shards.groupBy("dim", "shard", "block").cogroup(sent.groupBy("dim", "to_shard", "block")).applyInPandas(
        search, "query long, node long, score double")
    first = F.row_number().over(Window.partitionBy("query").orderBy("score", "node"))
    near = near.withColumn("place", first).where(F.col("place") <= k + 1).drop("place")
    near = near.join(members.select("node", F.col("id").alias("vec_id")), "node")
    pairs = near.join(asked.select("query", F.col("id").alias("query_id")), "query").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
