"""Benchmark decontamination: find passages of test items inside documents.

Texts are normalised to their words (digits, ASCII letters in lower case, and all
characters beyond ASCII), parted by single spaces. Every window of consecutive words
of the items goes into one Aho-Corasick automaton, and each document is scanned once.
Word positions are mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.llm.words import sliced

WINDOW = 10
MAX_BLOCK_CHARS = 64 << 20
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[int | None, str], ...], window: int) -> ahocorasick.Automaton:
    """Windows as `` w1 w2 ... `` in Latin-1, each with its word count and items."""
    owners = defaultdict(set)
    for item, text in items:
        found = normal_words(text.encode())
        for i in range(max(1, len(found) - window + 1) if found else 0):
            owners[b" ".join(found[i : i + window])].update([] if item is None else [item])
    matcher = ahocorasick.Automaton()
    for words, item_ids in owners.items():
        matcher.add_word(f" {words.decode('latin-1')} ", (words.count(b" ") + 1, frozenset(item_ids)))
    if owners:
        matcher.make_automaton()
    return matcher


def hits(matcher: ahocorasick.Automaton, found: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
    """Merged word ranges inside any window, and the items of these windows."""
    if not found or not len(matcher):
        return [], set()
    joined = f" {b' '.join(found).decode('latin-1')} "
    ranges, items, word, seen = [], set(), 0, 1
    for end, (length, owners) in matcher.iter(joined):
        word += joined.count(" ", seen, end + 1)
        seen = end + 1
        start = word - length
        items |= owners
        while ranges and ranges[-1][0] >= start:
            ranges.pop()
        if ranges and ranges[-1][1] >= start:
            ranges[-1] = (ranges[-1][0], word)
        else:
            ranges.append((start, word))
    return ranges, items


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_chars: int) -> Iterator[tuple[tuple[int | None, str], ...]]:
    """The items in blocks whose text is bounded, read partition by partition; one block is held at a time."""
    block, size = [], 0
    for item, value in benchmark.select(item_id, text).dropna(subset=[text]).toLocalIterator():
        if size and size + len(value) > block_chars:
            yield tuple(block)
            block, size = [], 0
        block.append((item, value))
        size += len(value)
    yield tuple(block)


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, block_chars: int = MAX_BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``hit_spans``.

    ``n_hit`` counts the words inside any occurrence of a window; ``items`` lists the
    ids of the items with occurring windows, ascending; ``hit_spans`` gives the start
    and end of each hit passage in code points of the original text. An item of fewer
    words than ``window`` is one window. Null texts and texts without words have no
    hits, and such items never hit. Repeated items count once; the passages of an item
    without an id are hit, but ``items`` can't list it. Items are broadcast in
    blocks of at most ``block_chars`` characters (one longer item is a block of its
    own); beyond one block, every document is scanned once for each block. Columns of
    these names in the input are replaced; all others pass through.
    """
    docs = docs.drop("n_words", "n_hit", "items", "hit_spans", "hit_words")
    ranges = F.array().cast("array<struct<start:int,end:int>>")
    schema = docs.select("*", F.lit(0).cast("long").alias("n_words"), ranges.alias("hit_words"),
                         F.array().cast("array<long>").alias("items"), ranges.alias("hit_spans")).schema
    sc = docs.sparkSession.sparkContext
    out = docs.select("*", F.lit(None).cast("long").alias("n_words"), F.lit(None).cast(schema["hit_words"].dataType).alias("hit_words"),
                      F.lit(None).cast("array<long>").alias("items"), F.lit(None).cast(schema["hit_spans"].dataType).alias("hit_spans"))
    kept = len(docs.columns)

    def scanner(shared):
        def run(batches):
            matcher = _automaton(shared.value, window)
            for batch in sliced(batches):
                counts, words, items, spans = [], [], [], []
                texts = batch.column(batch.schema.get_field_index(text)).cast(pa.binary()).to_pylist()
                earlier = zip(batch.column(kept + 1).to_pylist(), batch.column(kept + 2).to_pylist())
                for value, (old_ranges, old_items) in zip(texts, earlier):
                    found = normal_words(value or b"")
                    new, owners = hits(matcher, found)
                    if old_ranges:
                        new = merged([*new, *((r["start"], r["end"]) for r in old_ranges)])
                    counts.append(len(found))
                    words.append([{"start": a, "end": b} for a, b in new])
                    items.append(sorted(owners.union(old_items or ())))
                    spans.append(text_spans((value or b"").decode(), new))
                pairs = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:kept], pa.array(counts, pa.int64()), pa.array(words, pairs),
                     pa.array(items, pa.list_(pa.int64())), pa.array(spans, pairs)], names=batch.schema.names)
        return run

    for block in _blocks(benchmark, item_id, item_text, block_chars):
        out = out.mapInArrow(scanner(sc.broadcast(block)), schema)
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return out.withColumn("n_hit", n_hit).drop("hit_words")


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def text_spans(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges as offsets in the text."""
    if not ranges:
        return []
    at = [m.span() for m in WORD.finditer(text)]
    return [{"start": at[a][0], "end": at[b - 1][1]} for a, b in ranges]
