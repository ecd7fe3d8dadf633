"""Secret scanning: known patterns, plus credential formats learned by grammar inference.

Three patterns find credentials that announce themselves. Their values are labelled
examples: for each kind a prefix tree of the examples is built and states whose
continuations are statistically compatible (Hoeffding bound) are merged, which gives a
probabilistic automaton of the format. Every other run of credential characters is
then scored by how much likelier an automaton makes it than the pairs of characters
that are usual in the collection's words and numbers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spanlens.llm.words import sliced

KINDS = ("assign", "access", "hex")
PATTERNS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.ASCII | re.IGNORECASE),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    # Runs are maximal, so a run of 24 or more is found whole.
    "hex": re.compile(r"(?<![0-9a-f])([0-9a-f]{24,})"),
}
MIN_VALUE = {"assign": 6, "access": 20, "hex": 24}
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
# Runs as long as the shortest value that can be a labelled example, or longer.
CANDIDATE = re.compile("(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{%d,}" % min(MIN_VALUE.values()))
# Symbols of the automata, with the number of characters each stands for; any other character is itself.
GROUPS = {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}
SYMBOL = str.maketrans({c: symbol for symbol, chars in GROUPS.items() for c in chars})
SIZE = {symbol: len(chars) for symbol, chars in GROUPS.items()}
CHARACTERS = 67


@dataclass(frozen=True)
class Automaton:
    """``moves[state][symbol]`` is (next state, log probability by character); ``ends[state]`` the log probability to stop."""

    moves: tuple[dict[str, tuple[int, float]], ...]
    ends: tuple[float, ...]

    def log_likelihood(self, value: str) -> float:
        state, total = 0, 0.0
        for symbol in value.translate(SYMBOL):
            if symbol not in self.moves[state]:
                return -math.inf
            state, gain = self.moves[state][symbol]
            total += gain
        return total + self.ends[state]


def infer(examples: list[str], alpha: float = 0.01) -> Automaton:
    """Merge compatible states of the examples' prefix tree, in breadth-first order."""
    count, stop, child = [0], [0], [{}]
    for value in examples:
        state = 0
        count[0] += 1
        for symbol in value.translate(SYMBOL):
            if symbol not in child[state]:
                child[state][symbol] = len(count)
                count.append(0)
                stop.append(0)
                child.append({})
            state = child[state][symbol]
            count[state] += 1
        stop[state] += 1
    width = math.sqrt(0.5 * math.log(2 / alpha))

    def differ(a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > width * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def compatible(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if differ(stop[a], count[a], stop[b], count[b]):
                return False
            for symbol in child[a].keys() | child[b].keys():
                x, y = child[a].get(symbol), child[b].get(symbol)
                if differ(count[x] if x else 0, count[a], count[y] if y else 0, count[b]):
                    return False
                if x and y:
                    pairs.append((x, y))
        return True

    def fold(a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            count[a] += count[b]
            stop[a] += stop[b]
            for symbol, y in child[b].items():
                if symbol in child[a]:
                    pairs.append((child[a][symbol], y))
                else:
                    child[a][symbol] = y

    settled, at = [0], 0
    known = {0}
    while at < len(settled):
        state = settled[at]
        for symbol in sorted(child[state]):
            new = child[state][symbol]
            if new in known:
                continue
            same = next((old for old in settled if compatible(old, new)), None)
            if same is None:
                settled.append(new)
                known.add(new)
            else:
                child[state][symbol] = same
                fold(same, new)
        at += 1
        # Folding may have added children to states that were done.
        at = min([at, *(i for i, s in enumerate(settled[:at]) if not known.issuperset(child[s].values()))])
    number = {s: i for i, s in enumerate(settled)}
    return Automaton(
        tuple({y: (number[z], math.log(count_out / total / SIZE.get(y, 1))) for y, z, count_out in _outgoing(s, child, count, stop)}
              for s in settled for total in [max(count[s], 1)]),
        tuple(math.log(max(stop[s], 0.01) / max(count[s], 1)) for s in settled))


def _outgoing(state: int, child: list[dict], count: list[int], stop: list[int]):
    """Symbols that leave a state, with shares of its visits in proportion to the next states' own visits."""
    after = {y: count[z] for y, z in child[state].items()}
    total = sum(after.values()) or 1
    return [(y, child[state][y], (count[state] - stop[state]) * n / total or 0.01) for y, n in after.items()]


def known_spans(text: str, raw: bytes) -> list[tuple[int, int, int, str]]:
    """(start, end, kind number, value) of the patterns' matches, in order of start, then kind."""
    lowered = raw.lower()
    found = []
    for k, kind in enumerate(KINDS):
        if kind == "assign" and not any(word in lowered for word in KEYWORDS) or kind == "access" and b"AKIA" not in raw:
            continue
        found += [(*m.span(), k, m[1]) for m in PATTERNS[kind].finditer(text) if len(m[1]) >= MIN_VALUE[kind]]
    return sorted(found)


class Formats(dict[str, Automaton]):
    """Learned credential formats by kind, and how often characters follow each other in ordinary runs.

    Without ordinary runs every character counts as equally likely.
    """

    def __init__(self, automata: dict[str, Automaton], ordinary: Iterable[str] = (), weight: float = 50.0):
        super().__init__(automata)
        self.pairs = Counter(pair for run in ordinary for pair in pairwise("^" + run.translate(SYMBOL)))
        self.first = Counter()
        for (symbol, _), n in self.pairs.items():
            self.first[symbol] += n
        self.weight = weight

    def usual(self, value: str) -> float:
        """Log likelihood of a run among ordinary ones."""
        return sum(math.log((self.pairs[a, b] / SIZE.get(b, 1) + self.weight / CHARACTERS) / (self.first[a] + self.weight))
                   for a, b in pairwise("^" + value.translate(SYMBOL)))

    def score(self, value: str) -> float:
        """Mean gain in log likelihood by character over ordinary runs, for the best format."""
        best = max((automaton.log_likelihood(value) for automaton in self.values()), default=-math.inf)
        return (best - self.usual(value)) / len(value)


def learn_formats(docs: DataFrame, text: str = "text", max_examples: int = 500, min_examples: int = 20, max_length: int = 200,
                  ordinary_share: int = 64, max_ordinary: int = 20_000) -> Formats:
    """An automaton for each kind, from at most ``max_examples`` distinct values found in ``docs``.

    Values of more than ``max_length`` characters are no examples, and a kind with fewer
    than ``min_examples`` gets no automaton: so few show no format. Ordinary runs are one
    in ``ordinary_share`` of all others, up to ``max_ordinary``. Values with the smallest
    hashes are taken, so the choice doesn't depend on how rows are dealt out.
    """
    def examples(batches):
        for batch in sliced(batches):
            found = set()
            for raw in batch.column(0).cast(pa.binary()).to_pylist():
                if raw:
                    value = raw.decode()
                    known = known_spans(value, raw)
                    found |= {(KINDS[k], example) for _, _, k, example in known}
                    found |= {("", m[0]) for m in CANDIDATE.finditer(value)
                              if crc32(m[0].encode()) % ordinary_share == 0 and all(m.end() <= a or b <= m.start() for a, b, _, _ in known)}
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], names=["kind", "value"])

    values = docs.select(text).mapInArrow(examples, "kind string, value string").where(F.length("value") <= max_length).distinct()
    nth = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    # This first limit lets every task drop what is surely too much before the values meet.
    chosen = values.withColumn("nth", nth).where(F.col("nth") <= max(max_examples, max_ordinary)).where(
        (F.col("kind") == "") & (F.col("nth") <= max_ordinary) | (F.col("nth") <= max_examples)).collect()
    by_kind = {k: sorted(r["value"] for r in chosen if r["kind"] == k) for k in (*KINDS, "")}
    return Formats({k: infer(by_kind[k]) for k in KINDS if len(by_kind[k]) >= min_examples}, by_kind[""])


def scan(docs: DataFrame, formats: dict[str, Automaton], text: str = "text", min_score: float = 0.5) -> DataFrame:
    """``docs`` with ``secrets``: array of kind, start and end (code points, end exclusive).

    Matches of the patterns are always kept, also where they overlap. Runs of 6
    or more credential characters, the length of the shortest labelled values, are added as
    kind ``format`` if a learned format makes them likelier than the collection's ordinary
    runs do, by ``min_score`` nats a character. A run around a match counts
    whole; one inside a match is not repeated. Spans come by start, then by kind. Null and empty
    texts have none. A ``secrets`` column in the input is replaced.
    """
    docs = docs.drop("secrets")
    schema = docs.select("*", F.array().cast("array<struct<kind:string,start:int,end:int>>").alias("secrets")).schema
    shared = docs.sparkSession.sparkContext.broadcast(formats if isinstance(formats, Formats) else Formats(formats))
    kinds, learned = [*KINDS, "format"], bool(formats)

    def secrets(raw: bytes | None, score: Callable[[str], float]) -> list[dict]:
        if not raw:
            return []
        value = raw.decode()
        found = [x[:3] for x in known_spans(value, raw)]
        known = len(found)
        for m in CANDIDATE.finditer(value) if learned else ():
            start, end = m.span()
            if score(m[0]) >= min_score and not any(a <= start and end <= b for a, b, _ in found[:known]):
                found.append((start, end, len(KINDS)))
        return [{"kind": kinds[k], "start": a, "end": b} for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]

    def run(batches):
        formats = shared.value
        # Most runs are words that come again and again.
        score = lru_cache(100_000)(formats.score)
        for batch in sliced(batches):
            raw = batch.column(batch.schema.get_field_index(text)).cast(pa.binary()).to_pylist()
            found = pa.array([secrets(r, score) for r in raw],
                             pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "secrets"])

    return docs.mapInArrow(run, schema)


def redact(scanned: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The scanned documents with each secret's characters replaced by ``mark``; overlapping spans give one mark."""
    spans = F.array_sort(F.transform("secrets", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    done = F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, s: F.when(s["start"] < acc["at"], F.struct(acc["out"].alias("out"), F.greatest(acc["at"], s["end"]).alias("at"))).otherwise(
            F.struct(F.concat(acc["out"], F.substring(F.col(text), acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark)).alias("out"),
                     s["end"].alias("at"))))
    redacted = F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text)))
    return scanned.withColumn(text, F.when(F.size("secrets") > 0, redacted).otherwise(F.col(text))).drop("secrets")
