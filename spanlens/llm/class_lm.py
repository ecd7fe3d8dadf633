"""Language-model scoring with a Brown class-based bigram model.

Exchange clustering assigns words to classes so that class bigrams predict the corpus
best. It starts on the driver with the most frequent words, moved one by one, and groups
of words that share an ending. Then every common word is moved by its own neighbours,
counted over the whole corpus, in passes that Spark spreads over the words. Words too
rare for the table of common words keep the class of their ending. A token's probability is that of its class after the previous class, times
that of the word within its class, mixed with plain word frequencies. Word counts
cover the whole training corpus; scoring looks frequent words up in a broadcast table
of bounded size and joins the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlens.llm.storage import stored
from spanlens.llm.words import is_space, mix, sliced, words, Words

END = np.int64(-1)
SINGLE_WORDS = 512
ENDINGS = 511
UNITS = SINGLE_WORDS + ENDINGS + 1
END_UNIT = UNITS - 1
COMMON_WORDS = 250_000
END_CLASS = 0
MERGE_AT = 4_000_000
ADDED = 0.1
STAY = 2.0
WORD_BLOCK = 2048


@dataclass(frozen=True)
class ClassModel:
    """``factor[a, b]``: log10 probability of a word in class ``b`` after class ``a``, without the word's own count."""

    counts: DataFrame
    common: np.ndarray
    common_log: np.ndarray
    common_class: np.ndarray
    ending_class: np.ndarray
    factor: np.ndarray
    tokens: int
    distinct: int


def endings(found: Words, some: np.ndarray | slice = slice(None)) -> np.ndarray:
    """A number for the last three bytes of each word (or of ``some``), or fewer if it is shorter."""
    ends, before = found.ends[some], np.concatenate([[0], found.ends[:-1]])[: len(found.ends)][some]
    tail = np.zeros(len(ends), np.uint64)
    for back in (1, 2, 3):
        at = ends - back
        byte = found.data[np.maximum(at, 0)]
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        # What lies before a word is white space or belongs to the word before.
        tail = tail * np.uint64(256) + np.where((at >= before) & ~is_space()[byte], byte, 0).astype(np.uint64)
    return (mix(tail) % np.uint64(ENDINGS)).astype(np.int64)


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing) -> np.ndarray:
    """Values of sorted ``keys``; ``missing`` (a value or an array) for others."""
    if not len(keys):
        return np.broadcast_to(missing, wanted.shape).copy()
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _units(found: Words, single: np.ndarray, single_unit: np.ndarray) -> np.ndarray:
    """Units of all tokens of the texts, each text closed by the end token."""
    units = _lookup(single, single_unit, found.hashes.view(np.int64), SINGLE_WORDS + endings(found))
    return np.insert(units, found.ptr[1:], END_UNIT)


def _classes(found: Words, common: np.ndarray, common_class: np.ndarray, ending_class: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places among the common words (-1 for others) and classes of all tokens, each text closed by the end token."""
    place = _lookup(common, np.arange(len(common)), found.hashes.view(np.int64), -1)
    own, rare = np.append(common_class, END_CLASS)[place], np.flatnonzero(place < 0)
    own[rare] = ending_class[endings(found, rare)]
    return np.insert(place, found.ptr[1:], -1), np.insert(own, found.ptr[1:], END_CLASS)


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` over all texts; each text adds one end token."""
    def merge(parts):
        word, ending, n = (np.concatenate(x) for x in zip(*parts))
        word, first, back = np.unique(word, return_index=True, return_inverse=True)
        return word, ending[first], np.bincount(back, n, len(word)).astype(np.int64)

    def count(batches):
        parts, size, texts = [], 0, 0
        for batch in sliced(batches):
            texts += batch.num_rows
            for found in words(batch.column(0)):
                word, first, n = np.unique(found.hashes.view(np.int64), return_index=True, return_counts=True)
                parts.append((word, endings(found)[first], n))
                size += len(word)
            if size > MERGE_AT:
                parts = [merge(parts)]
                size = len(parts[0][0])
                if size > MERGE_AT // 2:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, parts[0])), names=["word", "ending", "n"])
                    parts, size = [], 0
        parts.append((np.array([END]), np.array([0]), np.array([texts])))
        yield pa.RecordBatch.from_arrays(list(map(pa.array, merge(parts))), names=["word", "ending", "n"])

    counted = texts.select(text).mapInArrow(count, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")).where("n > 0")


def _bigrams(texts: DataFrame, text: str, single: np.ndarray, single_unit: np.ndarray) -> np.ndarray:
    """How often each unit follows each other unit, over all texts."""
    def count(batches):
        total = np.zeros(UNITS * UNITS, np.int64)
        for batch in sliced(batches):
            for found in words(batch.column(0)):
                units = np.concatenate([[END_UNIT], _units(found, single, single_unit)])
                total += np.bincount(units[:-1] * UNITS + units[1:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["pair", "n"])

    table = texts.select(text).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    matrix = np.zeros(UNITS * UNITS)
    matrix[table["pair"]] = table["n"]
    return matrix.reshape(UNITS, UNITS)


def _class_bigrams(texts: DataFrame, text: str, classes: int, *assigned: np.ndarray) -> np.ndarray:
    """How often each class follows each other class, over all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(assigned)

    def count(batches):
        total = np.zeros(classes * classes, np.int64)
        for batch in sliced(batches):
            for found in words(batch.column(0)):
                own = np.concatenate([[END_CLASS], _classes(found, *shared.value)[1]])
                total += np.bincount(own[:-1] * classes + own[1:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["pair", "n"])

    table = texts.select(text).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    matrix = np.zeros(classes * classes)
    matrix[table["pair"]] = table["n"]
    return matrix.reshape(classes, classes)


def neighbours(texts: DataFrame, text: str, classes: int, *assigned: np.ndarray) -> DataFrame:
    """``word`` (place among the common words), ``slot`` and ``n``: how often a class stands next to a word.

    Slots below ``classes`` count the classes before the word, the others those after it.
    A word has a row for each task that met it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(assigned)
    slots = 2 * classes

    def merge(parts):
        key, n = (np.concatenate(x) for x in zip(*parts))
        key, back = np.unique(key, return_inverse=True)
        return key, np.bincount(back, n, len(key)).astype(np.int64)

    def rows(key, n):
        return pa.RecordBatch.from_arrays([pa.array((key // slots).astype(np.int32)), pa.array((key % slots).astype(np.int16)), pa.array(n)],
                                          names=["word", "slot", "n"])

    def count(batches):
        parts, size = [], 0
        for batch in sliced(batches):
            for found in words(batch.column(0)):
                place, own = _classes(found, *shared.value)
                own = np.concatenate([[END_CLASS], own, [END_CLASS]])
                at = np.flatnonzero(place >= 0)
                key = place[at] * slots
                parts.append(np.unique(np.concatenate([key + own[at], key + classes + own[at + 2]]), return_counts=True))
                size += len(parts[-1][0])
            if size > MERGE_AT // 2:
                parts = [merge(parts)]
                size = len(parts[0][0])
                if size > MERGE_AT // 4:
                    yield rows(*parts[0])
                    parts, size = [], 0
        if parts:
            yield rows(*merge(parts))

    return texts.select(text).mapInArrow(count, "word int, slot smallint, n long")


def best_classes(counted: DataFrame, joint: np.ndarray, common_class: np.ndarray) -> DataFrame:
    """``word`` and ``own``: the class whose members' neighbours are most like those of each word.

    ``joint`` holds the class bigrams of the present classes. A word's own class counts
    as if it had been seen there once more, so words with little to go by stay.
    """
    classes = len(joint)
    before = np.log((joint + ADDED) / (joint + ADDED).sum(axis=0))
    after = np.log((joint.T + ADDED) / (joint.T + ADDED).sum(axis=0))
    # fit[slot, c]: log probability of the neighbour in ``slot``, given a word of class c.
    fit_by_slot = np.vstack([before, after])
    fit_by_slot[:, END_CLASS] = -np.inf
    shared = counted.sparkSession.sparkContext.broadcast((fit_by_slot, common_class))

    def choose(batches):
        by_slot, present = shared.value
        # Blocks of this table take memory only once a word of theirs is met.
        total, met = np.zeros((len(present), 2 * classes)), np.zeros(len(present), bool)
        for batch in batches:
            word, slot, n = (c.to_numpy() for c in batch.columns)
            np.add.at(total, (word, slot), n)
            met[word] = True
        met = np.flatnonzero(met)
        for some in np.array_split(met, len(met) // 10_000 + 1):
            gain = total[some] @ np.maximum(by_slot, -1e9)
            gain[np.arange(len(some)), present[some]] += STAY
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(gain.argmax(axis=1))], names=["word", "own"])

    return counted.repartition(F.floor(F.col("word") / WORD_BLOCK)).mapInArrow(choose, "word long, own long")


def exchange(bigrams: np.ndarray, classes: int = 64, passes: int = 8) -> np.ndarray:
    """Class of each unit: move one unit at a time to the class that raises the likelihood most.

    The end token keeps class 0 for itself. Ends after ``passes``, or when nothing moves.
    """
    def g(x):
        return x * np.log(np.maximum(x, 1))

    size = len(bigrams)
    order = [u for u in np.argsort(-bigrams.sum(axis=0), kind="stable").tolist() if u != size - 1]
    own = np.zeros(size, np.int64)
    own[order] = 1 + np.arange(size - 1) % (classes - 1)
    member = np.eye(classes)[own]
    joint = member.T @ bigrams @ member
    right, left = bigrams @ member, bigrams.T @ member
    for _ in range(passes):
        moved = 0
        for u in order:
            old, twice = own[u], bigrams[u, u]
            after, before = right[u].copy(), left[u].copy()
            after[old] -= twice
            before[old] -= twice
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= twice
            rows, columns = joint.sum(axis=1), joint.sum(axis=0)
            grown = g(joint + after) - g(joint) + (g(joint + before[:, None]) - g(joint)).T
            gain = grown.sum(axis=1) - np.diag(grown)
            middle = np.diag(joint)
            gain += g(middle + after + before + twice) - g(middle)
            gain -= g(rows + after.sum() + twice + before) - g(rows) + g(columns + before.sum() + twice + after) - g(columns)
            gain[0] = -np.inf
            new = int(gain.argmax())
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += twice
            if new != old:
                moved += 1
                own[u] = new
                right[:, old] -= bigrams[:, u]
                right[:, new] += bigrams[:, u]
                left[:, old] -= bigrams[u]
                left[:, new] += bigrams[u]
        if not moved:
            break
    return own


def likelihood(joint: np.ndarray) -> float:
    """Log likelihood of the corpus by its class bigrams, up to a term that is the same for all classes."""
    def g(x):
        return (x * np.log(np.maximum(x, 1))).sum()

    return g(joint) - g(joint.sum(axis=0)) - g(joint.sum(axis=1))


def fit(texts: DataFrame, text: str = "text", classes: int = 64, mixed: float = 0.95, common_words: int = COMMON_WORDS,
        passes: int = 2) -> ClassModel:
    """Count all words and class bigrams of ``texts`` (null counts as empty) and cluster the words.

    The driver holds the ``common_words`` most frequent words at most, and a matrix of
    fixed size. ``mixed`` is the weight of the class model against word frequencies. Up to
    ``passes`` times all common words are moved at once, as long as the corpus gets likelier.
    """
    counts = stored(word_counts(texts, text), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Words are cut off at a count found from a histogram of fixed size.
    level = F.floor(F.log2("n") * 16)
    cut, total = None, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > common_words:
            break
        cut = row["level"]
    common = (counts.where(level >= cut) if cut is not None else counts.limit(0)).toPandas().sort_values("word")
    top = common[common["word"] != END].sort_values(["n", "word"], ascending=[False, True])["word"].to_numpy()[:SINGLE_WORDS]
    single, single_unit = np.sort(top), np.argsort(top)
    bigrams = _bigrams(texts, text, single, single_unit)
    unit_class = exchange(bigrams, classes)
    member = np.eye(classes)[unit_class]
    joint = member.T @ bigrams @ member

    known, ending_class = common["word"].to_numpy(), unit_class[SINGLE_WORDS:END_UNIT]
    common_class = unit_class[_lookup(single, single_unit, known, SINGLE_WORDS + common["ending"].to_numpy())]
    common_class[known == END] = END_CLASS
    for _ in range(passes):
        moved = best_classes(neighbours(texts, text, classes, known, common_class, ending_class), joint, common_class).toPandas()
        changed = common_class.copy()
        changed[moved["word"]] = moved["own"]
        after = _class_bigrams(texts, text, classes, known, changed, ending_class)
        if likelihood(after) <= likelihood(joint):
            break
        common_class, joint = changed, after

    kinds = np.bincount(common_class, minlength=classes).astype(float)
    kinds[END_CLASS] = 1
    rest = counts.where(level < cut) if cut is not None else counts
    for row in rest.where(F.col("word") != END).groupBy("ending").count().collect():
        kinds[ending_class[row["ending"]]] += row["count"]
    size = joint.sum(axis=0)
    share = (size + ADDED) / (size + ADDED).sum()
    follows = (joint + share) / (joint.sum(axis=1, keepdims=True) + 1)
    factor = mixed * follows / (size + ADDED * (kinds + 1)) + (1 - mixed) / (tokens + ADDED * (distinct + 1))
    return ClassModel(counts, known, np.log10(common["n"].to_numpy() + ADDED), common_class, ending_class, np.log10(factor), tokens, distinct)


def score(docs: DataFrame, model: ClassModel, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text and its end token: ``base_score``
    from smoothed word frequencies, ``score`` from the class model. Null and empty
    texts have the end token alone. Repeated rows are scored each for itself. Columns
    of these names in the input are replaced; all others pass through.
    """
    own = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*own, "word_log", "class_log", "rare", "row")
    kept = [c for c in docs.columns if c != text]
    zero = F.lit(0.0)
    schema = docs.select(*kept, F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"), zero.alias("word_log"),
                         zero.alias("class_log"), F.array().cast("array<long>").alias("rare")).schema
    arrays = (model.common, model.common_log, model.common_class, model.ending_class, model.factor)
    shared = docs.sparkSession.sparkContext.broadcast(arrays)

    def run(batches):
        common, common_log, common_class, ending_class, factor = shared.value
        logs_by_place, end_log = np.append(common_log, np.nan), _lookup(common, common_log, np.array([END]), np.nan)
        for batch in sliced(batches):
            parts = []
            for found in words(batch.column(batch.schema.get_field_index(text))):
                place, classes = _classes(found, common, common_class, ending_class)
                step = factor[np.concatenate([[END_CLASS], classes[:-1]]), classes]
                token = np.insert(found.hashes.view(np.int64), found.ptr[1:], END)
                logs = np.where(token == END, end_log, logs_by_place[place])
                starts = found.ptr[:-1] + np.arange(len(found.ptr) - 1)
                rare = np.isnan(logs)
                n_rare = np.add.reduceat(rare.astype(np.int64), starts)
                n = np.diff(found.ptr) + 1
                parts.append((n, n - n_rare, np.add.reduceat(np.where(rare, 0, logs), starts), np.add.reduceat(step, starts), n_rare, token[rare]))
            if not parts:
                continue
            n, known, word_log, class_log, n_rare, rare = (np.concatenate(x) for x in zip(*parts))
            offsets = pa.array(np.concatenate([[0], np.cumsum(n_rare)]), pa.int32())
            columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, (n, known, word_log, class_log)), pa.ListArray.from_arrays(offsets, pa.array(rare))],
                                             names=schema.names)

    scored = stored(docs.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "class-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(model.counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + ADDED)).alias("rare_log"), F.count("n").alias("rare_known"))
    word_log = F.col("word_log") + F.coalesce("rare_log", zero)
    base = float(np.log10(model.tokens + ADDED * (model.distinct + 1)))
    return scored.join(rare, "row", "left").select(
        *kept, "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (word_log - F.col("n_tokens") * base).alias("base_score"), (word_log + F.col("class_log")).alias("score"))
