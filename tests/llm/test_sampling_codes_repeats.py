"""Importance resampling, vector codes and repeated passages against plain versions on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanlens.llm import importance_sampling, suffix_dedup, vector_codes
from spanlens.llm.suffix_array import permuted_common_prefixes, suffix_array

WORDS = "alpha beta gamma delta épsilon zeta eta theta iota kappa lambda mu 12 7th Nu XI omicron pi".split()


def made_up_texts(n, seed=3):
    rnd = random.Random(seed)
    return [" ".join(rnd.choices(WORDS, k=rnd.randint(0, 60))) for _ in range(n)]


# ----- importance resampling ------------------------------------------------------

def plain_resample(docs, target, percent, min_words, buckets, max_words=1):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % buckets for run in runs]

    source = Counter(b for _, text in docs for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    all_source, all_wanted = source.total() + buckets, wanted.total() + buckets
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted))) for b in found)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return {(*r[:4], ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("max_words", [1, 2])
def test_drawn_documents_equal_a_plain_sort(spark, max_words):
    docs = [(i * 7 - 90, text) for i, text in enumerate(made_up_texts(300))] + [(5000, None), (None, "alpha " * 30), (5001, "")]
    target = ["alpha beta gamma", "alpha 12", None]
    found = importance_sampling.resample(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int"),
        spark.createDataFrame([(t,) for t in target], "text string"), percent=30, min_words=10, max_words=max_words, buckets=50)
    assert {tuple(r) for r in found.collect()} == plain_resample(docs, target, 30, 10, 50, max_words)


def test_radix_ranks_over_many_blocks(spark):
    rnd = random.Random(1)
    keys = [(rnd.choice([0, 5, 1 << 33]), i) for i in range(500)]
    rows = spark.createDataFrame(rnd.sample(keys, len(keys)), "a long, b long")
    ranks = importance_sampling.radix_ranks(rows, ["a", "b"], block_rows=37, digit_bits=5).collect()
    assert [(r.a, r.b) for r in sorted(ranks, key=lambda r: r["rank"])] == sorted(keys)
    assert {r["rank"] for r in ranks} == set(range(1, 501))


def test_empty_tables_draw_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance_sampling.resample(empty, empty).count() == 0


# ----- vector codes ---------------------------------------------------------------

def plain_codes(points, parts, entries, rounds):
    books = [points[:entries, i] for i in range(parts)]
    for turn in range(rounds + 1):
        codes = [((points[:, i, None] - books[i]) ** 2).sum(-1).argmin(1) for i in range(parts)]
        if turn < rounds:
            books = [np.array([points[codes[i] == e, i].sum(0) // (codes[i] == e).sum() if (codes[i] == e).any() else books[i][e] for e in range(len(books[i]))]) for i in range(parts)]
    error = sum(((points[:, i] - books[i][codes[i]]) ** 2).sum(-1) for i in range(parts))
    return np.stack(codes, 1), error, books


def test_codes_equal_plain_lloyd_rounds(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, .5, (20, 12))
    vectors = np.concatenate([centres[rng.integers(0, 20, 3000)] + rng.normal(0, .02, (3000, 12)), np.tile(centres[:1], (50, 1))]).astype(np.float32)
    odd = [(9000, None, 1), (9001, [None] + [0.0] * 11, 1), (9002, [float("nan")] * 12, None), (9003, [float("inf")] * 12, 2)]
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "id long, v array<float>, label int").withColumn("code", F.lit("other"))
    coded, books = vector_codes.compress(table, "v", "id", ["id", "label"], parts=4, entries=16, rounds=3)
    codes, error, plain_books = plain_codes(np.floor(vectors.astype(float) * 4096).astype(int).reshape(-1, 4, 3), 4, 16, 3)
    found = {r.id: r for r in vector_codes.group_totals(coded, "label", "error", "all").collect()}
    assert all((a == b).all() for a, b in zip(books, plain_books))
    assert len(found) == len(vectors) and all(found[i].codes == codes[i].tolist() and found[i].error == error[i] for i in range(len(vectors)))
    assert found[0]["all"] == error[::5].sum() and found[0].label is None


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0])], "id long, v array<double>")
    coded, books = vector_codes.compress(few, "v", "id", ["id"], parts=2)
    assert [(r.codes, r.error) for r in coded.collect()] == [([0, 0], 0)] * 3 and len(books[0]) == 3
    coded, books = vector_codes.compress(few.where("false"), "v", "id", ["id"], parts=2)
    assert coded.count() == 0 and books == []


def test_whole_subtrees_are_assigned(spark):
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.integers(0, 50, (2000, 3)), rng.integers(9000, 9050, (2000, 3))])
    tree = vector_codes.cover_tree(points)
    entries = np.array([[20, 20, 20], [9020, 9020, 9020], [20, 20, 20]])
    labels = vector_codes.assign(tree, entries)
    assert (labels == (tree.points[:, 0] > 5000)).all()
    inside = [np.sqrt(((tree.points[a:b] - tree.points[a]) ** 2).sum(1)).max() <= r for a, b, r in zip(tree.low, tree.high, tree.radius)]
    assert all(inside) and len(tree.low) > 10


# ----- repeated passages ----------------------------------------------------------

def test_suffix_array_and_common_prefixes():
    rnd = random.Random(1)
    for _ in range(300):
        text = bytes(rnd.choices(b"ab\xff" if rnd.random() < .5 else b"abcdefgh", k=rnd.randint(1, 50))) * rnd.randint(1, 3)
        order = suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = permuted_common_prefixes(np.frombuffer(text, np.uint8), order)
        for a, b in zip(order, order[1:]):
            assert text[a:a + shared[b]] == text[b:b + shared[b]] and text[a + shared[b]:a + shared[b] + 1] != text[b + shared[b]:b + shared[b] + 1]


def plain_kept(docs, length):
    seen, result = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            passage = data[i:i + length]
            if passage in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(passage)
        result[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return result


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_kept_bytes_equal_a_plain_search(spark, crowd):
    rnd = random.Random(5)
    notice = "Ünchanged notice that stands in many texts of this made-up collection, word for word, and " * 2
    texts = made_up_texts(60, 9)
    for i in range(40):
        words = rnd.choice(texts).split()
        words[rnd.randrange(len(words) + 1):0] = [notice[rnd.randrange(40):rnd.randrange(60, len(notice))]]
        texts.append(" ".join(words))
    texts += [texts[0], texts[70], "x" * 1000, "ab" * 400, "x" * 99, "y" * 100, "", notice]
    docs = [(i - 20, text) for i, text in enumerate(texts)] + [(1000, None)]
    table = spark.createDataFrame([(*d, "other") for d in docs], "doc_id long, text string, kept string").repartition(3)
    found = {r.doc_id: r for r in suffix_dedup.remove_repeats(table, crowd=crowd).collect()}
    expected = plain_kept(docs, 100)
    assert {i: bytes(r.kept) for i, r in found.items()} == expected
    for doc_id, text in docs:
        data = (text or "").encode()
        assert found[doc_id].n_bytes == len(data) and found[doc_id].n_removed == len(data) - len(expected[doc_id])
        assert sum(s.stop - s.start for s in found[doc_id].removed) == found[doc_id].n_removed


def test_repeated_rows_and_missing_ids_stay(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (1, text), (None, text), (2, text + " end")]
    found = sorted((r.doc_id or 0, r.n_removed) for r in suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_text_that_repeats_only_itself_loses_the_copies(spark):
    docs = [(1, "start " + "-" * 150 + " end"), (2, "left alone " + "Yes and no. " * 20), (3, "*" * 100)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == plain_kept(docs, 100)
    assert {r.doc_id: r.n_removed for r in found} == {1: 149, 2: 229, 3: 0}
