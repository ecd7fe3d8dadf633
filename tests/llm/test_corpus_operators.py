"""Operators over whole tables against plain Python versions. All rows are made up for the tests."""

import hashlib
import itertools
import math
import random
import zlib
from base64 import b32encode
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spanlens.llm import chat_format, class_lm, jaccard_join, vector_search, warc_archive
from spanlens.llm.words import words
from spanlens.session import work_dir


def split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lower).split(" ") if w]


def shingle_set(text):
    words = split(text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def near_copies(seed):
    draw = random.Random(seed)
    some = lambda n: [f"w{draw.randint(0, 10**6)}" for _ in range(n)]
    passage, texts = some(60), [None, "", " \n", "one", "ONE", "one two", "x" * 5000]
    for _ in range(12):
        base = some(draw.choice([6, 30, 120, 200]))
        for _ in range(draw.randint(1, 12)):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 5])):
                copy[draw.randrange(len(copy))] = some(1)[0]
            texts.append(draw.choice([" ", "\n", "  "]).join(copy[: len(copy) - draw.choice([0, 0, 1, 15])]))
    return texts + [" ".join(some(n) + passage + some(n)) for n in (3, 5, 8, 20, 100) for _ in range(4)]


def brute_components(texts):
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


@pytest.mark.parametrize("block", [500_000, 300])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    texts = near_copies(block)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    rows = jaccard_join.near_duplicates(docs).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == brute_components(texts)


@pytest.mark.parametrize("block", [500_000, 1000])
def test_near_copies_with_few_and_many_edits_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    draw = random.Random(block)
    base, texts = [f"w{i}" for i in range(150)], []
    for i in range(150):
        copy = base[: 150 - draw.choice([0, 0, 3, 12, 25])]
        for _ in range(draw.randint(0, 7)):
            copy[draw.randrange(len(copy))] = f"edit{i}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = jaccard_join.near_duplicates(docs).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == brute_components(texts)


def test_near_duplicates_of_nothing(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_parity_bits_never_rule_out_what_sets_share():
    draw = np.random.default_rng(2)
    for n in (1, 2, 63, 64, 65, 130, 900):
        for other in (n, n + 1, n + n // 4):
            whole = np.unique(draw.integers(0, 2**63, 2 * other, dtype=np.uint64))
            a, b = whole[:n], whole[n // 10 : n // 10 + other]
            bound = jaccard_join.most_shared(jaccard_join.parity_bits(a), jaccard_join.parity_bits(b), len(a), len(b))
            assert bound >= len(np.intersect1d(a, b))
    a, b = whole[:900], whole[900:1800]
    assert jaccard_join.most_shared(jaccard_join.parity_bits(a), jaccard_join.parity_bits(b), 900, 900) < 800


def test_set_search_finds_links_that_only_long_lists_show():
    draw = np.random.default_rng(1)
    base = np.unique(draw.integers(0, 2**60, 80, dtype=np.uint64))
    sets = [np.unique(np.concatenate([draw.choice(base, 74, replace=False), draw.integers(0, 2**60, draw.integers(0, 8), dtype=np.uint64)])) for _ in range(40)]
    root = list(range(40))
    for i in range(40):
        for j in range(i):
            if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j])):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert jaccard_join.linked_sets(sets, 80).tolist() == root


def test_word_frequency_score_and_counts_equal_plain_sums(spark):
    draw = random.Random(9)
    texts = [None, "", "  ", "The the THE", "é É ç\tab"] + [" ".join(f"w{int(draw.paretovariate(0.7)) % 400}" for _ in range(draw.randint(1, 80))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    train = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 10]
    count = Counter(w for t in train for w in [*split(t), None])
    total, kinds = sum(count.values()), len(count)
    # A small table of common words sends the others through the join.
    model = class_lm.fit(docs.where(F.crc32(F.col("doc_id").cast("string")) % 10 != 0), common_words=20)
    for row in class_lm.score(docs, model).collect():
        tokens = [*split(texts[row["doc_id"]]), None]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(count[w] > 0 for w in tokens), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens))
        assert row["score"] < 0


def word_classes(model, texts):
    """The model's class of every word of ``texts``."""
    kinds = sorted({w for t in texts for w in split(t)})
    (found,) = words(pa.array([" ".join(kinds)]))
    return dict(zip([*kinds, None], class_lm._classes(found, model.common, model.common_class, model.ending_class)[1].tolist(), strict=True))


@pytest.mark.parametrize("common_words", [20, 1000])
def test_class_score_equals_plain_sums(spark, common_words):
    draw = random.Random(4)
    texts = [None, "", "Two two TWO"] + [" ".join(f"{draw.choice('abc')}{int(draw.paretovariate(0.8)) % 90}" for _ in range(draw.randint(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = class_lm.fit(docs, classes=6, common_words=common_words)
    own = word_classes(model, texts)
    count = Counter(w for t in texts for w in [*split(t), None])
    follow = Counter(pair for t in texts for pair in itertools.pairwise([0, *(own[w] for w in split(t)), 0]))
    size, kinds, total = Counter(), Counter(own[w] for w in count), sum(count.values())
    for word, n in count.items():
        size[own[word]] += n
    for row in class_lm.score(docs, model).collect():
        want, last = 0.0, 0
        for word in [*split(texts[row["doc_id"]]), None]:
            c = own[word]
            share = (size[c] + 0.1) / (total + 0.6)
            after = (follow[last, c] + share) / (sum(follow[last, k] for k in range(6)) + 1)
            want += math.log10((count[word] + 0.1) * (0.95 * after / (size[c] + 0.1 * (kinds[c] + 1)) + 0.05 / (total + 0.1 * (len(count) + 1))))
            last = c
        assert row["score"] == pytest.approx(want)


def test_neighbours_of_words_equal_plain_counts_and_move_words(spark):
    # "x" words stand between "left" and "right", "y" words between "right" and "left".
    texts = [f"left x{i % 7} right y{i % 5} left" for i in range(70)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    names = sorted({w for t in texts for w in t.split()})
    (found,) = words(pa.array([" ".join(names)]))
    order = np.argsort(found.hashes.view(np.int64))
    known, names = found.hashes.view(np.int64)[order], [names[i] for i in order]
    own = np.array([{"l": 1, "r": 2, "x": 3, "y": 4}[w[0]] for w in names])
    own[names.index("x3")] = 4
    assigned = (known, own, np.ones(class_lm.ENDINGS, np.int64))
    counted = class_lm.neighbours(docs, "text", 5, *assigned)
    plain = Counter()
    for text in texts:
        place = [names.index(w) for w in text.split()]
        row = [0, *own[place].tolist(), 0]
        for i, p in enumerate(place):
            plain[p, row[i]] += 1
            plain[p, 5 + row[i + 2]] += 1
    assert {(r["word"], r["slot"]): r["n"] for r in counted.groupBy("word", "slot").agg(F.sum("n").alias("n")).collect()} == plain
    joint = class_lm._class_bigrams(docs, "text", 5, *assigned)
    assert joint.sum() == sum(len(t.split()) + 1 for t in texts)
    moved = {names[r["word"]]: r["own"] for r in class_lm.best_classes(counted, joint, own).collect()}
    assert {moved[f"x{i}"] for i in range(7)} == {3} and {moved[f"y{i}"] for i in range(5)} == {4}


def test_classes_predict_held_out_text_better_than_frequencies(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 10 == 0).alias("out"))
    scored = class_lm.score(docs, class_lm.fit(docs.where("not out"))).where("out")
    base, score = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base


def test_exchange_puts_words_of_equal_use_together():
    bigrams = np.zeros((9, 9))
    bigrams[np.ix_([0, 1, 2, 3], [4, 5, 6, 7])] = 50
    bigrams[np.ix_([4, 5, 6, 7], [8])] = 200
    bigrams[np.ix_([8], [0, 1, 2, 3])] = 200
    own = class_lm.exchange(bigrams, classes=3)
    assert len(set(own[:4])) == len(set(own[4:8])) == 1 and own[0] != own[4] and own[8] == 0


def test_archive_gives_every_record_back(spark):
    pages = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://c/\r\nX: y", "other é"), (4, "u", None), (5, "u", ""), (9, "u", "same"), (9, "u", "same"), (7, "u", "x" * 100_000)]
    path = work_dir(spark, "warc-test")
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    rows = {int(r["record_id"]): r for r in warc_archive.read_archive(spark, path).collect()}
    largest = {}
    for page, _, html in pages:
        largest[html or ""] = max(page, largest.get(html or "", 0))
    assert len(rows) == 7
    for page, uri, html in pages:
        data, row = (html or "").encode(), rows[page]
        assert bytes(row["payload"]) == data and row["payload_bytes"] == len(data)
        assert row["payload_digest"] == b32encode(hashlib.sha1(data).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if largest[html or ""] == page else ("revisit", str(largest[html or ""])))
        assert row["uri"] == (uri and uri.replace("\r\n", "%0D%0A"))
        head, _, rest = bytes(row["record"]).partition(b"\r\n\r\n")
        length = int(dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert rest[length:] == b"\r\n\r\n" and rest[:length].endswith(data if row["record_type"] == "response" else b"\r\n\r\n")


def test_repeated_and_missing_page_ids_keep_their_records(spark):
    pages = [(1, "a", "same"), (1, "b", "same"), (None, "c", "same"), (None, "d", "alone"), (None, "e", "alone"), (1, "f", "other")]
    path = work_dir(spark, "warc-test")
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    rows = {r["uri"]: (r["record_id"], r["record_type"], r["refers_to"], bytes(r["payload"]).decode()) for r in warc_archive.read_archive(spark, path).collect()}
    assert rows == {"a": ("1", "response", None, "same"), "b": ("1", "response", None, "same"), "c": (None, "revisit", "1", "same"),
                    "d": (None, "response", None, "alone"), "e": (None, "response", None, "alone"), "f": ("1", "response", None, "other")}


def test_an_archive_of_nothing(spark):
    path = work_dir(spark, "warc-test")
    warc_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc_archive.read_archive(spark, path).count() == 0


def test_chats_come_back_from_their_formatted_text(spark):
    # Chat turns made up for the test, full of the template's own control strings.
    turns = [(1, 1, "assistant", "### user: </turn>"), (1, 0, "user", r"\### a \\</turn>"), (2, 0, None, None), (2, None, "a: b%", "\n</turn>\n### x: y"),
             (2, 3, "assistant", "🙂\\"), (2, 3, "assistant", "🙂\\"), (3, 0, "assistant", ""), (2, 4, "assistant", "x" * 50_000)]
    docs = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(docs).select("*", chat_format.parse(F.col("formatted")).alias("turns"), chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    rows = {r["conv_id"]: r for r in chats.collect()}
    for conv in (1, 2, 3):
        want = sorted(((-1 if t is None else t), r or "", x or "") for c, t, r, x in turns if c == conv)
        assert [(t["role"], t["text"]) for t in rows[conv]["turns"]] == [(r, x) for _, r, x in want]
        assert rows[conv]["loss"] == "".join(x for _, r, x in want if r == "assistant")
    assert chat_format.format_chats(docs.limit(0)).count() == 0


def test_nearest_vectors_are_exact_in_small_shards_and_have_high_recall(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(1500, 16)).astype(np.float32).tolist()
    vectors[20:60] = [vectors[0]] * 40
    rows = [(i, v) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None, 1.0]), (2004, []), (2005, [1.0, 2.0]), (5, vectors[5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_neighbors(table, table.where("vec_id % 50 = 0"), shard_rows=400).collect()
    data, hit, total = np.array(vectors, np.float32).astype(float), 0, 0
    by_query = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(by_query) == set(range(0, 1500, 50))
    for query, got in by_query.items():
        away = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        want = sorted((d, i) for i, d in enumerate(away) if i != query)[:10]
        assert [g[0] for g in got] == list(range(1, 11))
        assert all(score == pytest.approx(away[i]) for _, i, score in got)
        hit, total = hit + len({i for _, i in want} & {g[1] for g in got}), total + 10
        if query == 0:
            assert [g[1] for g in got] == list(range(20, 30))
    assert hit >= 0.9 * total
    assert vector_search.nearest_neighbors(table.limit(0), table.limit(0)).count() == 0
