"""One-pass array functions, trimming by part of speech and class reports, on made-up rows."""

import random
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spanlens.functions.arrays import each_row, longest_first, positions, round_even, row_function, span_tags
from spanlens.operators import cleaning, metrics


def test_exact_rounding(spark):
    values = [(77 / 40, 1.93), (2.675, 2.67), (0.125, 0.12), (0.375, 0.38), (None, None)]
    found = spark.createDataFrame(values, "x double, rounded double").select(round_even(F.col("x"), 2).alias("r"), "rounded").collect()
    assert [r.r for r in found] == [r.rounded for r in found]


def test_positions_of_offsets(spark):
    row = spark.createDataFrame([([0, 3, 9, 4], [0, 3, 8]), ([1], None), (None, [1])], "wanted array<int>, ordered array<int>")
    assert [r[0] for r in row.select(positions(F.col("wanted"), F.col("ordered"))).collect()] == [[0, 1, -1, -1], [-1], []]


def test_spans_and_tags_of_a_very_long_document(spark):
    n = 100_000
    start = time.time()
    row = spark.range(1).select(F.sequence(F.lit(0), F.lit(n - 1)).alias("i")).select(
        "i", F.transform("i", lambda i: i * 3).alias("start"), F.transform("i", lambda i: i * 3 + 4).alias("end"), F.transform("i", lambda i: F.lit("X")).alias("kind"))
    kept, tags, found = row.select(longest_first(F.col("start"), F.col("end")), span_tags(F.lit(n), F.col("i"), F.col("i"), F.col("kind")),
                                   positions(F.col("start"), F.col("start"))).first()
    # Each span reaches into the next one, which is no longer and goes.
    assert kept == list(range(0, n, 2)) and tags == ["B-X"] * n and found == list(range(n))
    assert time.time() - start < 60


def test_later_spans_overwrite_tags(spark):
    row = spark.createDataFrame([([0, 1], [2, 1], ["A", "B"])], "first array<int>, last array<int>, kind array<string>")
    assert row.select(span_tags(F.lit(4), F.col("first"), F.col("last"), F.col("kind"))).first()[0] == ["B-A", "B-B", "I-A", "O"]


def test_parts_of_speech_decide_trimming(spark):
    text = "about 57 units or about insulin of the and x-ray"
    tokens, at = [], 0
    for word, pos in zip(text.split(), ["ADV", "NUM", "NOUN", "CCONJ", "ADP", "NOUN", "ADP", "DET", "CCONJ", "NOUN"]):
        tokens.append((1, at, at + len(word), pos))
        at += len(word) + 1
    spans = [(0, 14), (18, 31), (32, 42), (43, 48), (44, 48), (20, 31)]
    mentions = spark.createDataFrame([(1, i, a, b, text[a:b], "X", "-1") for i, (a, b) in enumerate(spans)],
                                     "block_id long, mention_ord int, start int, end int, text string, type string, concept_id string")
    documents = spark.createDataFrame([(1, text), (2, "no tokens")], "block_id long, text string")
    tokens = spark.createDataFrame(random.Random(1).sample(tokens, len(tokens)), "block_id long, start int, end int, pos string")
    found = cleaning.filter_noise_by_pos(cleaning.nest_mentions(mentions), documents, tokens).collect()
    # "of the and" shrinks to "and", a stop word; "-ray" and "out insulin" start inside a token.
    assert sorted((r.mention_ord, r.start, r.text) for r in found) == [(0, 0, "about 57 units"), (1, 24, "insulin"), (3, 43, "x-ray")]


def test_class_report_adds_up(spark):
    pairs = [(1, 0, "B-A", "B-A"), (1, 1, "I-A", "I-A"), (1, 2, "B-B", "O"), (2, 0, "O", "B-C"), (2, 1, "B-A", "B-B")]
    rows = {r.type: r for r in metrics.class_report(spark.createDataFrame(pairs, "d int, i int, gold string, pred string"), ["d"], "i").collect()}
    counts = {kind: (r.n_gold, r.n_pred, r.n_correct) for kind, r in rows.items()}
    assert counts == {"A": (2, 1, 1), "B": (1, 1, 0), "C": (0, 1, 0), "ALL": (3, 3, 1)}
    assert rows["A"].precision == 1.0 and rows["A"].recall == 0.5 and rows["C"].recall == 0.0 and rows["B"].f1 == 0.0


def test_found_spans_against_gold(spark):
    gold = spark.createDataFrame([("A", 1, 0, 3), ("A", 1, 5, 9), ("B", 2, 0, 3)], "type string, d int, start int, end int")
    found = spark.createDataFrame([(1, 0, 3), (2, 0, 4), (3, 0, 3), (1, 0, 9)], "d int, start int, end int")
    rows = {r.type: tuple(r)[1:] for r in metrics.span_comparison(gold, found, ["d", "start", "end"]).collect()}
    assert rows == {"A": (2, None, 1, None, 0.5, None), "B": (1, None, 0, None, 0.0, None), "ALL": (3, 4, 1, 0.25, 1 / 3, pytest.approx(2 / 7))}
    nothing = metrics.span_comparison(gold.limit(0), found.limit(0), ["d", "start", "end"]).collect()
    assert [tuple(r) for r in nothing] == [("ALL", 0, 0, 0, 0.0, 0.0, 0.0)]


def test_row_functions_get_few_rows_at_a_time(spark):
    def seen(lists: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array([len(lists) * 1000 + int(values.sum()) - number for values, number in zip(each_row(lists), numbers.to_pylist())], pa.int64())

    rows = spark.range(0, 300, 1, 1).select("id", F.array("id", F.lit(1)).alias("numbers"))
    found = [r[0] for r in rows.select(row_function(seen, "long", 2)("numbers", "id")).collect()]
    assert found == [64_001] * 256 + [44_001] * 44
