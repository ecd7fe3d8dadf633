import math

from pyspark.sql import functions as F

from spanlens.functions import rules
from spanlens.functions.text import tokenize_text, token_structs
from spanlens.operators import metrics
from spanlens.sources.dictionary import dictionary_load
from spanlens.sources.messages import decode_articles


def test_tokenizer_offsets(spark):
    text = "p<0.05 IL-6 café \U0001F600x"
    row = spark.createDataFrame([(text,)], "text string").select(token_structs(F.col("text")).alias("t")).first()
    toks = [(t.token, t.start, t.end) for t in row.t]
    assert [t[0] for t in toks][:5] == ["p", "<", "0", ".", "05"]
    assert all(text[s:e] == tok for tok, s, e in toks)
    assert tokenize_text(text)[0] == [t[0] for t in toks]


def test_prf_and_accuracy_example(spark):
    gold = ["B-DRUG", "I-DRUG", "O", "B-DISEASE", "O"]
    pred = ["B-DRUG", "O", "O", "I-DISEASE", "B-DRUG"]
    df = spark.createDataFrame([(1, i, g, p) for i, (g, p) in enumerate(zip(gold, pred))],
                               "example_id bigint, position int, gold string, pred string")
    r = metrics.entity_prf(df).first()
    assert (r.n_gold, r.n_pred, r.n_correct) == (2, 3, 1)
    assert abs(r.precision - 1 / 3) < 1e-12 and abs(r.recall - 0.5) < 1e-12 and abs(r.f1 - 0.4) < 1e-12
    assert abs(metrics.token_accuracy(df).first().accuracy - 0.4) < 1e-12


def test_weighted_loss_example(spark):
    tags = rules.tag_list()
    o = tags.index("O")
    drug = tags.index("B-DRUG")
    # logits giving the gold label probability 0.5 (weight 1) and 0.25 (weight 3), plus one masked position
    half = [0.0] * 23
    half[o] = math.log(22.0)
    quarter = [0.0] * 23
    quarter[drug] = math.log(22.0 / 3.0)
    pos = spark.createDataFrame([(1, 0, o, half), (1, 1, drug, quarter), (1, 2, -100, half)],
                                "example_id bigint, position int, label_id int, logits array<double>")
    w = spark.createDataFrame([(drug, 3.0)], "label_id int, weight double")
    r = metrics.weighted_loss(pos, w).first()
    assert r.n == 2 and abs(r.loss - 7 * math.log(2) / 4) < 1e-9


def test_dictionary_terms(spark):
    lines = spark.createDataFrame([("  IL-6 ",), ("Hepatic  Velorosis",), ("hepatic velorosis",), ("   ",), ("",)],
                                  "line string")
    got = sorted((r.term, r.n_tokens) for r in dictionary_load(lines).collect())
    assert got == [("hepatic velorosis", 2), ("il - 6", 3)]


def test_decode_articles_edge_cases(spark):
    # Made-up envelopes, including truncated and empty payloads.
    rows = [(b"1", b'{"title":"a","abstract":"b","pmid":"9"}'), (b"2", b'{"title":"a"'), (b"3", b""),
            (None, b'{"title":"t"}'), (b"5", None)]
    env = spark.createDataFrame(rows, "key binary, value binary").selectExpr("key", "value", "0 as partition",
                                                                             "0L as offset")
    got = [(r.pmid, r.title, r.abstract) for r in decode_articles(env).collect()]
    assert got == [("1", "a", "b"), ("2", None, None), ("3", None, None), (None, "t", None), ("5", None, None)]
