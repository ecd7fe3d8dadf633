from pyspark.sql import functions as F

from corpus_fixture import blocks_df
from spanlens.operators import dataset, subwords
from spanlens.plans import corpus, training


def test_class_weights_of_fixture(spark):
    clean = corpus.clean_corpus(blocks_df(spark))
    w = {r.type: (r.n, r.total, r.calculation, r.weight) for r in
         dataset.class_weights(dataset.class_distribution(clean)).collect()}
    assert w["SYMPTOM"] == (3, 6, "6 / 3", 2.0)
    assert w["GENE_PROTEIN"][3] == 6.0 and w["ANATOMY"][3] == 6.0 and w["DISEASE"][3] == 6.0


def test_strata_and_bio_tags_of_fixture(spark):
    t = training.training_frames(blocks_df(spark))
    strata = {r.block_id: r.stratum for r in dataset.dominant_label(t.clean).collect()}
    assert strata == {1: "GENE_PROTEIN", 2: "SYMPTOM", 3: "NO_ENTITY"}
    tags = {r.block_id: r.ner_tags for r in t.sequences.collect()}
    assert tags[1] == ["B-GENE_PROTEIN", "O", "O", "B-ANATOMY", "O", "O", "O", "B-DISEASE", "I-DISEASE",
                       "I-DISEASE", "O", "O"]


def test_split_quotas_are_exact_and_stable(spark):
    sizes = [1, 3, 10, 25, 100]
    rows, bid = [], 0
    for k, n in enumerate(sizes):
        for _ in range(n):
            rows.append((bid, f"S{k}"))
            bid += 1
    strata = spark.createDataFrame(rows, "block_id bigint, stratum string")
    out = dataset.stratified_split(strata, buckets=4)
    counts = {(r.stratum, r.split): r["count"] for r in out.groupBy("stratum", "split").count().collect()}
    expect = {"S0": (1, 0, 0), "S1": (2, 0, 1), "S2": (8, 1, 1), "S3": (20, 2, 3), "S4": (80, 10, 10)}
    for s, (tr, va, te) in expect.items():
        assert (counts.get((s, "train"), 0), counts.get((s, "validation"), 0), counts.get((s, "test"), 0)) == (tr, va, te)
    again = dataset.stratified_split(strata.repartition(7), buckets=4)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_subword_encoding_example(spark):
    vocab = spark.createDataFrame([(0, "[PAD]"), (1, "[UNK]"), (2, "[CLS]"), (3, "[SEP]"), (4, "asp"),
                                   (5, "##irin"), (6, "helps")], "piece_id int, piece string")
    labels = sorted([f"{p}-{c}" for p in "BI" for c in ["ANATOMY", "CELL_LINE", "CHEMICAL", "DIAGNOSTIC_TEST",
                     "DISEASE", "DRUG", "GENE_PROTEIN", "MISC", "QUANTITY", "SYMPTOM", "TREATMENT"]] + ["O"])
    ex = spark.createDataFrame([(1, ["aspirin", "helps", "zz"], ["B-DRUG", "O", "O"])],
                               "block_id bigint, tokens array<string>, ner_tags array<string>")
    enc = subwords.encode_examples(ex, vocab, labels).select("enc").first().enc
    assert [p.piece_id for p in enc] == [2, 4, 5, 6, 1, 3]
    assert [p.label for p in enc] == [-100, 5, -100, 22, 22, -100]


def test_unknown_tag_fails_with_its_name(spark):
    import pytest

    vocab = spark.createDataFrame([(1, "[UNK]"), (2, "[CLS]"), (3, "[SEP]")], "piece_id int, piece string")
    ex = spark.createDataFrame([(1, ["a"], ["B-NEW"])], "block_id bigint, tokens array<string>, ner_tags array<string>")
    with pytest.raises(Exception, match="B-NEW"):
        subwords.encode_examples(ex, vocab, ["O"]).collect()


def test_padding_round_trip(spark):
    rows = [(i, [2] + [7] * (i % 5) + [3], [1] * (2 + i % 5), [-100] * (2 + i % 5)) for i in range(20)]
    enc = spark.createDataFrame(rows, "block_id bigint, input_ids array<int>, attention_mask array<int>, labels array<int>")
    padded = subwords.pad_batches(enc).collect()
    by_batch = {}
    for r in padded:
        by_batch.setdefault(r.batch_id, set()).add(len(r.input_ids))
        n = sum(r.attention_mask)
        assert r.input_ids[:n] == rows[r.block_id][1]
    assert all(len(v) == 1 for v in by_batch.values())
    assert {r.batch_id for r in padded} == {0, 1, 2}
