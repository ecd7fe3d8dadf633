from pyspark.sql import functions as F

from corpus_fixture import EXPECTED_ENTITIES, blocks_df
from spanlens.operators import cleaning
from spanlens.plans import corpus


def _entities(df):
    return {r.block_id: [(e.text, e.type, e.start, e.end) for e in r.entities] for r in df.collect()}


def test_fixture_corpus_cleans_to_expected_mentions(spark):
    assert _entities(corpus.clean_corpus(blocks_df(spark))) == EXPECTED_ENTITIES


def test_fixture_with_crlf_blank_lines_and_emoji(spark):
    # Same corpus, made-up dirty variants: CRLF endings, extra blank lines around blocks.
    from corpus_fixture import CORPUS_BLOCKS

    dirty = ["\n\n  " + CORPUS_BLOCKS[0].replace("\n", "\r\n") + "\r\n\r\n", CORPUS_BLOCKS[1], CORPUS_BLOCKS[2],
             CORPUS_BLOCKS[3], "   \n  "]
    assert _entities(corpus.clean_corpus(blocks_df(spark, dirty))) == EXPECTED_ENTITIES


def test_cleaning_report_counts(spark):
    f = corpus.cleaning_frames(blocks_df(spark))
    got = {r.step: r.n for r in corpus.cleaning_report(f.conflicts, f.majority).collect()}
    assert got == {"surface_conflicts": 1, "concept_conflicts": 1}


def _spans(spark, spans):
    rows = [(1, i, s, e, f"t{i}", "DRUG", "-1") for i, (s, e) in enumerate(spans)]
    return spark.createDataFrame(rows, "block_id bigint, mention_ord int, start int, end int, text string, "
                                       "type string, concept_id string")


def test_overlap_rule_cases(spark):
    cases = [
        ([(0, 4), (3, 9), (8, 20), (20, 22)], [(8, 20), (20, 22)]),
        ([(0, 10), (8, 12), (11, 14)], [(0, 10), (11, 14)]),
        ([(0, 5), (3, 8)], [(0, 5)]),
    ]
    for spans, expected in cases:
        got = sorted((r.start, r.end) for r in cleaning.resolve_overlaps(_spans(spark, spans)).collect())
        assert got == expected


def test_overlap_rule_matches_brute_force_and_is_idempotent(spark):
    import random

    rng = random.Random(7)
    spans = []
    for _ in range(60):
        s = rng.randrange(0, 200)
        spans.append((s, s + rng.randrange(1, 15)))

    def greedy(items):
        kept = []
        for i, (s, e) in sorted(enumerate(items), key=lambda x: (x[1][0], x[0])):
            if kept and s < kept[-1][1][1]:
                if e - s > kept[-1][1][1] - kept[-1][1][0]:
                    kept[-1] = (i, (s, e))
            else:
                kept.append((i, (s, e)))
        return sorted(x[1] for x in kept)

    once = cleaning.resolve_overlaps(_spans(spark, spans))
    got = sorted((r.start, r.end) for r in once.collect())
    assert got == greedy(spans)
    twice = sorted((r.start, r.end) for r in cleaning.resolve_overlaps(once).collect())
    assert twice == got


def test_concept_vote_tie_goes_to_first_seen(spark):
    rows = [(1, 0, 0, 3, "abc", "SYMPTOM", "C9"), (2, 0, 0, 3, "xyz", "DISEASE", "C9")]
    m = spark.createDataFrame(rows, "block_id bigint, mention_ord int, start int, end int, text string, "
                                    "type string, concept_id string")
    assert [r.winner for r in cleaning.concept_majority(m).collect()] == ["SYMPTOM"]


def test_type_map_uses_first_code_untrimmed(spark):
    df = spark.createDataFrame([("T116,T121",), (" T047",), ("",), ("T184",)], "codes string")
    got = [r.t for r in df.select(cleaning.type_map_column(F.col("codes")).alias("t")).collect()]
    assert got == ["GENE_PROTEIN", "MISC", "MISC", "SYMPTOM"]
