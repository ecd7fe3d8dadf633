"""Checks over the sf0.001 tables against brute-force Python versions."""

import os

from spanlens.functions.text import tokenize_text
from spanlens.operators import matching
from spanlens.sources import pubtator
from spanlens.sources.dictionary import dictionary_load


def _root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_dictionary_match_equals_brute_force(spark, data_root):
    root = _root(data_root)
    docs = pubtator.pubtator_documents(pubtator.read_blocks(spark, f"{root}/pubtator_blocks.parquet"))
    terms = dictionary_load(spark.read.parquet(f"{root}/dictionary_lines.parquet"))
    got = {(r.block_id, r.start, r.end, r.text) for r in matching.dictionary_match(docs, terms).collect()}
    term_set = {r.term for r in terms.collect()}
    max_n = max(len(t.split(" ")) for t in term_set)
    expected = set()
    for d in docs.collect():
        toks, starts, ends = tokenize_text(d.text)
        low = [t.lower() for t in toks]
        for i in range(len(toks)):
            for n in range(1, max_n + 1):
                if i + n <= len(toks) and " ".join(low[i:i + n]) in term_set:
                    expected.add((d.block_id, starts[i], ends[i + n - 1], d.text[starts[i]:ends[i + n - 1]]))
    assert got == expected and len(got) > 0


def test_mentions_parse_like_python(spark, data_root):
    root = _root(data_root)
    blocks = pubtator.read_blocks(spark, f"{root}/pubtator_blocks.parquet")
    got = {(r.block_id, r.mention_ord, r.start, r.end, r.text) for r in pubtator.pubtator_mentions(blocks).collect()}
    expected = set()
    for b in blocks.collect():
        lines = b.block.replace("\r\n", "\n").strip().split("\n")
        if len(lines) < 2:
            continue
        for k, line in enumerate(lines[2:]):
            f = line.split("\t")
            if len(f) != 6:
                continue
            try:
                s, e = int(f[1].strip(" ")), int(f[2].strip(" "))
            except ValueError:
                continue
            expected.add((b.block_id, k, s, e, f[3]))
    assert got == expected


def test_matching_by_join_finds_the_same(spark, data_root, monkeypatch):
    root = _root(data_root)
    docs = pubtator.pubtator_documents(pubtator.read_blocks(spark, f"{root}/pubtator_blocks.parquet")).limit(300).cache()
    docs = docs.union(docs.limit(5))
    terms = dictionary_load(spark.read.parquet(f"{root}/dictionary_lines.parquet"))
    in_rows = sorted(map(tuple, matching.dictionary_match(docs, terms).collect()))
    monkeypatch.setattr(matching, "prepared_terms", lambda terms: None)
    assert sorted(map(tuple, matching.dictionary_match(docs, terms).collect())) == in_rows and in_rows


def test_redelivered_articles_repeat_their_matches(spark):
    terms = dictionary_load(spark.createDataFrame([("heart",), ("Heart rate",)], "line string"))
    rows = [(0, i, p, t, a) for i, (p, t, a) in enumerate([("1", "Heart rate", None), ("1", "Heart rate", None), ("1", "a heart", None), (None, None, "heart"), ("2", "x", "y")])]
    decoded = spark.createDataFrame(rows, "partition int, offset long, pmid string, title string, abstract string")
    at = "2025-06-02 00:00:00"
    counted = sorted(map(str, matching.delivered_entities(decoded, terms, at).collect()))
    assert counted == sorted(map(str, matching.entities_per_article(matching.stamp_archive_rows(matching.flatten_entities(decoded, terms), at)).collect()))
    lists = {r.title: [e.text for e in r.extracted_entities] for r in matching.delivered_entities(decoded, terms, at).collect()}
    assert lists == {"Heart rate": ["Heart", "Heart", "Heart rate", "Heart rate"], "a heart": ["heart"], None: ["heart"]}


def test_raw_text_is_split_over_tasks_in_file_order(spark, tmp_path):
    blocks = [f"{i}|t|Title {i}\n{i}|a|Abstract of {'long ' * (i % 7)}text\n{i}\t0\t5\tTitle\tT047\tC0000001" for i in range(300)]
    (tmp_path / "a.txt").write_bytes("\n\n".join(blocks[:200]).encode())
    (tmp_path / "b.txt").write_bytes(("\r\n \r\n\r\n" + "\n\n\n".join(blocks[200:]).replace("\n", "\r\n")).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = pubtator.read_pubtator_text(spark, str(tmp_path)).orderBy("block_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.block for r in rows] == blocks
    assert len({r.block_id for r in rows}) == 300 and [r.file_name for r in rows] == ["a.txt"] * 200 + ["b.txt"] * 100


def test_matches_of_an_article_stay_in_its_row(spark):
    terms = spark.createDataFrame([("heart", 1, "ENTITY"), ("heart failure", 2, "ENTITY")], "term string, n_tokens int, type string")
    decoded = spark.createDataFrame([(0, i, "1", "Heart failure", "of the heart") for i in range(2)] + [(0, 2, "2", "None", "here")],
                                    "partition int, offset long, pmid string, title string, abstract string")
    at = "2024-01-01 00:00:00"
    nested, flat = matching.article_matches(decoded, terms), matching.flatten_entities(decoded, terms)
    assert (nested.count(), flat.count()) == (2, 6)
    lists = [matching.entities_per_article(matching.stamp_archive_rows(rows, at)).collect() for rows in (nested, flat)]
    assert lists[0] == lists[1] == matching.delivered_entities(decoded, terms, at).collect()
    assert [e.text for e in lists[0][0].extracted_entities] == ["Heart"] * 2 + ["Heart failure"] * 2 + ["heart"] * 2
