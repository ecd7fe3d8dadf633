"""Article messages: what counts as a JSON object, the latest version, and lists per micro-batch."""

import datetime
import os

from spanlens.operators import matching, subwords
from spanlens.sources import messages
from spanlens.sources.dictionary import dictionary_load


def envelopes(spark, values, keys=None):
    at = datetime.datetime(2025, 6, 2)
    rows = [(None if k is None else k.encode(), None if v is None else v.encode(), "t", 0, i, at, 0) for i, (k, v) in enumerate(zip(keys or ["1"] * len(values), values))]
    return spark.createDataFrame(rows, messages.ENVELOPE_SCHEMA)


def test_only_one_complete_json_object_is_decoded(spark):
    # Deliberately malformed values are made up for the test.
    cases = [('{"title":"a"} {"title":"b"}', None), ('{"title":"a"}}', None), ("{'title':'a'}", None), ('{"title":"a"}\n', "a"), ('\t {"title":"a","x":[1]} ', "a"),
             ('{"title":"a"', None), ("", None), (None, None), ('[{"title":"a"}]', None), ('{"title":"a"},{"title":"b"}', None), ('{"title":"\\u00e9 \\"}"}', 'é "}')]
    rows = messages.decode_articles(envelopes(spark, [c[0] for c in cases])).orderBy("offset").collect()
    assert [r["title"] for r in rows] == [c[1] for c in cases]


def test_latest_version_replaces_the_earlier_one_whole(spark):
    values = ['{"title":"old heart","abstract":"heart"}', '{"title":"new heart"}', "{}", '{"title":"none"}', '{"title":"x"}']
    terms = dictionary_load(spark.createDataFrame([(1, "Heart")], "line_no int, line string"))
    source = envelopes(spark, values, ["1", "1", "1", "2", None])
    rows = {r["pmid"]: r for r in matching.entity_index(messages.latest_articles(source.union(source)), terms).collect()}
    assert {k: (r["title"], r["abstract"], [(e["text"], e["start"], e["end"]) for e in r["extracted_entities"]]) for k, r in rows.items()} == {
        "1": ("new heart", None, [("heart", 4, 9)]), "2": ("none", None, [])}


def test_encoding_without_labels_takes_any_tag(spark):
    examples = spark.createDataFrame([(1, ["a"], ["B-UNSEEN"])], "block_id long, tokens array<string>, ner_tags array<string>")
    vocab = spark.createDataFrame([(0, "[PAD]"), (1, "[UNK]"), (2, "[CLS]"), (3, "[SEP]"), (4, "a")], "piece_id int, piece string")
    rows = subwords.subword_positions(subwords.encode_examples(examples, vocab, None)).orderBy("piece_idx").collect()
    assert [r["piece_id"] for r in rows] == [2, 4, 3]
