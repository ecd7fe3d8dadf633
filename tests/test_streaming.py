"""The enrichment stream over a topic folder gives the batch results."""

import os
import tempfile

from pyspark.sql import functions as F
from spanlens.session import side_by_side
from spanlens.sources import messages
from spanlens.sources.dictionary import dictionary_load

def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple("" if v is None else str(v) for v in t))


FLAT = ["partition", "offset", "pmid", "title", "abstract", "entity_text", "entity_type", "entity"]


def _inputs(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    env = messages.read_envelopes(spark, f"{root}/article_messages.parquet")
    terms = dictionary_load(spark.read.parquet(f"{root}/dictionary_lines.parquet"))
    return env, terms


def test_more_folders_than_writers_lose_no_row(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        own = side_by_side(spark, folders=2)
        assert own.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    out = tempfile.mkdtemp(prefix="spanlens-test-") + "/out"
    own.range(1000).withColumn("kind", F.col("id") % 7).write.partitionBy("kind").parquet(out)
    assert {(r.id, r.kind) for r in spark.read.parquet(out).collect()} == {(i, i % 7) for i in range(1000)}
