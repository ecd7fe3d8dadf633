"""Message envelopes: decoding article messages and publishing corpus records.

An envelope has the schema a message-broker source delivers: key and value as
bytes, topic, partition, offset, timestamp, timestampType. Where no broker is
configured, a topic is a folder of Parquet files with that schema; a publisher
reports success only after Spark has committed the write job, so every message
is durable when the call returns. With ``bootstrap_servers`` the same rows go to
a topic through Spark's broker sink with ``acks=all`` (the connector must be on
the classpath).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

ARTICLE_PAYLOAD = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("abstract", T.StringType()),
])


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic folder (or table) of envelopes with the declared schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def article_columns() -> list[Column]:
    """pmid (from the key), title and abstract (from the JSON value) of an envelope.

    The value has to be one complete JSON object. It is parsed as the only element of
    an array, since a lone object's parser ignores whatever follows the object.
    """
    body = F.btrim(F.col("value").cast("string"), F.lit(" \t\n\r"))
    body = F.when(body.startswith("{") & body.endswith("}"), F.concat(F.lit("["), body, F.lit("]")))
    payload = F.from_json(body, T.ArrayType(ARTICLE_PAYLOAD), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    payload = F.when(F.size(payload) == 1, payload[0])
    return [F.col("key").cast("string").alias("pmid"), payload["title"].alias("title"), payload["abstract"].alias("abstract")]


def decode_articles(envelopes: DataFrame) -> DataFrame:
    """partition, offset, pmid (from the key), title and abstract (from the JSON value).

    A null, empty or malformed value gives null title and abstract but keeps its row.
    The JSON's own pmid is ignored.
    """
    return envelopes.select("partition", "offset", *article_columns())


def latest_articles(envelopes: DataFrame) -> DataFrame:
    """The latest message of each pmid; messages without pmid, or with neither title nor abstract, don't count."""
    order = F.struct("timestamp", "offset", "partition", "topic")
    articles = envelopes.select(order.alias("at"), *article_columns())
    articles = articles.where("pmid is not null and (title is not null or abstract is not null)")
    return articles.groupBy("pmid").agg(F.max_by(F.struct("title", "abstract"), "at").alias("last")).select("pmid", "last.title", "last.abstract")


def _publish(messages: DataFrame, sink: str, topic: str | None, bootstrap_servers: str | None) -> None:
    if bootstrap_servers:
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("kafka.acks", "all")
         .option("topic", topic or sink)
         .save())
    else:
        messages.write.mode("append").parquet(sink)


def article_messages(documents: DataFrame) -> DataFrame:
    """Keyed article messages: key = pmid bytes, value = JSON {pmid, title, abstract}."""
    value = F.to_json(F.struct("pmid", "title", "abstract"))
    return documents.select(
        F.encode(F.col("pmid"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def publish_articles(documents: DataFrame, sink: str, topic: str = "article-abstracts",
                     bootstrap_servers: str | None = None) -> None:
    """Publish one keyed message per document to a topic or message folder."""
    _publish(article_messages(documents), sink, topic, bootstrap_servers)


def document_messages(texts: DataFrame) -> DataFrame:
    """Unkeyed messages with value JSON {doc_id, text}; a null text is written as JSON null."""
    value = F.to_json(F.struct("doc_id", "text"), {"ignoreNullFields": "false"})
    return texts.select(
        "doc_id",
        F.lit(None).cast("binary").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def publish_documents(texts: DataFrame, sink: str, topic: str = "documents",
                      bootstrap_servers: str | None = None) -> None:
    """Publish one unkeyed message per text row to a topic or message folder."""
    _publish(document_messages(texts), sink, topic, bootstrap_servers)
