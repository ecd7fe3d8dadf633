"""Content-addressed WARC archive.

Payload bytes are stored once under their SHA-256 digest; the exact header block of
every record is stored apart. Reading joins the two again and gives the original
records. Both parts are Parquet tables in one folder: ``headers`` and ``payloads``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: Column) -> Column:
    """SHA-1 as upper-case base32, 40 bits at a time."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    """A header line; nothing for null. Line ends inside a value are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(END)), F.lit(""))


def write_archive(pages: DataFrame, path: str, record_id: str = "page_id", uri: str = "url", payload: str = "html",
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to the new folder ``path``.

    ``payload`` is text (stored as UTF-8) or binary; null counts as empty. Of records
    with equal payloads the one with the largest id is a ``response``, the others are
    ``revisit`` records that refer to it. Every row makes a record: rows that repeat the
    largest id are all responses. A row without an id is a response only if no row with
    its payload has one. A null id or URI leaves its header line out.
    """
    rows = pages.select(F.col(record_id).alias("id"), F.col(uri).alias("uri"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    slim = rows.select("id", "uri", F.sha2("payload", 256).alias("digest"), sha1_base32(F.col("payload")).alias("sha1"),
                       F.octet_length("payload").alias("size"))
    original = slim.groupBy("digest").agg(F.max("id").alias("original"))
    records = slim.join(original, "digest")
    revisit = ~F.col("id").eqNullSafe(F.col("original"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"), _field("Content-Length", F.col("size")), F.lit(END))
    header = F.concat(
        F.lit(f"WARC/1.1{END}"), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:record:"), F.col("id").cast("string"), F.lit(">"))), _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("uri")), _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:record:"), F.col("original").cast("string"), F.lit(">")))),
        _field("WARC-Profile", F.when(revisit, PROFILE)), _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))), F.lit(END), http)
    records.select(header.cast("binary").alias("header"), F.col("digest").alias("payload_key")).write.parquet(f"{path}/headers")
    # Only the originals' rows keep their payload; a repeated row is dropped next to its twin.
    # A missing id adds nothing to the slot, so rows without one are found as well.
    keys = original.select(F.concat_ws(":", "digest", "original").alias("slot"))
    twin = F.row_number().over(Window.partitionBy("slot").orderBy("slot"))
    (rows.select(F.concat_ws(":", F.sha2("payload", 256), "id").alias("slot"), F.sha2("payload", 256).alias("payload_key"), "payload")
     .join(keys, "slot", "left_semi").withColumn("twin", twin).where("twin = 1").select("payload_key", "payload").write.parquet(f"{path}/payloads"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive with its parsed header and full payload.

    ``record`` holds the exact WARC record; a revisit's own record ends after its HTTP
    header, but ``payload`` is that of the record it refers to. A payload whose bytes
    don't match the digest it is stored under fails the job.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("payload_key"), F.col("payload_key")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_key"))).cast("string"))
    payloads = payloads.select(sound.alias("payload_key"), "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
                               sha1_base32(F.col("payload")).alias("payload_digest"))
    text = F.col("header").cast("string")

    def value(name: str) -> Column:
        return F.nullif(F.regexp_extract(text, rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))

    headers = spark.read.parquet(f"{path}/headers").select(
        "header", "payload_key", value("WARC-Type").alias("record_type"), value("WARC-Target-URI").alias("uri"),
        F.regexp_extract(value("WARC-Record-ID"), "<urn:record:(.*)>", 1).alias("record_id"),
        F.regexp_extract(value("WARC-Refers-To"), "<urn:record:(.*)>", 1).alias("refers_to"))
    own = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(payloads, "payload_key").withColumn("record", F.concat("header", own, F.lit(b"\r\n\r\n")))
