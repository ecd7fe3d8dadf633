"""PubTator corpus ingest: blocks to documents and raw mention rows.

A block is one blank-line-separated record of a PubTator text file: a ``PMID|t|title``
line, a ``PMID|a|abstract`` line, then tab-separated annotation lines
``PMID, start, end, mention, codes, concept``. Offsets index ``title + " " + abstract``.

Blocks are independent, so ingest is row-local: no shuffle, one pass over the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from spanlens.functions.text import strip_white

BLOCKS_SCHEMA = T.StructType([
    T.StructField("block_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("block", T.StringType(), False),
])

_INT_FIELD = r"^\s*[+-]?[0-9]+\s*$"


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus stored as a block table (block_id, file_name, block) in Parquet."""
    return spark.read.schema(BLOCKS_SCHEMA).parquet(path)


def read_pubtator_text(spark: SparkSession, path: str) -> DataFrame:
    """Read raw PubTator text files, with LF or CR LF line ends, into the block table.

    Large files are read in splits by many tasks; a block that crosses splits is put
    together again. block_id follows corpus order, files by path and blocks by
    position, and may skip numbers where blank lines follow each other.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    ).withColumn("blank", F.col("line").rlike(r"\A[ \t]*\z"))
    # The block number counts the blank lines and file starts so far: in earlier splits (one row each), then in this one.
    breaks = F.sum(F.col("blank").cast("long"))
    splits = lines.groupBy("file_path", "split").agg(breaks.alias("n"))
    order = Window.orderBy("file_path", "split")
    starts = F.sum((F.col("split") == 0).cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    earlier = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = splits.select("file_path", "split", (starts + earlier).alias("first"))
    numbered = lines.withColumn("n", breaks.over(Window.partitionBy("file_path", "split").orderBy("line_no")))
    blocks = (
        numbered.where("not blank").join(splits, ["file_path", "split"])
        .groupBy("file_path", (F.col("first") + F.col("n")).alias("block_id"))
        .agg(F.array_sort(F.collect_list(F.struct("split", "line_no", "line"))).alias("lines"))
    )
    return blocks.select(
        "block_id",
        F.regexp_extract("file_path", r"([^/]+)$", 1).alias("file_name"),
        F.array_join("lines.line", "\n").alias("block"),
    ).filter(F.length(strip_white(F.col("block"))) > 0)


def block_lines(blocks: DataFrame) -> DataFrame:
    """(block_id, lines) for blocks with at least two lines after CR LF folding and stripping."""
    lines = F.split(strip_white(F.regexp_replace(F.col("block"), "\r\n", "\n")), "\n", -1)
    return (
        blocks.select("block_id", lines.alias("lines"))
        .filter(F.size("lines") >= 2)
    )


def _documents_from_lines(lines: DataFrame) -> DataFrame:
    first = F.col("lines")[0]
    second = F.col("lines")[1]
    t_at = F.instr(first, "|t|")
    a_at = F.instr(second, "|a|")
    pmid = F.when(t_at > 0, F.substring_index(first, "|t|", 1)).otherwise(first)
    title = F.when(t_at > 0, F.expr("substring(lines[0], instr(lines[0], '|t|') + 3)")).otherwise(F.lit(""))
    abstract = F.when(a_at > 0, F.expr("substring(lines[1], instr(lines[1], '|a|') + 3)")).otherwise(F.lit(""))
    return lines.select(
        "block_id",
        pmid.alias("pmid"),
        title.alias("title"),
        abstract.alias("abstract"),
    ).withColumn("text", F.concat(F.col("title"), F.lit(" "), F.col("abstract")))


def pubtator_documents(blocks: DataFrame) -> DataFrame:
    """One document per block with two or more lines: block_id, pmid, title, abstract, text."""
    return _documents_from_lines(block_lines(blocks))


def pubtator_mentions(blocks: DataFrame) -> DataFrame:
    """Raw annotation rows: block_id, mention_ord, start, end, text, codes, concept_id.

    Lines from the third on are candidates; a line is kept when it has exactly six
    tab-separated fields and integer offsets. mention_ord counts lines from the third,
    so skipped lines leave gaps and file order is kept.
    """
    lines = block_lines(blocks)
    cand = lines.filter(F.size("lines") > 2).select(
        "block_id",
        F.posexplode(F.expr("slice(lines, 3, size(lines) - 2)")).alias("mention_ord", "line"),
    )
    fields = F.split(F.col("line"), "\t", -1)
    parsed = cand.select("block_id", "mention_ord", fields.alias("f")).filter(F.size("f") == 6)
    ok = F.col("f")[1].rlike(_INT_FIELD) & F.col("f")[2].rlike(_INT_FIELD)
    start = F.expr("try_cast(trim(f[1]) as int)")
    end = F.expr("try_cast(trim(f[2]) as int)")
    return (
        parsed.filter(ok)
        .select(
            "block_id",
            F.col("mention_ord").cast("int").alias("mention_ord"),
            start.alias("start"),
            end.alias("end"),
            F.col("f")[3].alias("text"),
            F.col("f")[4].alias("codes"),
            F.col("f")[5].alias("concept_id"),
        )
        .filter(F.col("start").isNotNull() & F.col("end").isNotNull())
    )


# Reference SQL (DuckDB) for block parsing, over pubtator_blocks as a view.
PUBTATOR_DOCUMENTS_SQL = r"""
WITH b AS (
  SELECT block_id, string_split(regexp_replace(replace(block, chr(13) || chr(10), chr(10)),
                                               '^\s+|\s+$', '', 'g'), chr(10)) AS lines
  FROM pubtator_blocks),
k AS (SELECT block_id, lines[1] AS l1, lines[2] AS l2 FROM b WHERE len(lines) >= 2),
d AS (
  SELECT block_id,
         CASE WHEN instr(l1, '|t|') > 0 THEN substr(l1, 1, instr(l1, '|t|') - 1) ELSE l1 END AS pmid,
         CASE WHEN instr(l1, '|t|') > 0 THEN substr(l1, instr(l1, '|t|') + 3) ELSE '' END AS title,
         CASE WHEN instr(l2, '|a|') > 0 THEN substr(l2, instr(l2, '|a|') + 3) ELSE '' END AS abstract
  FROM k)
SELECT block_id, pmid, title, abstract, title || ' ' || abstract AS text FROM d
"""
