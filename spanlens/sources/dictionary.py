"""Phrase dictionaries: one phrase per line, matched case-insensitively by whole tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlens.functions import rules
from spanlens.functions.text import token_arrays


def dictionary_load(lines: DataFrame, entity_type: str = rules.DICTIONARY_TYPE) -> DataFrame:
    """Distinct terms (lowercased tokens joined by one space) with n_tokens and a constant type.

    ``lines`` has a ``line`` column. Lines without any token give nothing.
    """
    toks = token_arrays(F.col("line"))["token"]
    terms = lines.select(F.transform(toks, lambda t: F.lower(t)).alias("toks")).filter(F.size("toks") > 0)
    return (
        terms.select(F.array_join("toks", " ").alias("term"), F.size("toks").cast("int").alias("n_tokens"))
        .dropDuplicates(["term"])
        .select("term", "n_tokens", F.lit(entity_type).alias("type"))
    )


def read_dictionary_text(spark: SparkSession, path: str, entity_type: str = rules.DICTIONARY_TYPE) -> DataFrame:
    """Load a plain-text dictionary file (one phrase per line)."""
    return dictionary_load(spark.read.text(path).select(F.col("value").alias("line")), entity_type)


# Reference SQL (DuckDB) for dictionary loading, over dictionary_lines as a view.
DICTIONARY_LOAD_SQL = r"""
SELECT DISTINCT array_to_string(list_transform(t, lambda x: lower(x)), ' ') AS term,
       CAST(len(t) AS INTEGER) AS n_tokens, 'ENTITY' AS type
FROM (SELECT regexp_extract_all(line, '[\pL\pM\pN]+|[^ \t\r\n]') AS t FROM dictionary_lines)
WHERE len(t) > 0
"""
