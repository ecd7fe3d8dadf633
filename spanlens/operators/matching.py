"""Dictionary matching and article enrichment.

A dictionary of up to ``TASK_TERMS`` terms is sent to the tasks once and matched
inside each row, so only hits leave the row and nothing is shuffled; the same plan
runs on a batch table and on a stream. A larger dictionary stays distributed. On a
table the n-grams of every distinct text are joined with the terms. On a stream a bit
filter of fixed size, made from the terms' checksums, first drops the n-grams that are
no terms inside the row, and a join with the terms settles the few that are left.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlens.functions.arrays import row_function
from spanlens.functions.text import assemble_text, token_arrays, tokenize_text

TASK_TERMS = 500_000
FILTER_BITS = 1 << 28
TERM_COPIES = 32

FOUND_TYPE = "array<struct<start:int,end:int,term:string,type:string>>"
MATCH_TYPE = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
])


def prepared_terms(terms: DataFrame, limit: int | None = None) -> Callable[[Column], Column] | None:
    """A function from a text column to its matches, or None for a dictionary above ``limit`` (``TASK_TERMS``) terms.

    Reads the dictionary once; callers reuse the result for every batch or micro-batch.
    """
    limit = TASK_TERMS if limit is None else limit
    rows = terms.select("term", "n_tokens", "type").limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    types = {r.term: r.type for r in rows}
    lengths: dict[str, set[int]] = {}
    for r in rows:
        lengths.setdefault(r.term.split(" ")[0], set()).add(r.n_tokens)
    shared = terms.sparkSession.sparkContext.broadcast((types, lengths))

    def found(texts: pa.Array) -> pa.Array:
        types, lengths = shared.value
        ends_at, start, end, term = [0], [], [], []
        for text in texts.to_pylist():
            tokens, starts, ends = tokenize_text(text)
            tokens = [t.lower() for t in tokens]
            for i, token in enumerate(tokens):
                for n in lengths.get(token, ()):
                    phrase = " ".join(tokens[i:i + n])
                    if i + n <= len(tokens) and phrase in types:
                        start.append(starts[i])
                        end.append(ends[i + n - 1])
                        term.append(phrase)
            ends_at.append(len(start))
        matches = pa.StructArray.from_arrays(
            [pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(term, pa.string()), pa.array([types[t] for t in term], pa.string())],
            names=["start", "end", "term", "type"])
        return pa.ListArray.from_arrays(pa.array(ends_at, pa.int32()), matches)

    # Non-deterministic only so that the optimizer never copies the call: each text is matched once.
    return row_function(found, FOUND_TYPE).asNondeterministic()


def _joined_matches(docs: DataFrame, terms: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with their matches as ``_found``, by a join of n-grams with the terms.

    Only n-grams and offsets of distinct texts are shuffled. Each term is there
    ``TERM_COPIES`` times, so a frequent one is spread over as many tasks.
    """
    lengths = [r.n_tokens for r in terms.select("n_tokens").distinct().collect()]
    docs = docs.withColumn("_text_id", F.sha2(F.col(text_col), 256))
    tokens = docs.select("_text_id", text_col).dropDuplicates(["_text_id"]).select("_text_id", token_arrays(F.col(text_col)).alias("t")).select(
        "_text_id", F.transform("t.token", lambda t: F.lower(t)).alias("low"), F.col("t.start").alias("starts"), F.col("t.end").alias("ends"))
    grams = tokens.select("*", F.posexplode("starts").alias("i", "start")).select(
        "_text_id", "start", F.explode(F.array(*[
            F.when(F.col("i") + n <= F.size("low"), F.struct(F.array_join(F.slice("low", F.col("i") + 1, n), " ").alias("term"), F.get("ends", F.col("i") + (n - 1)).alias("end")))
            for n in lengths])).alias("gram")).where("gram is not null")
    grams = grams.select("_text_id", "start", "gram.end", "gram.term", F.pmod(F.xxhash64("_text_id"), F.lit(TERM_COPIES)).alias("copy"))
    copies = terms.select("term", "type", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(TERM_COPIES - 1).cast("long"))).alias("copy"))
    found = grams.join(copies, ["term", "copy"]).groupBy("_text_id").agg(F.collect_list(F.struct("start", "end", "term", "type")).alias("_found"))
    return docs.join(found, "_text_id").drop("_text_id")


def _likely_terms(terms: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to its n-grams that pass the bit filter of the terms."""
    lengths = sorted(r.n_tokens for r in terms.select("n_tokens").distinct().collect())
    bit = (F.crc32(F.encode("term", "UTF-8")) % FILTER_BITS).alias("bit")
    # One row for each used group of 64 bits, so the size of the filter bounds what is collected.
    words = terms.select(bit).groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("mask")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["mask"]
    shared = terms.sparkSession.sparkContext.broadcast(bits.tobytes())

    def found(texts: pa.Array) -> pa.Array:
        used, rows = shared.value, []
        for text in texts.to_pylist():
            tokens, starts, ends = tokenize_text(text)
            tokens = [t.lower() for t in tokens]
            rows.append([])
            for n in lengths:
                for i in range(len(tokens) - n + 1):
                    phrase = " ".join(tokens[i:i + n])
                    place = crc32(phrase.encode()) % FILTER_BITS
                    if used[place >> 3] >> (place & 7) & 1:
                        rows[-1].append({"start": starts[i], "end": ends[i + n - 1], "term": phrase, "match_text": text[starts[i]:ends[i + n - 1]]})
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("term", pa.string()), ("match_text", pa.string())])))

    return row_function(found, "array<struct<start:int,end:int,term:string,match_text:string>>").asNondeterministic()


def match_lists(docs: DataFrame, terms: DataFrame, keys: list[str], text_col: str = "text",
                prepared: Callable[[Column], Column] | None = None) -> DataFrame:
    """``keys`` and the matches of each text as one list, ``found``, with the columns of ``match_dictionary``.

    Texts without a match may be missing. On a stream with a dictionary too large for the
    tasks every match comes in a list of its own.
    """
    matcher = prepared or prepared_terms(terms)
    docs = docs.select(*keys, F.col(text_col).alias("_text"))
    if matcher is not None:
        found = docs.withColumn("_found", matcher(F.col("_text")))
    elif docs.isStreaming:
        likely = docs.select(*keys, _likely_terms(terms)(F.col("_text")).alias("_found")).select(*keys, F.inline("_found"))
        matches = likely.join(terms.select("term", F.col("type").alias("match_type")), "term")
        return matches.select(*keys, F.array(F.struct("start", "end", "match_text", "match_type", "term")).alias("found"))
    else:
        found = _joined_matches(docs, terms, "_text")
    # Texts are cut inside the row, so the rows of single matches don't carry them.
    cut = F.transform("_found", lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.substring(F.col("_text"), m["start"] + 1, m["end"] - m["start"]).alias("match_text"),
        m["type"].alias("match_type"), m["term"].alias("term")))
    return found.select(*keys, cut.alias("found"))


def match_dictionary(docs: DataFrame, terms: DataFrame, keys: list[str], text_col: str = "text",
                     prepared: Callable[[Column], Column] | None = None) -> DataFrame:
    """Every whole-token, case-insensitive occurrence of a term.

    Returns ``keys`` plus start, end (code points), match_text (original case),
    match_type and the term. Overlapping and nested occurrences are all kept.
    """
    return match_lists(docs, terms, keys, text_col, prepared).select(*keys, F.inline("found"))


def dictionary_match(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Matches in corpus documents: block_id, start, end, text, type."""
    m = match_dictionary(documents.select("block_id", "text"), terms, ["block_id"])
    return m.select("block_id", "start", "end", F.col("match_text").alias("text"), F.col("match_type").alias("type"))


def assemble_articles(decoded: DataFrame) -> DataFrame:
    """Decoded articles with the text matching runs on."""
    return decoded.withColumn("text", assemble_text(F.col("title"), F.col("abstract")))


def flatten_entities(decoded: DataFrame, terms: DataFrame, prepared=None) -> DataFrame:
    """One row per match per article row; articles without a match vanish."""
    keys = ["partition", "offset", "pmid", "title", "abstract"]
    m = match_dictionary(assemble_articles(decoded), terms, keys, prepared=prepared)
    return m.select(
        *keys,
        F.col("match_text").alias("entity_text"),
        F.col("match_type").alias("entity_type"),
        F.struct(F.col("match_text").alias("text"), F.col("match_type").alias("type"),
                 F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end")).alias("entity"),
    )


def article_matches(decoded: DataFrame, terms: DataFrame, prepared=None) -> DataFrame:
    """The rows of ``flatten_entities`` with the matches of an article row as one list, ``entities``.

    Title and abstract are there once for each article row instead of once for each match.
    """
    keys = ["partition", "offset", "pmid", "title", "abstract"]
    entities = F.transform("found", lambda m: F.struct(m["match_text"].alias("text"), m["match_type"].alias("type"), m["start"].alias("start"), m["end"].alias("end")))
    return match_lists(assemble_articles(decoded), terms, keys, prepared=prepared).where(F.size("found") > 0).select(*keys, entities.alias("entities"))


def utc_date_string(ts, spark) -> "F.Column":
    """The UTC calendar date of a timestamp as yyyy-MM-dd, whatever the session zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(ts, zone), "yyyy-MM-dd")


def stamp_archive_rows(flat: DataFrame, ts=None) -> DataFrame:
    """Add the processing ``timestamp`` (one value per batch, or an injected one) and its UTC date."""
    stamp = F.current_timestamp() if ts is None else F.lit(ts).cast("timestamp")
    out = flat.withColumn("timestamp", stamp)
    return out.withColumn("date_part", utc_date_string(F.col("timestamp"), flat.sparkSession))


def entities_per_article(stamped: DataFrame) -> DataFrame:
    """Per (pmid, title, abstract): every match of every delivery, in (start, end) order,
    and the latest stamp.

    Takes stamped rows of ``article_matches``, or of ``flatten_entities``. The latter carry
    title and abstract with every match, so they take far more room on the way to their group.
    """
    lists = F.col("entities") if "entities" in stamped.columns else F.array("entity")
    rows = stamped.select("pmid", "title", "abstract", "timestamp", F.transform(lists, lambda m: F.struct(
        m["start"].alias("s"), m["end"].alias("e"), m["text"].alias("text"), m["type"].alias("type"))).alias("ents"))
    grouped = rows.groupBy("pmid", "title", "abstract").agg(
        F.array_sort(F.flatten(F.collect_list("ents"))).alias("ents"), F.max("timestamp").alias("timestamp"))
    return grouped.select(
        "pmid", "title", "abstract",
        F.transform("ents", lambda x: F.struct(x["text"].alias("text"), x["type"].alias("type"))).alias("extracted_entities"),
        "timestamp",
    )


def delivered_entities(decoded: DataFrame, terms: DataFrame, ts=None) -> DataFrame:
    """The rows of ``entities_per_article`` for a batch of decoded articles.

    Deliveries of an article are counted first, so its text is matched once and only
    its list repeats each match for every delivery.
    """
    articles = decoded.groupBy("pmid", "title", "abstract").agg(F.count(F.lit(1)).cast("int").alias("deliveries"))
    keys = ["pmid", "title", "abstract", "deliveries"]
    found = match_lists(assemble_articles(articles), terms, keys).where(F.size("found") > 0)
    lists = found.select(*keys, F.array_sort("found").alias("ents"))
    repeated = F.flatten(F.transform("ents", lambda m: F.array_repeat(
        F.struct(m["match_text"].alias("text"), m["match_type"].alias("type")), F.col("deliveries"))))
    stamp = F.current_timestamp() if ts is None else F.lit(ts).cast("timestamp")
    return lists.select("pmid", "title", "abstract", repeated.alias("extracted_entities"), stamp.alias("timestamp"))


def entity_index(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Articles (unique pmid, title, abstract) with their dictionary matches as one list, empty without a match."""
    found = match_dictionary(assemble_articles(articles), terms, ["pmid"]).groupBy("pmid").agg(F.collect_list(F.struct(
        F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"),
        F.col("match_text").alias("text"), F.col("match_type").alias("type"))).alias("found"))
    entities = F.transform(F.array_sort(F.coalesce("found", F.array())), lambda m: F.struct(m["text"].alias("text"), m["type"].alias("type"), m["start"].alias("start"), m["end"].alias("end")))
    return articles.join(found, "pmid", "left").select("pmid", "title", "abstract", entities.alias("extracted_entities"))


def encode_enriched(per_article: DataFrame) -> DataFrame:
    """Keyed JSON messages: key = pmid bytes, value = JSON of all five columns, nulls left out."""
    value = F.to_json(F.struct("pmid", "title", "abstract", "extracted_entities", "timestamp"))
    return per_article.select(
        F.encode(F.col("pmid"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def term_counts(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Per dictionary term found in the corpus: occurrences and number of documents."""
    return (match_dictionary(documents, terms, ["block_id"]).groupBy("term")
            .agg(F.count(F.lit(1)).alias("n_matches"), F.countDistinct("block_id").alias("n_documents"))
            .join(terms.select("term", "n_tokens"), "term")
            .select("term", "n_tokens", "n_matches", "n_documents"))
