"""License scanning by canonical digest.

Two texts that say the same licence differ in case, punctuation, line breaks,
copyright statements and a few spellings. These are normalised away, and the digest
of the whole remaining text is looked up among the digests of known licences. The
folder ``licenses`` holds these: full texts, and notices by which a work names its licence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000
# Spellings that mean the same, each with the one that stands for all.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "authorised": "authorized", "merchantibility": "merchantability", "noninfringement": "non infringement",
    "whilst": "while", "favour": "favor", "https": "http",
}
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
IDENTIFIER = "SPDX-License-Identifier:"
# A line that says who holds the copyright: with a sign, a year or a name. Wherever its lines break, the wording of a
# licence ("copyright notice", "Copyright License", the list item "(c)") is none.
STATEMENT = (
    r"^[^\p{L}\n]*(?:(?i:copyright)[^\p{L}\n]*(?:\([cC]\)|©|\d{4}|[\[<{(](?i:y|name|full))"
    r"|Copyright:? (?:by |[Tt]he )?(?!(?:Licen[sc]e|Notice|Holder|Owner|Law|Act|Statement|Interest|Disclaimer|Treat|Office|And|Or)\w*\b)\p{Lu}"
    r"|\([cC]\) *(?:(?i:copyright)\b|\d{4})|©|(?i:all rights reserved)[^\p{L}\n]*$)")
# Stands for a copyright statement in a canonical text.
MARK = "\x01"
# Lines that a notice is put together from at most, where other text follows without a blank line.
NOTICE_LINES = 12


def _known() -> dict[str, list[str]]:
    """Notices and texts by SPDX id, from the folder ``licenses``: standard notices first, then the full text in the forms in use."""
    folder, known = files(__package__) / "licenses", defaultdict(list)
    for line in (folder / "notices.tsv").read_text("utf-8").splitlines():
        name, notice = line.split("\t")
        known[name].append(notice)
    for file in sorted(folder.iterdir(), key=lambda f: f.name):
        if file.name.endswith(".txt"):
            known[file.name.removesuffix(".txt")] += text_forms(file.name.removesuffix(".txt"), file.read_text("utf-8"))
    return dict(known)


def text_forms(name: str, text: str) -> list[str]:
    """The forms in which a licence is in use; the last has no title.

    The first paragraph of ``text`` is the title. Instructions for use after the terms
    may be missing, and short licences come with other titles and with bullets for numbers.
    """
    title, _, body = text.partition("\n\n")
    terms, end, _ = body.partition(END_OF_TERMS)
    titles, bodies = [title, ""], [terms, terms + end, body]
    if len(text) < 5000:
        titles = [title, f"{title} ({name})", f"The {title}", f"The {title} ({name})", ""]
        bodies = [re.sub(r"(?m)^\s*\d\. ", "* ", body), body]
    return list(dict.fromkeys(f"{t}\n\n{b}".lstrip("\n") for t in titles for b in bodies))


KNOWN = _known()


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def canonical(text: Column) -> Column:
    """Lower-case words parted by single spaces, in the lines of the text; ``MARK`` stays."""
    text = F.regexp_replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), r"[\r\x0B\f\x85\u2028\u2029]", "\n")
    text = F.lower(F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}\n{MARK}]+", " "))
    text = F.replace(F.replace(text, F.lit(" \n"), F.lit("\n")), F.lit("\n "), F.lit("\n"))
    return _once(text, lambda text: F.trim(
        F.when(reduce(or_, (text.contains(old) for old in SPELLINGS)), _respelled(text)).otherwise(text)))


def _respelled(text: Column) -> Column:
    for old, new in SPELLINGS.items():
        text = F.regexp_replace(text, rf"(?<![^ \n]){old}(?![^ \n])", new)
    return text


def _prepared(text: Column) -> tuple[Column, Column]:
    """``plain``: the canonical text; ``marked``: the same with a mark for each copyright statement, null if there may be none."""
    text = F.replace(text, F.lit(MARK), F.lit(" "))
    marked = F.regexp_replace(text, f"(?m){STATEMENT}.*$", MARK)
    hints = _once(F.lower(text), lambda low: reduce(or_, (low.contains(hint) for hint in ("copyright", "©", "(c)", "all rights reserved"))))
    return canonical(text).alias("plain"), F.when(hints, canonical(marked)).alias("marked")


def _joined(text: Column) -> Column:
    """The text in one line, with the holder's name in the BSD clause on endorsement made the usual one."""
    def usual(text):
        text = F.replace(text, F.lit("copyright owner or contributors"), F.lit("copyright holder or contributors"))
        return F.regexp_replace(text, "neither the name of .{1,200}? nor the names of its contributors",
                                "neither the name of the copyright holder nor the names of its contributors")

    return _once(F.trim(F.regexp_replace(text, "\n+", " ")),
                 lambda text: F.when(text.contains("redistributions of source code"), usual(text)).otherwise(text))


def _wholes(plain: Column, marked: Column) -> Column:
    """The canonical text as it is, without copyright statements, and without what follows them in their paragraphs.

    Some licences have a statement as part of the text; a long statement may go on in the next line.
    """
    wholes = F.when(marked.isNull(), F.array(_joined(plain))).otherwise(F.array(
        _joined(plain), _joined(F.regexp_replace(marked, MARK, "")), _joined(F.regexp_replace(marked, rf"{MARK}(?:\n[^\n]++)*+", ""))))
    return F.array_remove(F.array_distinct(wholes), "")


def _notices(text: Column, plain: Column, marked: Column) -> Column:
    """Every text that may be a notice: lines, paragraphs, runs of lines about a licence, and SPDX identifiers."""
    own = F.coalesce(F.regexp_replace(marked, MARK, ""), plain)
    paragraphs = F.split(own, "\n\n+")
    about = F.filter(paragraphs, lambda p: p.contains("license") & p.contains("\n"))
    runs = F.flatten(F.transform(F.transform(about, lambda p: F.split(F.trim(p), "\n")), _runs))
    whole = F.transform(about, lambda p: F.trim(F.translate(p, "\n", " ")))
    named = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(rf"{IDENTIFIER}([^\r\n]*)")), lambda ids: F.split(ids, r"[^\w.+-]+")))
    named = F.transform(named, lambda name: canonical(F.concat(F.lit(f"{IDENTIFIER} "), name)))
    found = F.array_distinct(F.split(plain, "\n"))
    found = F.when(own.contains("license"), F.array_union(found, F.array_union(whole, runs))).otherwise(found)
    found = F.when(text.contains(IDENTIFIER), F.array_union(found, named)).otherwise(found)
    return F.array_remove(found, "")


def _runs(lines: Column) -> Column:
    """All runs of 2 to ``NOTICE_LINES`` lines."""
    return F.flatten(F.transform(F.sequence(F.lit(1), F.size(lines)), lambda i: F.transform(
        F.sequence(F.lit(2), F.lit(NOTICE_LINES)), lambda n: F.array_join(F.slice(lines, i, n), " "))))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of the licences and notices that come with the library."""
    return spark.createDataFrame([(name, text) for name, texts in KNOWN.items() for text in texts], "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row that is a known licence or has a known notice.

    ``known`` has ``license`` and ``text``. ``license`` is set if the entire document
    is a known text; ``notices`` lists the licences named by entire lines, by whole
    paragraphs or runs of lines in them, and by SPDX identifiers, sorted and distinct;
    both are null or empty otherwise. Where several licences share a digest, the first
    by name stands. Copyright statements don't count, so a document of nothing else has
    no text. Rows that repeat a document id give one row.
    """
    known = known.select(F.col("license").alias("name"), *_prepared(F.col("text")))
    known = known.select("name", F.explode(_wholes(F.col("plain"), F.col("marked"))).alias("unit")).select(F.sha2("unit", 256).alias("digest"), "name").dropna()
    known = known.groupBy("digest").agg(F.min("name").alias("name"))
    if known.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        known = F.broadcast(known)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.select("doc_id", "text", *_prepared(F.col("text")))
    units = F.concat(F.transform(_wholes(F.col("plain"), F.col("marked")), lambda unit: F.struct(F.lit(True).alias("whole"), unit.alias("unit"))),
                     F.transform(_notices(F.col("text"), F.col("plain"), F.col("marked")), lambda unit: F.struct(F.lit(False).alias("whole"), unit.alias("unit"))))
    units = rows.select("doc_id", F.explode(units).alias("u")).select("doc_id", "u.whole", F.sha2("u.unit", 256).alias("digest"))
    found = units.join(known, "digest")
    return found.groupBy("doc_id").agg(F.min(F.when(F.col("whole"), F.col("name"))).alias("license"),
                                       F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("name")))).alias("notices"))
