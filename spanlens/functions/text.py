"""Text columns: word tokens with offsets, normalisation, assembly and blank checks.

A token is a maximal run of Unicode letters, marks and digits, or any other single
character that is not space, tab, CR or LF. Offsets are 0-based, end-exclusive
code-point positions.

Tokens with offsets are produced by a row-local Arrow UDF: the JVM regex functions
return tokens but no code-point offsets, and rebuilding offsets with a running sum
would shuffle every token of the corpus by document. The UDF touches each text
once, needs no shuffle, and also runs inside streaming queries.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanlens.functions.arrays import row_function

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^ \t\r\n]"

TOKENS_TYPE = T.StructType([
    T.StructField("token", T.ArrayType(T.StringType(), False)),
    T.StructField("start", T.ArrayType(T.IntegerType(), False)),
    T.StructField("end", T.ArrayType(T.IntegerType(), False)),
])


def _compiled_pattern():
    import regex

    return regex.compile(TOKEN_PATTERN)


def tokenize_text(text: str | None) -> tuple[list[str], list[int], list[int]]:
    """Tokens of one text with their start and end offsets (empty lists for None)."""
    if text is None:
        return [], [], []
    tokens, starts, ends = [], [], []
    for m in _compiled_pattern().finditer(text):
        tokens.append(m.group())
        starts.append(m.start())
        ends.append(m.end())
    return tokens, starts, ends


def _tokenize(texts: pa.Array) -> pa.Array:
    tokens, starts, ends = zip(*map(tokenize_text, texts.to_pylist()))
    return pa.StructArray.from_arrays(
        [pa.array(tokens, pa.list_(pa.string())), pa.array(starts, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32()))],
        names=["token", "start", "end"])


# Declared non-deterministic only so the optimizer neither copies the call into
# pushed-down filters nor inlines it into several projections: each text is
# tokenised once per plan. The function itself is a pure function of the text.
_tokens_once = row_function(_tokenize, TOKENS_TYPE).asNondeterministic()


def token_arrays(text: Column) -> Column:
    """Struct of three parallel arrays ``token``, ``start``, ``end`` for a text column."""
    return _tokens_once(text)


def token_structs(text: Column) -> Column:
    """Array of ``struct<token, start, end>`` in text order (empty for null text)."""
    arrays = token_arrays(text)
    return F.arrays_zip(arrays["token"].alias("token"), arrays["start"].alias("start"),
                        arrays["end"].alias("end"))


def normalize_text(col: Column) -> Column:
    """Lowercase, then strip Unicode white space at both ends."""
    return F.regexp_replace(F.lower(col), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def strip_white(col: Column) -> Column:
    """Strip Unicode white space at both ends, inner characters untouched."""
    return F.regexp_replace(col, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def assemble_text(title: Column, abstract: Column) -> Column:
    """Title and abstract joined by one space; a null part is skipped, two nulls give ''."""
    return F.concat_ws(" ", title, abstract)


def has_content(col: Column) -> Column:
    """True when the text is not null and holds a character that is not white space."""
    return col.isNotNull() & col.rlike(r"(?U)[^\s\x1c-\x1f]")
