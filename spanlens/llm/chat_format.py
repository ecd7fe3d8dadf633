"""Chat formatting that is proven by reading the formatted text back.

A turn is written as ``### role: text``, a line end, ``</turn>`` and a line end. A
deterministic parser reads each rendered turn again; where it doesn't recover the
source, the control strings inside the text get a backslash more, which the parser
takes off. A turn that is still not recovered fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLOSE = "\n</turn>\n"
CONTROL = "(?:### |</turn>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\*{CONTROL}", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*{CONTROL})", "$1")


def render(role: Column, body: Column) -> Column:
    """One turn; a role's own special characters are percent-encoded."""
    return F.concat(F.lit("### "), F.url_encode(role), F.lit(": "), body, F.lit(CLOSE))


def parse_turn(chunk: Column) -> Column:
    """Role and text of one turn without its closing; null text if a control string in it isn't escaped."""
    colon = F.locate(": ", chunk)
    body = F.substr(chunk, colon + 2)
    text = F.when(~F.regexp_like(body, F.lit(rf"(?<!\\){CONTROL}")), unescape(body))
    return F.struct(F.url_decode(F.substr(chunk, F.lit(5), colon - 5)).alias("role"), text.alias("text"))


def parse(formatted: Column) -> Column:
    """All turns of a formatted conversation, in order."""
    chunks = F.split(formatted, CLOSE)
    return F.transform(F.slice(chunks, 1, F.size(chunks) - 1), parse_turn)


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_spans``.

    Turns come by ``turn``, ties by role, then text; every row is a turn, repeated
    rows too. Null roles and texts count as empty; a null turn number comes first.
    ``loss_spans`` gives start and end, in code points of ``formatted``, of each text
    whose role is ``learn_from``. A conversation is one value, so its whole text has
    to fit into a row.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))

    def recovered(body: Column) -> Column:
        turns = parse(render(F.col("role"), body))
        return (F.size(turns) == 1) & turns[0]["role"].eqNullSafe(F.col("role")) & turns[0]["text"].eqNullSafe(F.col("text"))

    body = F.when(recovered(F.col("text")), F.col("text")).when(recovered(escape(F.col("text"))), escape(F.col("text"))).otherwise(
        F.raise_error(F.concat(F.lit("turn not recovered in conversation "), F.col("conv_id").cast("string"))).cast("string"))
    rows = rows.withColumn("body", body).withColumn("rendered", render(F.col("role"), F.col("body")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.length("rendered")).over(order).cast("int")
    rows = rows.withColumn("end", end)
    loss_end = F.col("end") - len(CLOSE)
    span = F.when(F.col("role") == learn_from, F.struct((loss_end - F.length("body")).alias("start"), loss_end.alias("end")))
    return rows.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("end", "rendered"))), lambda t: t["rendered"]), "").alias("formatted"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, unescaped, without anything between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
