"""Evaluation of tagger output and trainer logs.

Position-level metrics are single aggregates over the positions; entity metrics
chunk each example's sequence (a window per example, whose length is bounded by
the model's sequence limit) and match chunks exactly with one full outer join.
The evaluation report combines all of them in one aggregate over a union, so no
join of one-row tables is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlens.functions import rules
from spanlens.operators.chunks import chunks
from spanlens.operators.dataset import tag_class


def tags_array(tags: list[str] | None = None) -> Column:
    return F.array(*[F.lit(t) for t in (tags or rules.tag_list())])


def argmax(scores: Column) -> Column:
    """0-based index of the largest value; the first one on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def decode_predictions(positions: DataFrame, tags: list[str] | None = None) -> DataFrame:
    """example_id, position, gold and pred tags of the positions whose label is not ignored."""
    arr = tags_array(tags)
    kept = positions.filter(F.col("label_id") != rules.IGNORE_LABEL)
    return kept.select(
        "example_id", "position",
        F.element_at(arr, F.col("label_id") + 1).alias("gold"),
        F.element_at(arr, argmax(F.col("logits")) + 1).alias("pred"),
    )


def _chunk_sides(decoded: DataFrame, group: list[str], order: str) -> tuple[DataFrame, DataFrame]:
    gold = chunks(decoded.select(*group, order, F.col("gold").alias("tag")), group, order, "tag")
    pred = chunks(decoded.select(*group, order, F.col("pred").alias("tag")), group, order, "tag")
    return gold, pred


def _matched_chunks(decoded: DataFrame, group: list[str], order: str) -> DataFrame:
    """One row per distinct chunk of either side with its type and is_gold / is_pred flags."""
    gold, pred = _chunk_sides(decoded, group, order)
    keys = group + ["type", "first", "last"]
    return (
        gold.withColumn("g", F.lit(1)).join(pred.withColumn("p", F.lit(1)), keys, "full_outer")
        .select("type", F.coalesce("g", F.lit(0)).alias("is_gold"), F.coalesce("p", F.lit(0)).alias("is_pred"))
    )


def _prf(n_gold: Column, n_pred: Column, n_correct: Column) -> list[Column]:
    p = F.when(n_pred > 0, n_correct / n_pred).otherwise(F.lit(0.0))
    r = F.when(n_gold > 0, n_correct / n_gold).otherwise(F.lit(0.0))
    f1 = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    return [p.alias("precision"), r.alias("recall"), f1.alias("f1")]


def entity_prf(decoded: DataFrame, group: list[str] | None = None, order: str = "position") -> DataFrame:
    """Micro precision, recall and F1 of exact chunk matches, with the three counts."""
    group = group or ["example_id"]
    m = _matched_chunks(decoded, group, order).agg(
        F.sum("is_gold").alias("n_gold"), F.sum("is_pred").alias("n_pred"),
        F.sum(F.col("is_gold") * F.col("is_pred")).alias("n_correct"),
    ).fillna(0)
    return m.select(*_prf(F.col("n_gold"), F.col("n_pred"), F.col("n_correct")),
                    F.col("n_gold").cast("long"), F.col("n_pred").cast("long"), F.col("n_correct").cast("long"))


def class_report(pairs: DataFrame, group: list[str], order: str) -> DataFrame:
    """Precision, recall, F1 and counts of each entity class in gold/pred tag pairs, and of all together as ``ALL``."""
    counts = _matched_chunks(pairs, group, order).rollup("type").agg(
        F.sum("is_gold").alias("n_gold"), F.sum("is_pred").alias("n_pred"), F.sum(F.col("is_gold") * F.col("is_pred")).alias("n_correct"))
    return counts.select(F.coalesce("type", F.lit("ALL")).alias("type"), *_prf(F.col("n_gold"), F.col("n_pred"), F.col("n_correct")),
                         "n_gold", "n_pred", "n_correct")


def span_comparison(gold: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """How many gold spans are among the found ones: one row per gold ``type``, and ``ALL``.

    Spans are equal if their ``keys`` are. Found spans have no class, so n_pred,
    precision and f1 are null but for ``ALL``, which is there even without any span.
    """
    hits = found.groupBy(*keys).agg(F.count("*").alias("n_pred"))
    classes = gold.select("type", *keys).join(hits.select(*keys, F.lit(1).alias("hit")), keys, "left").select(
        "type", F.lit(1).alias("gold"), F.coalesce("hit", F.lit(0)).alias("correct"), F.lit(0).cast("long").alias("pred"))
    found_spans = hits.agg(F.coalesce(F.sum("n_pred"), F.lit(0)).alias("pred")).select(F.lit(None).cast("string").alias("type"), F.lit(0).alias("gold"), F.lit(0).alias("correct"), "pred")
    per_class = classes.union(found_spans).select(F.explode(F.array("type", F.lit("ALL"))).alias("type"), "gold", "correct", "pred").where("type is not null")
    n = per_class.groupBy("type").agg(F.sum("gold").alias("n_gold"), F.sum("pred").alias("n_pred"), F.sum("correct").alias("n_correct"))
    precision, recall, f1 = _prf(F.col("n_gold"), F.col("n_pred"), F.col("n_correct"))
    overall = F.col("type") == "ALL"
    return n.select("type", "n_gold", F.when(overall, F.col("n_pred")).alias("n_pred"), "n_correct",
                    F.when(overall, precision).alias("precision"), recall, F.when(overall, f1).alias("f1"))


def token_accuracy(decoded: DataFrame) -> DataFrame:
    """Share of positions whose predicted tag equals the gold tag (0 when there are none)."""
    agg = decoded.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("gold") == F.col("pred")).cast("long")).alias("ok"))
    return agg.select(F.when(F.col("n") > 0, F.col("ok") / F.col("n")).otherwise(F.lit(0.0)).alias("accuracy"),
                      F.col("n").cast("long"))


def tag_weight_table(spark, weights: DataFrame, tags: list[str] | None = None) -> DataFrame:
    """(label_id, weight) for a fixed tag list: class weight for B-X / I-X, else 1.0.

    Both sides are bounded by the tag and class counts.
    """
    tags = tags or rules.tag_list()
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(tags)], "label_id int, label string")
    w = F.broadcast(weights.select(F.col("type").alias("cls"), F.col("weight").alias("w")))
    return (labels.withColumn("cls", tag_class(F.col("label"))).join(w, "cls", "left")
            .select("label_id", F.coalesce("w", F.lit(1.0)).alias("weight")))


def position_nll(logits: Column, label_id: Column) -> Column:
    """ln(sum(exp(logits))) - logits[label], computed with the max shifted out."""
    m = F.array_max(logits)
    lse = m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    return lse - F.element_at(logits, label_id + 1)


def _weighted_positions(positions: DataFrame, tag_weights: DataFrame) -> DataFrame:
    kept = positions.filter(F.col("label_id") != rules.IGNORE_LABEL)
    return kept.join(F.broadcast(tag_weights), "label_id", "left").select(
        F.coalesce("weight", F.lit(1.0)).alias("w"),
        position_nll(F.col("logits"), F.col("label_id")).alias("nll"),
    )


def weighted_loss(positions: DataFrame, tag_weights: DataFrame) -> DataFrame:
    """sum(w * nll) / sum(w) over positions whose label is not ignored."""
    wp = _weighted_positions(positions, tag_weights)
    agg = wp.agg(F.sum(F.col("w") * F.col("nll")).alias("s"), F.count(F.lit(1)).alias("n"), F.sum("w").alias("weight_sum"))
    return agg.select(
        F.when(F.col("weight_sum") > 0, F.col("s") / F.col("weight_sum")).otherwise(F.lit(0.0)).alias("loss"),
        F.col("n").cast("long"), F.coalesce("weight_sum", F.lit(0.0)).alias("weight_sum"),
    )


def evaluation_report(positions: DataFrame, tag_weights: DataFrame, tags: list[str] | None = None) -> DataFrame:
    """precision, recall, f1, accuracy and eval_loss in one row."""
    decoded = decode_predictions(positions, tags)
    chunk_part = _matched_chunks(decoded, ["example_id"], "position").select(
        "is_gold", "is_pred", (F.col("is_gold") * F.col("is_pred")).alias("is_ok"),
        F.lit(0).alias("pos"), F.lit(0).alias("hit"), F.lit(0.0).alias("w"), F.lit(0.0).alias("wnll"))
    pos_part = decoded.select(
        F.lit(0).alias("is_gold"), F.lit(0).alias("is_pred"), F.lit(0).alias("is_ok"),
        F.lit(1).alias("pos"), (F.col("gold") == F.col("pred")).cast("int").alias("hit"),
        F.lit(0.0).alias("w"), F.lit(0.0).alias("wnll"))
    loss_part = _weighted_positions(positions, tag_weights).select(
        F.lit(0).alias("is_gold"), F.lit(0).alias("is_pred"), F.lit(0).alias("is_ok"),
        F.lit(0).alias("pos"), F.lit(0).alias("hit"), "w", (F.col("w") * F.col("nll")).alias("wnll"))
    s = chunk_part.unionByName(pos_part).unionByName(loss_part).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["is_gold", "is_pred", "is_ok", "pos", "hit", "w", "wnll"]])
    return s.select(
        *_prf(F.col("is_gold"), F.col("is_pred"), F.col("is_ok")),
        F.when(F.col("pos") > 0, F.col("hit") / F.col("pos")).otherwise(F.lit(0.0)).alias("accuracy"),
        F.when(F.col("w") > 0, F.col("wnll") / F.col("w")).otherwise(F.lit(0.0)).alias("eval_loss"),
    )


def sequence_metrics(pairs: DataFrame, group: list[str], order: str) -> DataFrame:
    """precision, recall, f1 and accuracy of gold/pred tag pairs ordered within groups, with their counts."""
    chunk_part = _matched_chunks(pairs, group, order).select(
        "is_gold", "is_pred", (F.col("is_gold") * F.col("is_pred")).alias("is_ok"),
        F.lit(0).alias("pos"), F.lit(0).alias("hit"))
    pos_part = pairs.select(F.lit(0).alias("is_gold"), F.lit(0).alias("is_pred"), F.lit(0).alias("is_ok"),
                            F.lit(1).alias("pos"), (F.col("gold") == F.col("pred")).cast("int").alias("hit"))
    s = chunk_part.unionByName(pos_part).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["is_gold", "is_pred", "is_ok", "pos", "hit"]])
    return s.select(*_prf(F.col("is_gold"), F.col("is_pred"), F.col("is_ok")),
                    F.when(F.col("pos") > 0, F.col("hit") / F.col("pos")).otherwise(F.lit(0.0)).alias("accuracy"),
                    F.col("is_gold").alias("n_gold"), F.col("is_pred").alias("n_pred"), F.col("is_ok").alias("n_correct"), F.col("pos").alias("n_tokens"))


EVAL_COLUMNS = ["run_id", "step", "epoch", "eval_loss", "eval_precision", "eval_recall", "eval_f1", "eval_accuracy"]


def eval_history(log: DataFrame) -> DataFrame:
    """Evaluation rows (eval_loss not null; NaN counts as a value), by run then epoch."""
    return log.filter(F.col("eval_loss").isNotNull()).select(*EVAL_COLUMNS).orderBy("run_id", "epoch")


def train_loss_history(log: DataFrame) -> DataFrame:
    """Training rows (loss not null), by run then step."""
    return log.filter(F.col("loss").isNotNull()).select("run_id", "step", "epoch", "loss").orderBy("run_id", "step")


def best_checkpoint(history: DataFrame) -> DataFrame:
    """Per run the evaluation with the lowest eval_loss (NaN never wins; lowest step on ties)."""
    ok = history.filter(F.col("eval_loss").isNotNull() & ~F.isnan("eval_loss"))
    best = ok.groupBy("run_id").agg(F.min(F.struct("eval_loss", "step", "epoch", "eval_f1")).alias("b"))
    return best.select("run_id", "b.step", "b.epoch", "b.eval_loss", "b.eval_f1")


# Reference SQL (DuckDB) for the trainer-log and prediction queries, over the tables as views.
TAG_LIST_SQL = "[" + ", ".join(f"'{t}'" for t in rules.tag_list()) + "]"

EVAL_HISTORY_SQL = """
SELECT run_id, step, epoch, eval_loss, eval_precision, eval_recall, eval_f1, eval_accuracy
FROM training_log WHERE eval_loss IS NOT NULL
"""

TRAIN_LOSS_HISTORY_SQL = """
SELECT run_id, step, epoch, loss FROM training_log WHERE loss IS NOT NULL
"""

BEST_CHECKPOINT_SQL = """
SELECT run_id, step, epoch, eval_loss, eval_f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY eval_loss, step, epoch, eval_f1) AS rn
  FROM training_log WHERE eval_loss IS NOT NULL AND NOT isnan(eval_loss))
WHERE rn = 1
"""

DECODE_PREDICTIONS_SQL = f"""
SELECT example_id, position, {TAG_LIST_SQL}[label_id + 1] AS gold,
       {TAG_LIST_SQL}[list_position(logits, list_max(logits))] AS pred
FROM eval_positions WHERE label_id <> -100
"""

TOKEN_ACCURACY_SQL = f"""
SELECT coalesce(avg(CASE WHEN gold = pred THEN 1.0 ELSE 0.0 END), 0.0) AS accuracy, count(*) AS n
FROM ({DECODE_PREDICTIONS_SQL})
"""
