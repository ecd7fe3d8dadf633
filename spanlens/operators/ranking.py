"""Distributed 0-based ranks by a unique ordering column.

A global ``row_number`` would pull every row into one task. Instead rows are
ranked within range buckets of the ordering value and shifted by the row counts
of the earlier buckets; the bucket table has at most ``buckets`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_rank(df: DataFrame, order_col: str, buckets: int = 1024, name: str = "rank") -> DataFrame:
    """``df`` plus ``name``: the 0-based position of each row by ``order_col`` (numeric, unique)."""
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return df.withColumn(name, F.lit(0).cast("long"))
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, (hi - lo) // buckets + 1)
    keyed = df.withColumn("_bucket", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("long"))
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)) - 1)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_c").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    return (local.join(F.broadcast(offsets), "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset"))
