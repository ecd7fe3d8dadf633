"""Intermediate tables written to the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spanlens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
