"""Compare queries with their reference SQL run by DuckDB over the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from spanlens.oracles import ORACLE_SQL
from spanlens.plans import jobs

TABLES = ["eval_positions", "training_log", "inference_docs", "token_predictions", "dictionary_lines",
          "pubtator_blocks"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_root, name):
    root = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(ORACLE_SQL[name])
    cols = rel.columns
    expected = sorted(tuple(_norm(v) for v in row) for row in rel.fetchall())
    df = getattr(jobs, name)(spark, root)
    assert df.columns == cols
    got = sorted(tuple(_norm(v) for v in row) for row in df.collect())
    assert got == expected
