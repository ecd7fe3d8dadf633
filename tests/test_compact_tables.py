"""Tables that repeat an article's texts with every match stay small when they are written."""

import os

import pytest

from spanlens.plans import jobs


def _codec(df, path):
    import pyarrow.parquet as pq
    df.write.parquet(str(path))
    part = next(p for p in sorted(path.iterdir()) if p.suffix == ".parquet")
    return pq.ParquetFile(part).metadata.row_group(0).column(0).compression


@pytest.mark.parametrize("job", [
    jobs.flatten_entities, jobs.stamp_archive_rows])
def test_matches_are_written_with_zstandard(spark, data_root, tmp_path, job):
    assert _codec(job(spark, os.path.join(data_root, "sf0.001")), tmp_path / "out") == "ZSTD"
