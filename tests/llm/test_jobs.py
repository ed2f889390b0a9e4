"""Test running training-data jobs from the command line."""

import re
import zlib

import pytest

from rentmart.llm.__main__ import main
from tests.llm.support import read_sample_rows


def test_cli_runs_job(spark, data_dir, output):
    main(["shard_manifest", str(data_dir / "sf0.001"), output], spark)
    rows = read_sample_rows(data_dir, "documents", "sf0.001")
    expected = {row["doc_id"]: zlib.crc32(row["text"].encode()) for row in rows}
    assert (
        dict(spark.read.parquet(output).select("doc_id", "text_crc32").collect())
        == expected
    )
