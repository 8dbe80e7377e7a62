"""The command line runs a job by name and writes its result."""

import os

from surgeline.__main__ import JOBS, main


def test_cli_writes_result(spark, small, tmp_path):
    out = str(tmp_path / "top")
    main(["top_trends", small, out, "--partitions", "8"])
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert spark.read.parquet(out).count() == spark.read.parquet(out).dropDuplicates(["hashtag", "windowStart"]).count()


def test_cli_knows_every_job():
    assert len(JOBS) >= 74
