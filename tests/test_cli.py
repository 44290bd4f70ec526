"""The command-line runner lists jobs and writes a job's full result."""

import os

from conftest import data_dir
from fieldsales.__main__ import _jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "rep_performance" in listed and "stream_daily_sales" in listed
    assert len(listed) == len(_jobs())


def test_writes_a_result(spark, scratch):
    out = os.path.join(scratch, "perf")
    assert main(["rep_performance", data_dir("sf0.001"), "--out", out, "--master", spark.sparkContext.master]) == 0
    assert spark.read.parquet(out).count() > 0
