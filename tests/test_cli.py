"""The command-line entry point finds every job and runs one."""

from __future__ import annotations

from touchline.__main__ import main


def test_a_job_writes_its_result(spark, sf0001, scratch):
    assert main(["match_count", sf0001, "--out", f"{scratch}/out", "--format", "json"]) == 0
    assert spark.read.json(f"{scratch}/out").first()["total"] > 0


def test_parameters_reach_the_job(spark, sf0001, scratch):
    assert main(["latest_matches", sf0001, "--param", "n=7", "--out", f"{scratch}/top"]) == 0
    assert spark.read.parquet(f"{scratch}/top").count() == 7
