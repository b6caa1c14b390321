"""The command line runs a job by name and writes its result."""

from txscore.__main__ import main
from txscore.jobs import JOBS
from txscore.session import run_dir


def test_cli_writes_a_job_result(spark, data_root):
    out = f"{run_dir(spark, 'test_cli')}/out"
    main(["threshold_sweep", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == 6


def test_every_job_is_named():
    assert len(JOBS) == 68 and all(callable(j) for j in JOBS.values())
