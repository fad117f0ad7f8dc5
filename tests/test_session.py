"""The shared-folder lineage cut and the concurrent runner of independent jobs."""

import pytest
from pyspark.sql import functions as F

from seatwise.session import checkpoint_root, cut_lineage, run_jobs


def test_cut_lineage_keeps_rows_and_writes_under_the_shared_root(spark):
    df = spark.range(100).withColumn("half", F.col("id") / 2)
    cut = cut_lineage(df, "cut-test")
    assert sorted(r.id for r in cut.collect()) == list(range(100))
    files = cut.inputFiles()
    root = checkpoint_root(spark).split(":", 1)[-1]
    assert files and all(root in f for f in files)


def test_run_jobs_returns_results_by_name(spark):
    tasks = {f"n{k}": (lambda k=k: spark.range(k * 10).count()) for k in range(1, 7)}
    assert run_jobs(tasks) == {f"n{k}": k * 10 for k in range(1, 7)}


def test_run_jobs_raises_after_every_task_finished(spark):
    finished = []

    def ok():
        finished.append(spark.range(5).count())
        return 5

    def bad():
        raise ValueError("bad step")

    with pytest.raises(ValueError, match="bad step"):
        run_jobs({"a": ok, "b": bad, "c": ok})
    assert finished == [5, 5]
