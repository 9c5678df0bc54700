import threading
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gamelake.operators.concurrent import run_concurrently
from gamelake.operators.lineage import (
    CHECKPOINT_DIR_CONF,
    checkpoint,
    fold,
    get_checkpoint_dir,
    new_scratch_dir,
    materialize,
)
from tests.support.compare import get_physical_plan, collect_sorted_tuples


def test_intermediate_tables_are_written_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or get_checkpoint_dir(
        spark
    )
    assert new_scratch_dir(spark, "step") != new_scratch_dir(spark, "step")
    assert all(
        str(Path(checkpoint_dir)) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_uses_directory_from_session_config(spark, tmp_path):
    get_checkpoint_dir(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_CONF, tmp_path.as_uri())
    checkpointed_dfs = [checkpoint(session.range(3)) for _ in range(2)]
    [application_dir] = tmp_path.iterdir()
    assert len(list(application_dir.glob("rdd-*"))) == len(checkpointed_dfs)


def test_checkpoint_dir_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(spark)


def test_fold_truncates_lineage(spark):
    def add_to_total(df, increment):
        return df.groupBy("id").agg((F.sum("total") + increment).alias("total"))

    initial_df = spark.range(1).withColumn("total", lit(0))
    final_df = fold(initial_df, range(7), add_to_total, steps_per_write=3)
    assert get_physical_plan(final_df).count("Exchange") == 1
    assert collect_sorted_tuples(final_df) == [(0, 21)]


def test_jobs_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def count_rows(num_rows: int) -> int:
        barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, [lambda: count_rows(5), lambda: count_rows(2)]) == [
        5,
        2,
    ]


def test_job_failure_is_raised_after_other_jobs_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(spark.range(9).count())]
        )
    assert completed == [9]
