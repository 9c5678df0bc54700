"""Write intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gamelake.sources.files import FileSystem
from gamelake.sources.tables import materialize_table

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gamelake-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if f"{urlparse(checkpoint_dir).path}/" not in f"{sc.getCheckpointDir()}/":
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that downstream steps can reuse it without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table under the checkpoint directory and read it back.

    Use this for iterative state or wide tables that benefit from column pruning. A checkpoint is
    always read with all its columns. It also inherits its plan's size estimate, which joins
    multiply on every iteration until the number is large enough to stall the optimizer.
    """
    return materialize_table(df, new_scratch_dir(df.sparkSession, "step"))


def fold[Item](
    state: DataFrame,
    items: Iterable[Item],
    step_fn: Callable[[DataFrame, Item], DataFrame],
    steps_per_write: int,
) -> DataFrame:
    """Apply ``step_fn`` once per item, periodically materializing the state to truncate lineage.

    Each materialized state is deleted after the next one has been written.
    """
    spark, previous_dir = state.sparkSession, None
    for step, item in enumerate(items, start=1):
        state = step_fn(state, item)
        if step % steps_per_write == 0:
            state_dir = new_scratch_dir(spark, "step")
            state = materialize_table(state, state_dir)
            if previous_dir:
                FileSystem(spark, previous_dir).remove(previous_dir)
            previous_dir = state_dir
    return state
