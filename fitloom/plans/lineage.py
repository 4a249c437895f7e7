"""Materialise intermediate results so that they are computed once and survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from fitloom.functions.sizes import estimate_row_bytes
from fitloom.plans.execution import is_local_mode, session_setting
from fitloom.sources.files import remove_at_exit

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
LOOKUP_ROWS_SETTING = "spark.fitloom.lookup.maxRows"
DEFAULT_LOOKUP_ROWS = 100_000
MAX_LOOKUP_BYTES = 32 * 2**20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups, with size checks from the first row, bound memory use when writing and reading very wide rows.
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
# Attribute that caches the result of the broadcast size check on a checkpointed DataFrame.
_IS_SMALL_ATTR = "_fitloom_is_small"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by `spark.checkpoint.dir`.

    Only a local session that names none gets a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fitloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/fitloom/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a reliable checkpoint, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Checkpoint `df` and return it with the named aggregates, computed over all rows in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation,
        *(expr(aggregate).alias(name) for name, aggregate in aggregates.items()),
    )
    return checkpoint(observed_df), observation.get


def materialise_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write a large intermediate result as compressed Parquet under the checkpoint directory and read it back.

    Upstream shuffle files are cleaned up immediately, so a multi-step job only needs disk space for its largest
    step. The output goes to a new directory that is deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, prefix)
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(scratch_path)
    remove_at_exit(spark, scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table of per-group results."""
    return int(spark.conf.get(LOOKUP_ROWS_SETTING, str(DEFAULT_LOOKUP_ROWS)))


def checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint `df` unless it is local or already checked, and also return whether it is small enough to broadcast.

    Row count and byte size are measured on the executors in the same pass, before any data is collected.
    """
    if df.isLocal():
        return df, True
    if _IS_SMALL_ATTR not in vars(df):
        df, metrics = checkpoint_with_metrics(
            df,
            n_rows="count(*)",
            n_bytes=f"coalesce(sum({estimate_row_bytes(df.schema)}), 0)",
        )
        vars(df)[_IS_SMALL_ATTR] = (
            metrics["n_rows"] <= get_broadcast_row_limit(df.sparkSession)
            and metrics["n_bytes"] <= MAX_LOOKUP_BYTES
        )
    return df, vars(df)[_IS_SMALL_ATTR]


def materialise_small_result(df: DataFrame) -> DataFrame:
    """Materialise a result that is usually small, such as per-group counts or models.

    Within the broadcast limits it becomes a local relation, so `isLocal()` indicates that it is safe to broadcast
    and filtering it does not trigger a Spark job. Larger results stay distributed as a checkpoint.
    """
    checkpointed_df, is_small = checkpoint_and_check_size(df)
    return (
        df.sparkSession.createDataFrame(checkpointed_df.toArrow(), df.schema)
        if is_small and not df.isLocal()
        else checkpointed_df
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
