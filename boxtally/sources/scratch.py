"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from boxtally.sources.files import NO_SUCCESS_FILE, Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, defaulting to a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = Folder(spark, Path(tempfile.gettempdir()).as_uri())
    sc.setCheckpointDir(temp_dir.child_until_exit("boxtally"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).child_until_exit("boxtally")


def stash(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame by writing it to a scratch folder and reading it back.

    This truncates the lineage like ``checkpoint``. It also enables column pruning downstream, and
    lets Spark choose join strategies from the actual size instead of an estimate.
    """
    return _materialize_in_folder(
        create_scratch_folder(rows.sparkSession), rows, *partition_by
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``stash`` whose files are deleted when the context exits.

    Use it when the final result is written to a table inside the block.
    """
    with Folder(spark, get_checkpoint_dir(spark)).temporary_child("boxtally") as folder:
        yield partial(_materialize_in_folder, folder)


def make_rolling_materializer(spark: SparkSession) -> Materializer:
    """Return a materializer like ``stash`` that deletes its previous result after each write.

    At most two results are stored at a time, regardless of the number of steps. Only the latest
    may be read. A failed step leaves the previous result intact.
    """
    folder, previous_name = Folder(spark, create_scratch_folder(spark)), None

    def materialize(rows: DataFrame) -> DataFrame:
        nonlocal previous_name
        name = folder.fresh_name("step-")
        materialized_df = _materialize_at_path(f"{folder.path}/{name}", rows)
        if previous_name:
            folder.discard(previous_name)
        previous_name = name
        return materialized_df

    return materialize


def _materialize_in_folder(
    folder: str, rows: DataFrame, *partition_by: str
) -> DataFrame:
    return _materialize_at_path(f"{folder}/{uuid4().hex}", rows, *partition_by)


def _materialize_at_path(path: str, rows: DataFrame, *partition_by: str) -> DataFrame:
    rows.write.options(**NO_SUCCESS_FILE).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
