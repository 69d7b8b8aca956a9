"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from groundswell.session import is_local
from groundswell.sources.storage import ManagedFolder, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="groundswell-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    return _create_managed_scratch_folder(spark, prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and read it back.

    This truncates the lineage, freezes nondeterministic values, and gives Spark accurate size
    statistics for broadcast join decisions.
    """
    return _materialize_to_parquet(
        rows, _create_managed_scratch_folder(rows.sparkSession, "step")
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits. Intended for large tables."""
    folder = _create_managed_scratch_folder(rows.sparkSession, "step")
    try:
        yield _materialize_to_parquet(rows, folder)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _create_managed_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    folder = ManagedFolder(
        spark, join_path(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    )
    folder.remove_at_exit()
    return folder


def _materialize_to_parquet(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    path = join_path(folder.path, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
