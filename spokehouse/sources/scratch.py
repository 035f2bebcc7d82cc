"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources.filesystem import TemporaryFolder

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope_folder", default=None)
_application_folders: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session can do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is deleted with the enclosing ``scratch_scope``, or otherwise on application exit."""
    folder = _scope_folder.get()
    if folder is None:
        root = shared_root(spark)
        if root not in _application_folders:
            _application_folders[root] = TemporaryFolder(spark, root).until_exit()
        folder = _application_folders[root]
    return f"{folder}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it doesn't accumulate in long-running jobs."""
    with TemporaryFolder(spark, shared_root(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def write_scratch(rows: DataFrame, path: str) -> None:
    """Write Parquet without dictionary encoding, which slows writes and makes Spark underestimate in-memory size."""
    rows.write.option("parquet.enable.dictionary", False).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and read them back from Parquet.

    This truncates lineage like a checkpoint. It also enables column pruning for downstream reads,
    and lets Spark use the size on disk to decide whether to broadcast the result.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, "rows"))


class IterationCheckpointer:
    """Materializes the result of each iteration and deletes the previous checkpoint."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = scratch_path(spark, "loop")
        self._folder = None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, TemporaryFolder(
            self._spark, self._parent
        )
        checkpointed = _write_and_read_back(rows, f"{self._folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        return checkpointed


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    write_scratch(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
