"""Directory operations on any Hadoop file system, and scratch space in the cluster's shared directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from paysieve.session import temporary_settings

# Snappy, the default codec, compresses hexadecimal IDs poorly.
PARQUET_OPTIONS = {"compression": "zstd"}

_SCOPE_SETTING = "spark.paysieve.scratchScope"
_MAX_BROADCAST_ROWS = 500_000


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_partition_values(
    spark: SparkSession, path: str, partition_column: str
) -> list[int]:
    """Return the sorted integer values of the ``<partition_column>=<value>`` directories under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    name_parts = (
        status.getPath().getName().partition("=")
        for status in file_system.listStatus(hadoop_path)
    )
    return sorted(
        int(value) for column, _, value in name_parts if column == partition_column
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising ``FileExistsError`` if ``target`` already exists."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"{target} exists already; is another job writing there?")
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


class OwnedDirectory:
    """Handle to a directory created by this process. The library deletes data only through these handles."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"

    def move_to(self, target: str) -> None:
        move(self._spark, self.path, target)
        self.path = target

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[OwnedDirectory]:
    """Yield a hidden staging directory and rename it to ``target`` when the ``with`` block succeeds.

    Readers never see partial output, provided the file system renames directories atomically.
    """
    staging_dir = OwnedDirectory(spark, target.rpartition("/")[0], "_staging")
    try:
        yield staging_dir
        staging_dir.move_to(target)
    except Exception:
        staging_dir.remove()
        raise


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="paysieve-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared directory so ``checkpoint()`` and MLlib can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that the session wrote inside the ``with`` block.

    DataFrames built inside the block may depend on those tables, so consume or write them before it exits.
    """
    scratch_dir = OwnedDirectory(spark, get_shared_dir(spark), "paysieve")
    try:
        with temporary_settings(spark, {_SCOPE_SETTING: scratch_dir.path}):
            yield
    finally:
        scratch_dir.remove()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    parent = spark.conf.get(_SCOPE_SETTING, None) or f"{get_shared_dir(spark)}/paysieve"
    return OwnedDirectory(spark, parent, label).path


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` to a scratch table and read it back. This truncates lineage and survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path, **PARQUET_OPTIONS)
    return spark.read.schema(df.schema).parquet(path)


def materialize_lookup(
    df: DataFrame, label: str, most_rows: int = _MAX_BROADCAST_ROWS
) -> DataFrame:
    """:func:`materialize` a narrow lookup table and add a broadcast hint if it has at most ``most_rows`` rows.

    Adaptive query execution would only learn its size after also shuffling the other side of the join.
    """
    materialized = materialize(df, label)
    return (
        materialized.hint("broadcast")
        if materialized.count() <= most_rows
        else materialized
    )
