"""Output tables for job results: versioned snapshots (overwrite) and batch logs (append).

Both write plain Spark directories and commit by rename, so an interrupted job never leaves partial output.
Both assume a single writer per location.
"""

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.operators.relational import union_all
from paysieve.session import create_empty_df
from paysieve.sources import folders

_FORMAT_OPTIONS = {
    "parquet": folders.PARQUET_OPTIONS,
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
    "text": {},
}


class Snapshot:
    """A table published as full snapshots in ``version=<n>`` directories. The highest version is current.

    The previous version stays readable while the next is written. If ``keep`` is set, this instance retains
    only the latest ``keep`` versions it published. It never deletes versions published by other instances.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        keep: int | None = None,
    ):
        self._spark = spark
        self._format = file_format
        self._keep = keep
        self._published: deque[folders.OwnedDirectory] = deque()
        self.path = path

    def version(self) -> int | None:
        """Return the current version, or None if nothing has been published."""
        return max(
            folders.list_partition_values(self._spark, self.path, "version"),
            default=None,
        )

    def folder(self) -> str:
        """Return the directory of the current version."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return f"{self.path}/version={version}"

    @contextmanager
    def publishing(self, version: int | None = None) -> Iterator[str]:
        """Yield a staging path and commit it as a new version when the ``with`` block succeeds."""
        if version is None:
            current_version = self.version()
            version = 0 if current_version is None else current_version + 1
        with folders.staged(
            self._spark, f"{self.path}/version={version}"
        ) as version_dir:
            yield version_dir.path
        self._published.append(version_dir)
        while self._keep is not None and len(self._published) > self._keep:
            self._published.popleft().remove()

    def _covers(self, version: int | None) -> bool:
        """Return whether ``version`` or a later version has been published."""
        current_version = None if version is None else self.version()
        return current_version is not None and current_version >= version

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Publish ``df`` as a new version and return the current snapshot, read back from storage.

        Streaming jobs pass their batch ID as ``version`` to make replays idempotent.
        """
        if not self._covers(version):
            with self.publishing(version) as staging_path:
                df.write.format(self._format).options(
                    **_FORMAT_OPTIONS[self._format]
                ).save(staging_path)
        return self.read(df.schema)

    def merge(
        self,
        updates: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> DataFrame:
        """Apply ``reduce_fn`` to the union of the current snapshot and ``updates``, and publish the result.

        In the union, ``is_new`` flags the rows from ``updates``.
        """
        merged = reduce_fn(updates)
        if self.version() is not None:
            existing = self.read(merged.schema).withColumn("is_new", F.lit(False))
            merged = reduce_fn(
                union_all(updates.withColumn("is_new", F.lit(True)), existing)
            ).drop("is_new")
        return self.publish(merged, version)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        return self._spark.read.load(
            self.folder(), self._format, schema, **_FORMAT_OPTIONS[self._format]
        )


class BatchLog:
    """An append-only Parquet table with one ``batch_id=<n>`` partition per append."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._appended: int | None = None
        self._expiring: list[tuple[int, folders.OwnedDirectory]] = []
        self.path = path

    def last_batch(self) -> int | None:
        return max(
            folders.list_partition_values(self._spark, self.path, "batch_id"),
            default=None,
        )

    def append(
        self, df: DataFrame, batch_id: int | None = None, expiry: int | None = None
    ) -> DataFrame:
        """Append ``df`` as the next batch and return that batch, read back from storage.

        Streaming jobs pass their own ``batch_id`` to make replays idempotent. See :meth:`expire` for ``expiry``.
        """
        last_batch_id = self.last_batch() if self._appended is None else self._appended
        if batch_id is None:
            batch_id = 0 if last_batch_id is None else last_batch_id + 1
        if last_batch_id is not None and batch_id < last_batch_id:
            raise FileExistsError(
                f"{self.path} is past batch {batch_id}; it belongs to another checkpoint"
            )
        batch_path = f"{self.path}/batch_id={batch_id}"
        if batch_id != last_batch_id:
            with folders.staged(self._spark, batch_path) as batch_dir:
                df.write.parquet(batch_dir.path, **folders.PARQUET_OPTIONS)
            if expiry is not None:
                self._expiring.append((expiry, batch_dir))
        self._appended = batch_id
        return self._spark.read.schema(df.schema).parquet(batch_path)

    def expire(self, now: int) -> None:
        """Delete the batches appended by this instance whose ``expiry`` is at or before ``now``."""
        for expiry, batch_dir in self._expiring:
            if expiry <= now:
                batch_dir.remove()
        self._expiring = [
            (expiry, batch_dir) for expiry, batch_dir in self._expiring if expiry > now
        ]

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all batches. With a schema, which may include ``batch_id``, an empty log returns an empty DataFrame."""
        if schema is None:
            return self._spark.read.parquet(self.path).drop("batch_id")
        empty_df = create_empty_df(self._spark, schema)
        if self.last_batch() is None:
            return empty_df
        return (
            self._spark.read.schema(empty_df.schema)
            .parquet(self.path)
            .select(*empty_df.columns)
        )
