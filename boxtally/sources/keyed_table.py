"""A table with one row per key, where an upsert rewrites only the affected buckets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxtally.distributed.groups import filter_by_keys, look_up
from boxtally.session import get_shuffle_partitions
from boxtally.sources.scratch import workspace
from boxtally.sources.table import PartitionSpec, Table

MIN_BUCKETS = 16
BUCKET_PARTITIONING = {"bucket": "bucket"}


class KeyedTable:
    """A table hash-bucketed by its first key column, so that a game's rows are colocated.

    The first write fixes the bucket count at the session's shuffle partition count or twice the
    core count, whichever is smaller, with a minimum of ``MIN_BUCKETS``.
    """

    def __init__(
        self, spark: SparkSession, path: str, shape: StructType, key: list[str]
    ) -> None:
        self.key = key
        self._table = Table(spark, path, shape, BUCKET_PARTITIONING)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table, reading its schema and key from the version metadata."""
        table = Table.open(spark, path, BUCKET_PARTITIONING)
        return cls(spark, path, table.shape, table.version().note["key"])

    def last_step(self) -> int | None:
        """Return the last committed batch id, even if that batch changed no rows."""
        return self._table.version().note.get("step")

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those matching ``keys``, using bucket pruning."""
        version = self._table.version()
        if keys is None or not version.folders:
            return self._table.read(version)
        buckets = self._buckets_of(keys, version.note["buckets"])
        return filter_by_keys(
            self._table.read_sections(buckets, version), keys, self.key
        )

    def upsert(self, df: DataFrame, step: int | None = None) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key.

        ``step`` is a batch id that is committed atomically with the rows. Batches that are already
        committed are skipped, which makes a replay after a restart idempotent.
        """
        table = self._table
        base_version = self._table.version()
        if step is not None and step <= base_version.note.get("step", -1):
            # A replayed micro-batch must still be computed, or Spark cannot commit its state.
            df.write.format("noop").mode("overwrite").save()
            return
        num_buckets = base_version.note.get("buckets") or _get_bucket_count(
            df.sparkSession
        )
        metadata = {"key": self.key, "buckets": num_buckets} | (
            {} if step is None else {"step": step}
        )
        with workspace(table.spark) as materialize:
            updates_df = materialize(df.select(table.shape.names))
            affected_buckets = self._buckets_of(updates_df, num_buckets)
            unchanged_df = look_up(
                table.read_sections(affected_buckets, base_version),
                updates_df,
                self.key,
                "left_anti",
            )
            merged_df = unchanged_df.unionByName(updates_df).withColumn(
                "bucket", self._bucket(num_buckets)
            )
            table.replace_sections(
                table.gathered(merged_df), affected_buckets, base_version, metadata
            )

    def _bucket(self, num_buckets: int) -> Column:
        key_field = self._table.shape[self.key[0]]
        return F.pmod(
            F.xxhash64(F.col(key_field.name).cast(key_field.dataType)), num_buckets
        ).cast("string")

    def _buckets_of(self, keys: DataFrame, num_buckets: int) -> list[PartitionSpec]:
        buckets_df = keys.select(self._bucket(num_buckets).alias("bucket")).distinct()
        return [row.asDict() for row in buckets_df.collect()]


def _get_bucket_count(spark: SparkSession) -> int:
    return max(
        MIN_BUCKETS,
        min(get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism),
    )
