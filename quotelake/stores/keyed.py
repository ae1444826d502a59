"""Partitioned folders that are updated by key, rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.stores.versioned import VersionedFolder

HOURS_PER_PARTITION = 6
NUM_HASH_PARTITIONS = 8


def partition_by_hours(
    epoch_hour: Column, hours_per_part: int = HOURS_PER_PARTITION
) -> Column:
    """Return a partition expression that groups consecutive hours. Use fewer hours for higher-volume feeds."""
    return F.floor(epoch_hour / hours_per_part)


def partition_by_hash(key: str, num_partitions: int = NUM_HASH_PARTITIONS) -> Column:
    """Return an expression that hashes ``key`` into a fixed number of partitions, for keys with no time component."""
    return F.pmod(F.xxhash64(key), F.lit(num_partitions))


class KeyedFolder:
    """A folder partitioned by ``partition_expr``, which must depend only on the row key and must never change.

    Updates are atomic, and they read, shuffle and rewrite only the partitions that contain the affected keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_expr: Column,
        file_format: str = "parquet",
    ):
        self._folder = VersionedFolder(spark, path, schema, "part", file_format)
        self._part = partition_expr.cast("long")

    def companion(self, path: str, schema: StructType) -> "KeyedFolder":
        """Return a folder at ``path`` with the same partitioning."""
        return KeyedFolder(self._folder.spark, path, schema, self._part)

    def parts(self) -> list[int]:
        """Return the IDs of the non-empty partitions."""
        return [int(partition) for partition in self._folder.partitions()]

    def parts_of(self, df: DataFrame) -> list[int]:
        """Collect the partition IDs for ``df``. The result is bounded by the time range or hash partition count."""
        return [
            partition for (partition,) in df.select(self._part).distinct().collect()
        ]

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default)."""
        return self._folder.read(
            None if partitions is None else set(map(str, partitions))
        )

    def replace(self, partitions: Sequence[int], df: DataFrame) -> DataFrame:
        """Overwrite ``partitions`` with ``df`` and return the rows read back from storage."""
        if not partitions:
            return self.read(partitions)
        output_df = df.select(*self._folder.schema.names, self._part.alias("part"))
        return self._folder.publish(output_df, set(map(str, partitions))).drop("part")

    def merge(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge ``df`` with the existing rows of its partitions using ``reduce_fn`` and return their new contents.

        The merge is idempotent as long as duplicate rows do not affect the result of ``reduce_fn``.
        """
        partitions = self.parts_of(df)
        return self.replace(
            partitions,
            reduce_fn(self.read(partitions).unionByName(df, allowMissingColumns=True)),
        )

    def superseded(self) -> list[str]:
        """Return the subfolders that are no longer referenced. Delete them only while no job is running."""
        return self._folder.superseded()
