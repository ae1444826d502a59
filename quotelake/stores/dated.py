"""Date-partitioned folders that support reading and overwriting selected partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake import storage
from quotelake.functions.clock import Dates
from quotelake.schemas import LONG, build_schema
from quotelake.sinks.files import overwrite_partitions, write_folder
from quotelake.sources.files import partition_name, read_partitions


class DatePartitionedFolder:
    """An unversioned folder partitioned by ``date``, for results that can be rebuilt from their source."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the given dates (all by default). Return an empty DataFrame if nothing has been written yet."""
        return read_partitions(
            self.spark, self.path, self._folders(dates), self.schema, self.file_format
        )

    def rebuild(self, df: DataFrame, dates: Dates) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, truncating those that have no rows in ``df``."""
        written_dates = overwrite_partitions(df, self.path, ["date"], self.file_format)
        if empty_dates := set(dates) - set(written_dates):
            for folder in self._folders(empty_dates):
                write_folder(
                    self.read([]).drop("date"), folder, file_format=self.file_format
                )

    def _folders(self, dates: Dates | None) -> list[str]:
        names = storage.list_names(self.spark, self.path)
        if dates is not None:
            names = sorted(
                {partition_name("date", day) for day in dates}.intersection(names)
            )
        return [f"{self.path}/{name}" for name in names]


class BatchLog(DatePartitionedFolder):
    """A date-partitioned folder that is appended to in batches. A replayed batch overwrites its own partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, build_schema(schema, batch_id=LONG))

    def put_batch(self, df: DataFrame, batch_id: int) -> list[str | None]:
        """Write a batch and return the dates it contains."""
        batch_df = df.withColumn("batch_id", F.lit(batch_id))
        return overwrite_partitions(
            batch_df, self.path, ["date", "batch_id"], gather=False
        )
