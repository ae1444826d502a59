"""Document collections with one flat document per row, stored as JSON files or in MongoDB."""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake import storage
from quotelake.errors import EmptyInputError
from quotelake.functions.casts import quoted
from quotelake.functions.json_text import with_fields, without_fields
from quotelake.functions.labels import deduplicate_column_names
from quotelake.operators.audit import require_rows
from quotelake.operators.salting import MIN_HOT_ROWS, SaltedFacts
from quotelake.schemas import QUOTE_KEY, TEXT, build_schema
from quotelake.session import materialize, materialize_split, scoped_settings
from quotelake.sinks.files import write_folder
from quotelake.sources.documents import parse_documents
from quotelake.sources.files import empty_dataframe, read_folder

DOCUMENTS_PER_REQUEST = 25_000

# Compress the files because every document repeats the field names. Gzip is not splittable, so cap the file size.
_FILE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "25000",
}


class Collection(ABC):
    """A named collection of documents."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def read(
        self, schema: StructType | None = None, allow_empty: bool = False
    ) -> DataFrame:
        """Read all documents, inferring the schema if none is given. Raise if empty, unless ``allow_empty`` is set."""
        documents = self._load(schema)
        return (
            documents
            if allow_empty
            else require_rows(documents, f"Collection {self.name}")
        )

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append one document per row."""

    @abstractmethod
    def merge(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by ``keys``, preserving any document fields that are not in ``df``.

        ``df`` must have one row per key. Key matching is null-safe.
        """

    @abstractmethod
    def _load(self, schema: StructType | None) -> DataFrame: ...


class JsonCollection(Collection):
    """A collection stored as gzipped JSON Lines files under the path ``name``. Uncompressed files are also read.

    Rewrites go to a new subfolder that is swapped in atomically, so the old documents stay readable until the swap.
    """

    def __init__(self, spark: SparkSession, name: str):
        super().__init__(spark, name)
        self._location = storage.TableLocation(spark, name)

    def append(self, df: DataFrame) -> None:
        write_folder(
            df,
            self._location.current(),
            "append",
            file_format="json",
            options=_FILE_OPTIONS,
        )

    def merge(self, df: DataFrame, keys: Sequence[str]) -> None:
        key = F.struct(*keys).alias("key")
        existing = parse_documents(
            self.bodies(allow_empty=True),
            df.select(*keys).schema,
            ["body"],
            far_years=True,
        )
        target = materialize(
            existing.select(
                key, "body", F.monotonically_increasing_id().alias("number")
            ),
            "documents",
        )
        # A single count per existing key identifies both new rows and hot keys to salt, even those not in the batch.
        with_counts = df.select(key, F.struct("*").alias("values")).join(
            target.groupBy("key").count(), "key", "full"
        )
        is_hot_key = F.col("count") >= MIN_HOT_ROWS
        batch = with_counts.filter(F.isnotnull("values") | is_hot_key).withColumn(
            "found", F.isnotnull("count")
        )
        matched, unmatched = materialize_split(batch, "found", "batch")
        updated_body = with_fields(without_fields("body", df.columns), F.col("values"))
        joined = SaltedFacts(
            target, ["key"], "number", matched.filter(is_hot_key)
        ).join(matched, "left")
        merged = joined.select(
            F.when(F.isnull("values"), F.col("body"))
            .otherwise(updated_body)
            .alias("body")
        )
        self.replace_bodies(
            merged.union(unmatched.select(with_fields(F.lit("{}"), F.col("values"))))
        )

    def bodies(self, allow_empty: bool = False) -> DataFrame:
        """Return each document's JSON text as ``body``. Raise if empty, unless ``allow_empty`` is set."""
        folder = self._location.current()
        exists = storage.exists(self.spark, folder)
        lines = (
            self.spark.read.text(folder).toDF("body")
            if exists
            else empty_dataframe(self.spark, build_schema(body=TEXT))
        )
        return lines if allow_empty else require_rows(lines, f"Collection {self.name}")

    def append_bodies(self, bodies: DataFrame) -> None:
        """Append each JSON object in the ``body`` column as a document."""
        _write_json_lines(bodies, self._location.current())

    def replace_bodies(self, bodies: DataFrame) -> None:
        """Overwrite the collection with the given JSON objects, which may be derived from its current documents."""
        folder = self._location.fresh()
        _write_json_lines(bodies, folder)
        self._location.move_to(folder)

    def _load(self, schema: StructType | None) -> DataFrame:
        folder = self._location.current()
        if not storage.exists(self.spark, folder):
            raise EmptyInputError(f"Collection {self.name} does not exist")
        if schema:
            return read_folder(self.spark, folder, schema, "json")
        with scoped_settings(self.spark, {"spark.sql.caseSensitive": "true"}):
            df = self.spark.read.json(folder, self._inferred_schema(folder))
            unique_names = deduplicate_column_names(df.columns)
            # Fields that differ only in case can be resolved only while case sensitivity is enabled.
            return (
                df
                if unique_names == df.columns
                else materialize(df.toDF(*unique_names), "documents")
            )

    def _inferred_schema(self, folder: str) -> StructType:
        """Infer a schema that fits all documents. Spark ignores empty strings, so keep fields with them as strings."""
        schema = self.spark.read.json(folder).schema
        non_string_columns = [field.name for field in schema if field.dataType != TEXT]
        if not non_string_columns:
            return schema
        strings_df = self.spark.read.json(
            folder, build_schema(**dict.fromkeys(non_string_columns, TEXT))
        )
        has_empty = strings_df.selectExpr(
            *(f"bool_or({quoted(name)} = '')" for name in non_string_columns)
        ).first()
        return build_schema(
            schema, **dict.fromkeys(compress(non_string_columns, has_empty), TEXT)
        )


class MongoCollection(Collection):
    """A MongoDB collection, accessed through the MongoDB Spark Connector (version 10 or later).

    If ``uri`` is omitted, the connector uses the session's ``spark.mongodb.*`` settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        name: str,
        uri: str | None = None,
        shard_key: Sequence[str] = QUOTE_KEY,
    ):
        super().__init__(spark, name)
        self.address = {"database": database, "collection": name} | (
            {"connection.uri": uri} if uri else {}
        )
        self.shard_key = shard_key

    def append(self, df: DataFrame) -> None:
        # The connector upserts by ID, so a task retried after executor loss does not create duplicates.
        document_id = F.concat_ws(
            "-", F.lit(uuid.uuid4().hex), F.monotonically_increasing_id()
        )
        documents = df if "_id" in df.columns else df.withColumn("_id", document_id)
        self._write(documents)

    def merge(self, df: DataFrame, keys: Sequence[str]) -> None:
        # The connector updates only one document per key, so the collection should be deduplicated first.
        self._write(
            df,
            idFieldList=",".join(keys),
            operationType="update",
            upsertDocument="true",
        )

    def _load(self, schema: StructType | None) -> DataFrame:
        return self.spark.read.load(format="mongodb", schema=schema, **self.address)

    def _write(self, documents: DataFrame, **options: str) -> None:
        documents.write.format("mongodb").mode("append").options(
            **self.address,
            **options,
            shardKey=json.dumps(dict.fromkeys(self.shard_key, 1)),
            replaceDocument=False,
            maxBatchSize=DOCUMENTS_PER_REQUEST,
        ).save()


def _write_json_lines(bodies: DataFrame, folder: str) -> None:
    # JSON allows unescaped line breaks only between tokens, so replacing them with spaces is safe.
    bodies.select(F.regexp_replace("body", r"[\r\n]", " ")).write.options(
        **_FILE_OPTIONS
    ).mode("append").text(folder)
