"""Roll back bad or duplicate loads from the clean table and the curated outputs derived from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake import storage
from quotelake.operators.layers import curate_quotes
from quotelake.schemas import CURATED_SCHEMA, QUOTE_KEY
from quotelake.session import materialize, materialize_split
from quotelake.sinks.files import write_folder
from quotelake.sources.documents import parse_documents
from quotelake.sources.files import read_folder
from quotelake.stores.collections import JsonCollection
from quotelake.stores.tables import Table

_COPIES_PER_TASK = 10_000

# Maximum Bloom filter size in 64-bit words. Saturation only sends more false positives to the exact match.
_FILTER_WORDS = 1 << 19


def take_back_loads(
    table: Table, curated_path: str, collection: JsonCollection, load_ids: Sequence[int]
) -> None:
    """Roll back the given loads from the table, the curated folder and the collection.

    Curated rows have no load ID, so they are matched by value and one is removed per rolled-back row. The folder and
    collection never drop below the counts the remaining loads account for, and the table is updated last, so an
    interrupted run is safe to retry. A partially written folder is rebuilt from the remaining loads.

    The folder and collection are each read once. Only rows that may share a key with the given loads are shuffled.
    """
    history = table.read(allow_empty=True)
    is_bad_load = F.col("load_id").isin(list(load_ids))
    if history.filter(is_bad_load).isEmpty():
        return
    quote = F.struct(*CURATED_SCHEMA.names).alias("quote")
    count_exprs = F.count_if(is_bad_load).alias("bad"), F.count_if(~is_bad_load).alias(
        "good"
    )
    curated = curate_quotes(history, keep=["load_id"])
    bloom_filter = materialize(
        _build_bloom_filter(curated.filter(is_bad_load)), "affected"
    )
    candidates = _flag_bloom_matches(bloom_filter, curated).filter("suspect")
    rollback_counts = materialize(
        candidates.groupBy(quote).agg(*count_exprs).filter("bad > 0"), "losses"
    )

    if storage.exists(table.spark, f"{curated_path}/_SUCCESS"):
        candidates, unaffected = _split_by_bloom_filter(
            bloom_filter, read_folder(table.spark, curated_path, CURATED_SCHEMA), quote
        )
        retained = _subtract_rows(
            candidates.withColumn("stored", F.col("quote")), rollback_counts
        )
        remaining = unaffected.select("quote.*").union(retained.select("stored.*"))
    else:
        remaining = curate_quotes(history.filter(~is_bad_load)).select(
            *CURATED_SCHEMA.names
        )
    write_folder(remaining, curated_path)
    key_schema = curated.select(*QUOTE_KEY).schema
    keyed_documents = parse_documents(
        collection.bodies(allow_empty=True), key_schema, keep=["body"], far_years=True
    )
    candidates, unaffected = _split_by_bloom_filter(
        bloom_filter, keyed_documents, F.col("body")
    )
    documents = parse_documents(
        candidates, CURATED_SCHEMA, keep=["body"], far_years=True
    )
    retained = _subtract_rows(
        materialize(documents.select(quote, F.col("body").alias("stored")), "suspects"),
        rollback_counts,
    )
    collection.replace_bodies(unaffected.union(retained))
    table.replace(history.filter(~is_bad_load))


def _bloom_word_and_mask() -> tuple[Column, Column]:
    """Return the Bloom filter word index and two-bit mask for a row's key."""
    hash_sql = f"xxhash64({', '.join(QUOTE_KEY)})"
    mask_sql = f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63))"
    return F.expr(f"pmod(shiftright({hash_sql}, 12), {_FILTER_WORDS})"), F.expr(
        mask_sql
    )


def _build_bloom_filter(rows: DataFrame) -> DataFrame:
    """Build a sparse Bloom filter of the rows' keys, with one (``word``, ``bits``) row per non-zero word."""
    word_index, mask = _bloom_word_and_mask()
    return rows.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))


def _flag_bloom_matches(bloom_filter: DataFrame, rows: DataFrame) -> DataFrame:
    """Add a boolean ``suspect`` column that is true when the row's key may be in the Bloom filter."""
    word_index, mask = _bloom_word_and_mask()
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("word"), "left")
    return joined.select(
        *rows.columns, F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("suspect")
    )


def _split_by_bloom_filter(
    bloom_filter: DataFrame, rows: DataFrame, content: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible Bloom filter matches and definite non-matches, selecting ``content`` from each.

    Both results are materialized, so they can safely be used to overwrite the source.
    """
    return materialize_split(
        _flag_bloom_matches(bloom_filter, rows).select(content, "suspect"),
        "suspect",
        "screened",
    )


def _subtract_rows(rows: DataFrame, rollback_counts: DataFrame) -> DataFrame:
    """Return the ``stored`` values that remain after subtracting the rolled-back rows.

    Duplicates are aggregated into counts, decremented, and then exploded back into rows in batches.
    """
    # Spark reuses scans and shuffles across the two joins as long as they have the same columns and null filter.
    rows = rows.filter("quote IS NOT NULL")
    unaffected = rows.join(rollback_counts, "quote", "left").filter(
        "bad IS NULL AND good IS NULL"
    )
    variant_counts = (
        rows.join(rollback_counts, "quote")
        .groupBy("quote", "bad", "good", "stored")
        .agg(F.count("*").alias("copies"))
    )
    quote_window = Window.partitionBy("quote")
    delete_count = F.least("bad", F.sum("copies").over(quote_window) - F.col("good"))
    # When documents for the same quote differ in user-added fields, delete the shortest first.
    running_total = F.sum("copies").over(
        quote_window.orderBy(F.length(F.col("stored").cast("string")), "stored")
    )
    batches = variant_counts.withColumn(
        "kept", F.least("copies", running_total - delete_count)
    ).filter("kept > 0")
    batches = batches.selectExpr(
        "stored", f"explode(sequence(kept, 1, -{_COPIES_PER_TASK})) AS due"
    ).hint("rebalance")
    retained = batches.selectExpr(
        f"explode(array_repeat(stored, int(least(due, {_COPIES_PER_TASK})))) AS stored"
    )
    return unaffected.select("stored").union(retained)
