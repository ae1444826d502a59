"""Version history (SCD Type 2) of each quote.

A feed stuck in a loop can append one key billions of times. To handle this skew, a key's rows are split into blocks
of consecutive row IDs and processed independently instead of being sorted in one task. The windows that span a whole
key see only one summary row per block.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.labels import differing_fields
from quotelake.operators.latest import has_full_key
from quotelake.operators.salting import SaltedFacts
from quotelake.schemas import QUOTE_KEY, VALUE_COLUMNS
from quotelake.session import materialize

MAX_BLOCKS = 65_536
MIN_BLOCK_SIZE = 4_096

_BLOCK_KEY = [*QUOTE_KEY, "block"]


def version_history(history: DataFrame, block_size: int | None = None) -> DataFrame:
    """Return one row per quote version, with its validity interval and changed columns.

    Consecutive duplicates do not create a new version, but reverting to earlier values does.
    """
    keyed = history.filter(has_full_key())
    key_stats = keyed.groupBy(*QUOTE_KEY).agg(
        F.count("*").alias("count"),
        F.min("row_id").alias("row_id"),
        F.max("row_id").alias("last_row_id"),
        F.min("loaded_at").alias("valid_from"),
    )
    key_stats = materialize(key_stats, "quote-keys")
    # Most quotes are appended once. They need no comparison, so their values are never sorted.
    single_versions = key_stats.filter("count = 1").selectExpr(
        *QUOTE_KEY,
        "1 AS version_no",
        "row_id",
        "valid_from",
        "NULL AS valid_to",
        "array() AS changed_columns",
    )
    repeated = SaltedFacts(keyed, QUOTE_KEY, "row_id", key_stats).join(
        key_stats.filter("count > 1"), "left_semi"
    )
    return single_versions.union(
        _build_versions(repeated, block_size or _block_size(key_stats))
    )


def _block_size(key_stats: DataFrame) -> int:
    # Row IDs may be sparse, so use percentiles to keep outliers from inflating the block size.
    bounds = F.percentile_approx("row_id", 0.01, 1000), F.percentile_approx(
        "last_row_id", 0.99, 1000
    )
    low, high = key_stats.agg(*bounds).first()
    return max(MIN_BLOCK_SIZE, ((high or 0) - (low or 0)) // MAX_BLOCKS)


def _build_versions(history: DataFrame, block_size: int) -> DataFrame:
    rows = materialize(
        _detect_changes_within_blocks(history, block_size).filter(
            "previous IS NULL OR is_change"
        ),
        "changes",
    )
    block_heads = _detect_changes_across_blocks(rows.filter("previous IS NULL"))
    head_versions = block_heads.filter("opens_version").selectExpr(
        *QUOTE_KEY,
        "head_version AS version_no",
        "row_id",
        "loaded_at AS valid_from",
        "coalesce(next_change_at, later_block_change_at) AS valid_to",
        "changed_columns",
    )
    offsets = block_heads.filter("changes_in_block > 0").select(
        *_BLOCK_KEY, "head_version", "later_block_change_at"
    )
    intra_block_versions = (
        rows.filter("is_change")
        .withColumn(
            "changed_columns", differing_fields("previous", "quote", VALUE_COLUMNS)
        )
        .join(offsets, _BLOCK_KEY)
        .selectExpr(
            *QUOTE_KEY,
            "head_version + changes_so_far AS version_no",
            "row_id",
            "loaded_at AS valid_from",
            "coalesce(next_change_at, later_block_change_at) AS valid_to",
            "changed_columns",
        )
    )
    return head_versions.union(intra_block_versions).withColumn(
        "version_no", F.col("version_no").cast("int")
    )


def _detect_changes_within_blocks(history: DataFrame, block_size: int) -> DataFrame:
    asc_window = Window.partitionBy(*_BLOCK_KEY).orderBy("row_id")
    # Look ahead using a preceding frame in descending order, which Spark evaluates in linear time.
    desc_window = Window.partitionBy(*_BLOCK_KEY).orderBy(F.desc("row_id"))
    lookahead = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    block = F.expr(f"row_id div {block_size} AS block")
    quote = F.struct(*VALUE_COLUMNS).alias("quote")
    rows = history.select(*QUOTE_KEY, "row_id", "loaded_at", block, quote)
    return (
        rows.withColumn("previous", F.lag("quote").over(asc_window))
        .withColumn("is_change", F.expr("coalesce(quote != previous, false)"))
        .withColumn("changes_so_far", F.count_if("is_change").over(asc_window))
        .withColumns(
            {
                "next_change_at": F.last(
                    F.expr("if(is_change, loaded_at, NULL)"), ignorenulls=True
                ).over(lookahead),
                "changes_in_block": F.first("changes_so_far").over(desc_window),
                "last_change": F.first(
                    F.expr("if(is_change, quote, NULL)"), ignorenulls=True
                ).over(desc_window),
            }
        )
    )


def _detect_changes_across_blocks(block_heads: DataFrame) -> DataFrame:
    """Compare each block's first row with the previous block's last row, and number the versions across blocks."""
    asc_window = Window.partitionBy(*QUOTE_KEY).orderBy("block")
    lookahead = (
        Window.partitionBy(*QUOTE_KEY)
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_version_count = F.sum(F.expr("int(opens_version) + changes_in_block")).over(
        asc_window
    )
    first_change_at = F.expr("if(opens_version, loaded_at, next_change_at)")
    return (
        block_heads.withColumn(
            "previous", F.lag(F.coalesce("last_change", "quote")).over(asc_window)
        )
        .withColumn("opens_version", F.expr("NOT (quote <=> previous)"))
        .withColumn("previous", F.coalesce("previous", "quote"))
        .withColumn(
            "changed_columns", differing_fields("previous", "quote", VALUE_COLUMNS)
        )
        .withColumn("head_version", running_version_count - F.col("changes_in_block"))
        .withColumn(
            "later_block_change_at",
            F.last(first_change_at, ignorenulls=True).over(lookahead),
        )
    )
