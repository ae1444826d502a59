"""Data quality checks for the clean table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.casts import quoted, build_cast_expression
from quotelake.functions.clock import has_valid_hour, hour_start, quote_epoch_hour
from quotelake.functions.labels import matching_condition_names
from quotelake.operators.audit import log_counts, require_rows
from quotelake.operators.latest import has_full_key
from quotelake.operators.ranks import top_n_per_group
from quotelake.operators.salting import SaltedFacts
from quotelake.schemas import DOUBLE, MEASURES, QUOTE_COLUMNS, QUOTE_KEY
from quotelake.session import scoped_settings
from quotelake.sources.files import read_folder

# The violation predicate for each rule. Spark sorts NaN above infinity, so one comparison tests for both.
VALIDATION_RULES = {
    "missing_key": "date IS NULL OR hour IS NULL OR symbol IS NULL",
    "bad_hour": "hour NOT BETWEEN 0 AND 23",
    "not_finite": " OR ".join(
        f"abs({quoted(name)}) >= float('inf')" for name in MEASURES
    ),
    "high_below_low": "float('-inf') < high AND high < low AND low < float('inf')",
    "crossed_book": "0 < best_ask_price AND best_ask_price < best_bid_price AND best_bid_price < float('inf')",
    "negative_volume": f"{build_cast_expression('volume_contracts', DOUBLE)} < 0",
    "unlisted": "symbol IS NOT NULL AND listing IS NULL",
    "listing_mismatch": "listing IS NOT NULL AND NOT (underlying <=> listing.underlying AND type <=> listing.type)",
    "outside_life": "starts_at < listing.listed_at OR starts_at >= listing.expires_at",
}

VALID, QUARANTINED = "valid", "quarantined"


def with_rule_violations(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Add a ``rules`` column listing the validation rules that each quote violates."""
    listing_terms_df = listings.select(
        "symbol",
        F.struct("underlying", "type", "listed_at", "expires_at").alias("listing"),
    )
    return (
        SaltedFacts(history, ["symbol"], "row_id")
        .join(listing_terms_df, "left")
        .withColumn(
            "starts_at", F.when(has_valid_hour(), hour_start(quote_epoch_hour()))
        )
        .select(
            *history.columns, matching_condition_names(VALIDATION_RULES).alias("rules")
        )
    )


def partition_by_validity(
    history: DataFrame, listings: DataFrame, output_path: str
) -> DataFrame:
    """Write each quote to the ``verdict=valid`` or ``verdict=quarantined`` partition in a single pass.

    Returns the quarantined quotes with their violated ``rules``.
    """
    verdict = F.when(F.size("rules") == 0, VALID).otherwise(QUARANTINED)
    checked_df = with_rule_violations(history, listings).withColumn("verdict", verdict)
    # Keep a concurrent writer open for each verdict partition so that tasks do not have to sort their rows first.
    with scoped_settings(
        history.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        checked_df.write.option("partitionOverwriteMode", "static").parquet(
            output_path, "overwrite", "verdict"
        )
    stored_df = read_folder(history.sparkSession, output_path, checked_df.schema)
    quarantined_df = stored_df.filter(F.col("verdict") == QUARANTINED).drop("verdict")
    log_counts(quarantined_df.select(F.explode("rules")), "Quotes per broken rule")
    return quarantined_df


def load_audit(history: DataFrame) -> DataFrame:
    """Count the rows in each load that duplicate an earlier row, lack a key, restate an existing key or are new.

    No sort is needed. One aggregation finds the first row in each set of duplicates. A second, over fewer columns,
    summarizes each load and finds the first row for each key. The remaining counts are derived by subtraction.
    """
    require_rows(history, "The clean table")
    deduplicated_df = history.groupBy(*QUOTE_COLUMNS).agg(
        F.min_by("load_id", "row_id").alias("load")
    )
    projected_df = history.selectExpr(
        *QUOTE_KEY, "load_id", "row_id", "load_id AS load", "date AS day"
    )
    key_and_load_stats_df = projected_df.groupingSets(
        [QUOTE_KEY, ["load_id"]], *QUOTE_KEY, "load_id"
    ).agg(
        F.min_by("load", "row_id").alias("load"),
        F.when(F.grouping("load_id") == 0, F.count("*")).alias("rows"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    classified_df = key_and_load_stats_df.withColumn(
        "finding", F.when(has_full_key(), "new")
    ).unionByName(
        deduplicated_df.select(
            "load",
            F.when(has_full_key(), "keyed").otherwise("keyless").alias("finding"),
        ),
        True,
    )
    load_stats_df = classified_df.groupBy(F.col("load").alias("load_id")).agg(
        F.sum("rows").alias("row_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *(
            F.expr(f"count_if(finding = '{name}') AS {name}_count")
            for name in ("keyed", "keyless", "new")
        ),
    )
    return load_stats_df.selectExpr(
        "load_id",
        "row_count",
        "first_date",
        "last_date",
        "row_count - keyed_count - keyless_count AS repeated_rows",
        "keyless_count AS keyless_rows",
        "keyed_count - new_count AS restated_rows",
        "new_count AS new_rows",
        "keyed_count + keyless_count = 0 AS is_rerun",
    )


def load_previews(history: DataFrame, rows: int = 5, seed: int = 0) -> DataFrame:
    """Return a random sample of each load with the load's row count. Sampling depends only on the row IDs and seed."""
    sample_df = top_n_per_group(
        history, ["load_id"], [F.xxhash64(F.lit(seed), "row_id"), "row_id"], rows
    )
    row_counts_df = history.groupBy("load_id").agg(F.count("*").alias("load_rows"))
    return sample_df.join(row_counts_df, "load_id").select(
        "row_id", "load_id", *QUOTE_COLUMNS, "load_rows"
    )
