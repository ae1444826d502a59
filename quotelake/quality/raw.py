"""Data quality checks for the raw layer, where the feed's original strings are still available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.casts import quoted, build_cast_expression
from quotelake.functions.clock import has_valid_hour, quote_epoch_hour, utc_date
from quotelake.functions.labels import matching_condition_names
from quotelake.functions.numbers import finite
from quotelake.operators.audit import log_counts
from quotelake.operators.conform import add_pushdown_barrier, conform_to_schema
from quotelake.operators.layers import is_traded, cast_quotes
from quotelake.operators.ranks import count_rows_where, nearest_rank, rank_values
from quotelake.schemas import (
    AMOUNT,
    CLEAN_SCHEMA,
    DATE,
    DOUBLE,
    FLOAT,
    INT,
    MEASURES,
    QUOTE_COLUMNS,
    TEXT,
)
from quotelake.sinks.files import save_and_read, write_folder

# The type each column is cast to at some stage between the raw and curated layers.
TARGET_TYPES = {
    "date": DATE,
    "hour": INT,
    "strike": AMOUNT,
    "volume_contracts": INT,
    **dict.fromkeys(MEASURES, FLOAT),
}

HALF_CENT = 0.005
LATE_AFTER_SECONDS = 3600


def quarantine_unparseable(
    raw_df: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Keep records out of the clean layer if any of their values would silently be cast to null.

    These records are written unchanged to the quarantine folder with their ``reasons``; the rest are cast and written
    to the accepted folder. Both outputs are deduplicated. Returns one row per quarantined record and reason, with the
    raw value that failed to parse.
    """
    cast_failure_conditions = {
        name: f"{quoted(name)} IS NOT NULL AND {build_cast_expression(name, data_type)} IS NULL"
        for name, data_type in TARGET_TYPES.items()
    }
    write_folder(_filter_parseable(raw_df).distinct(), accepted_path)
    checked_df = raw_df.withColumn(
        "reasons", matching_condition_names(cast_failure_conditions)
    )
    quarantined_df = save_and_read(
        checked_df.filter("size(reasons) > 0").distinct(), quarantine_path
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {quoted(name)}" for name in TARGET_TYPES
    )
    failures_df = quarantined_df.withColumn(
        "column_name", F.explode("reasons")
    ).selectExpr(
        "record_id", "column_name", f"CASE column_name {when_clauses} END AS raw_value"
    )
    log_counts(failures_df.select("column_name"), "Unreadable values per column")
    return failures_df


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile each quote column by landing day: null count, distinct count, maximum length and most frequent value."""
    unpivoted_df = raw_df.withColumn("landed_date", utc_date("landed_at")).unpivot(
        "landed_date", list(QUOTE_COLUMNS), "column_name", "value"
    )
    value_counts_df = unpivoted_df.groupBy("landed_date", "column_name", "value").agg(
        F.count("*").alias("copies")
    )
    is_not_null = F.col("value").isNotNull()
    return value_counts_df.groupBy("landed_date", "column_name").agg(
        F.sum("copies").alias("row_count"),
        count_rows_where(~is_not_null).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
        F.min(F.when(is_not_null, F.struct(-F.col("copies"), "value")))["value"].alias(
            "top_value"
        ),
        F.max(F.when(is_not_null, F.col("copies")).otherwise(0)).alias("top_count"),
    )


def precision_loss(raw_df: DataFrame) -> DataFrame:
    """Compute the error from casting raw values to the clean layer's single precision, per underlying and measure."""
    error_exprs = (
        f"abs({build_cast_expression(name, DOUBLE)} - double({build_cast_expression(name, FLOAT)})) AS {quoted(name)}"
        for name in MEASURES
    )
    errors_df = raw_df.selectExpr("record_id", "underlying", *error_exprs).distinct()
    return (
        errors_df.unpivot("underlying", list(MEASURES), "column_name", "error")
        .withColumn("error", finite("error"))
        .groupBy("underlying", "column_name")
        .agg(
            F.count("error").alias("value_count"),
            F.max("error").alias("max_error"),
            F.avg("error").alias("mean_error"),
            F.count_if(F.col("error") > HALF_CENT).alias("over_half_cent"),
        )
        .filter("value_count > 0")
    )


def reconcile_layer_counts(raw_df: DataFrame) -> DataFrame:
    """Count each date's raw rows by outcome: duplicate, curated, dropped fractional trade or untraded."""
    deduplicated_df = (
        cast_quotes(raw_df).groupBy(*QUOTE_COLUMNS).agg(F.count("*").alias("copies"))
    )
    outcome = (
        F.when(is_traded(), "curated")
        .when(is_traded(fractional=True), "lost_trade")
        .otherwise("untraded")
    )
    return (
        deduplicated_df.select("date", "copies", outcome.alias("fate"))
        .groupBy("date")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            F.count("*").alias("clean_rows"),
            *(
                F.expr(f"count_if(fate = '{name}') AS {name}_rows")
                for name in ("curated", "lost_trade", "untraded")
            ),
        )
    )


def arrival_delays(
    raw_df: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Summarize arrival delays per quote date and underlying, in seconds after the end of each quote's hour."""
    typed_df = cast_quotes(raw_df, ["record_id", "landed_at"]).filter(has_valid_hour())
    delay = F.unix_seconds("landed_at") - (quote_epoch_hour() + 1) * 3600
    delays_df = (
        typed_df.select("record_id", "date", "underlying", delay.alias("delay"))
        .distinct()
        .drop("record_id")
    )
    return (
        rank_values(delays_df, ["date", "underlying"], "delay")
        .groupBy("date", "underlying")
        .agg(
            F.sum("copies").alias("records"),
            count_rows_where(F.col("delay") > late_after_seconds).alias("late_records"),
            nearest_rank(F.col("delay"), 95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def _filter_parseable(raw_df: DataFrame) -> DataFrame:
    """Cast records and keep those that gain no nulls. Comparing null counts avoids parsing each value twice."""
    nulls_before = " + ".join(f"int({quoted(name)} IS NULL)" for name in TARGET_TYPES)
    nulls_after = " + ".join(
        f"int({build_cast_expression(name, data_type) if CLEAN_SCHEMA[name].dataType == TEXT else quoted(name)} IS NULL)"
        for name, data_type in TARGET_TYPES.items()
    )
    typed_df = conform_to_schema(
        raw_df.withColumn("_nulls", F.expr(nulls_before)),
        CLEAN_SCHEMA,
        ["record_id", "landed_at", "_nulls"],
    )
    return (
        add_pushdown_barrier(typed_df).filter(f"_nulls = {nulls_after}").drop("_nulls")
    )
