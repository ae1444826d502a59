"""Run the data quality checks on the exports in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.quality import documents, files, history, raw, series
from quotelake.session import scratch_folder
from quotelake.sources.exports import read_export, read_exports


def quarantine_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw records that contain unparseable values and return those values."""
    raw_df = read_export(spark, data_dir, "raw_quotes")
    folder = scratch_folder(spark, "readability")
    return raw.quarantine_unparseable(
        raw_df, f"{folder}/accepted", f"{folder}/quarantine"
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column by day to help detect changes in the feed."""
    return raw.profile_columns(read_export(spark, data_dir, "raw_quotes"))


def float_precision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the single-precision rounding error per underlying and measure."""
    return raw.precision_loss(read_export(spark, data_dir, "raw_quotes"))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per date across the raw, clean and curated layers."""
    return raw.reconcile_layer_counts(read_export(spark, data_dir, "raw_quotes"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quote arrival delays, which indicate how long a date must stay open for late data."""
    return raw.arrival_delays(read_export(spark, data_dir, "raw_quotes"))


def validate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean rows to valid and quarantined partitions and return one row per rule violation."""
    tables = read_exports(spark, data_dir, "quote_history", "option_listings")
    quarantined_df = history.partition_by_validity(
        *tables, scratch_folder(spark, "validation")
    )
    return quarantined_df.select("row_id", F.explode("rules").alias("rule"))


def audit_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows that each load added to the clean table."""
    return history.load_audit(read_export(spark, data_dir, "quote_history"))


def sample_quotes_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five rows per load."""
    return history.load_previews(read_export(spark, data_dir, "quote_history"))


def reconcile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between the document collection and the clean table."""
    return documents.detect_document_drift(
        *read_exports(spark, data_dir, "quote_history", "quote_docs")
    )


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types observed in the stored documents."""
    return documents.profile_fields(read_export(spark, data_dir, "quote_docs"))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each contract's hourly time series."""
    return series.series_gaps(read_export(spark, data_dir, "quote_history"))


def index_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of whole hours in which an underlying's price feed had no valid ticks."""
    return series.tick_gaps(read_export(spark, data_dir, "index_ticks"))


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a contract's quotes were stale."""
    return series.stale_books(read_export(spark, data_dir, "quote_history"))


def volatility_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in mark implied volatility per contract and day."""
    return series.volatility_spikes(read_export(spark, data_dir, "quote_history"))
