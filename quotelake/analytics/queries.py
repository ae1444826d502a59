"""Entry points that run the market reports on the exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.analytics import chains, distribution, market, series, volatility, volume
from quotelake.session import scratch_folder
from quotelake.sinks.files import save_and_read
from quotelake.sources.exports import read_export, read_exports
from quotelake.stores.collections import JsonCollection


def fill_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's hourly marks and open interest, forward-filled for up to 24 hours."""
    return series.build_hourly_grid(read_export(spark, data_dir, "quote_history"))


def daily_contract_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one OHLCV bar per contract and day."""
    return series.build_daily_bars(read_export(spark, data_dir, "quote_history"))


def rolling_contract_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote with its contract's activity over the trailing 24 hours."""
    return series.compute_rolling_activity(
        read_export(spark, data_dir, "quote_history")
    )


def top_traded_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten contracts by turnover per underlying and day."""
    return volume.rank_most_traded(
        *read_exports(spark, data_dir, "quote_history", "option_listings")
    )


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call and put volume by date, underlying and expiry, with subtotals."""
    return volume.aggregate_volume(
        *read_exports(spark, data_dir, "quote_history", "option_listings")
    )


def spread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the curated layer's high-low and volatility spreads by underlying, type and hour of day."""
    return volume.aggregate_spreads_by_hour(
        read_export(spark, data_dir, "quote_history")
    )


def quotes_with_index_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote with the underlying's spot price as of the end of its hour."""
    return market.get_priced_quotes(
        *read_exports(
            spark, data_dir, "quote_history", "option_listings", "index_ticks"
        )
    )


def latest_chain_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current option chains as one document per expiry and read them back as one row per strike."""
    snapshot = chains.get_current_chains(
        *read_exports(spark, data_dir, "quote_history", "option_listings")
    )
    documents = chains.build_chain_documents(snapshot)
    collection = JsonCollection(spark, scratch_folder(spark, "chains"))
    collection.append(documents)
    published = collection.read(documents.schema, allow_empty=True)
    return published.select("*", F.inline("strikes")).select(*snapshot.columns)


def greek_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open-interest-weighted Greeks per underlying, hour and type."""
    return chains.aggregate_greeks(
        *read_exports(spark, data_dir, "quote_history", "option_listings")
    )


def put_call_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward price implied by put-call parity, per expiry and hour."""
    return chains.compute_implied_forwards(
        *read_exports(spark, data_dir, "quote_history", "option_listings")
    )


def strike_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertical spread arbitrage: quotes whose bid exceeds the ask at a more favorable strike."""
    return chains.find_vertical_arbitrage(
        *read_exports(spark, data_dir, "quote_history", "option_listings")
    )


def max_pain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settlement price that minimizes the total payout, per day and expiry."""
    return chains.compute_max_pain_strikes(
        *read_exports(spark, data_dir, "quote_history", "option_listings")
    )


def atm_term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly at-the-money implied volatility at 7-, 30- and 90-day tenors."""
    return volatility.compute_term_structure(
        *read_exports(spark, data_dir, "quote_history", "option_listings")
    )


def delta_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25-delta put/call volatility skew per expiry and hour."""
    return volatility.compute_delta_skew(
        *read_exports(spark, data_dir, "quote_history", "option_listings")
    )


def realized_vs_implied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each underlying's daily realized and implied volatility."""
    return volatility.compute_realized_and_implied_volatility(
        *read_exports(spark, data_dir, "quote_history", "index_ticks")
    )


def volatility_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each underlying's top three peers by implied volatility correlation."""
    return volatility.find_correlated_peers(
        *read_exports(spark, data_dir, "quote_history", "option_listings")
    )


def volatility_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group underlyings by implied volatility correlation."""
    return volatility.find_correlated_groups(
        *read_exports(spark, data_dir, "quote_history", "option_listings")
    )


def approx_active_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contracts per underlying for each day and its trailing week, from stored daily sketches."""
    sketches = distribution.build_contract_sketches(
        read_export(spark, data_dir, "quote_history")
    )
    return distribution.estimate_active_contracts(
        save_and_read(sketches, scratch_folder(spark, "contract-sketches"))
    )


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the volatility spread."""
    return distribution.estimate_spread_quantiles(
        read_export(spark, data_dir, "quote_history")
    )


def heavy_underlyings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find underlyings that account for more than one percent of a date's rows."""
    return distribution.find_dominant_underlyings(
        read_export(spark, data_dir, "quote_history")
    )


def shard_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split points that distribute the curated documents across 16 shards."""
    return distribution.compute_shard_ranges(
        read_export(spark, data_dir, "quote_history")
    )
