"""Data quality checks for hourly time series: gaps, stale order books and outliers.

Every window operates on one row per series and hour, so its partition size is bounded by the time range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.clock import to_epoch_hour, hour_start
from quotelake.functions.numbers import finite, is_positive_finite
from quotelake.operators.latest import current_quotes
from quotelake.schemas import QUOTE_KEY

BOOK_COLUMNS = ("best_bid_price", "best_ask_price", "best_bid_qty", "best_ask_qty")

# Scale factor and recommended outlier threshold for the modified z-score of Iglewicz and Hoaglin.
MAD_TO_Z_SCORE = 0.6745
OUTLIER_Z_SCORE = 3.5


def series_gaps(history: DataFrame) -> DataFrame:
    """Find runs of missing hours between a contract's quotes so that they can be backfilled."""
    return _find_gaps(current_quotes(history), "symbol")


def tick_gaps(ticks: DataFrame) -> DataFrame:
    """Find runs of clock hours with no valid price for an underlying. Quotes in a gap are valued at a stale price."""
    valid_df = ticks.filter(is_positive_finite("price"))
    return _find_gaps(
        valid_df.select(
            "underlying", to_epoch_hour("ticked_at").alias("hour_no")
        ).distinct(),
        "underlying",
    )


def stale_books(history: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours in which the top of a two-sided book was unchanged."""
    books_df = current_quotes(history, *BOOK_COLUMNS)
    for name in BOOK_COLUMNS:
        books_df = books_df.filter(is_positive_finite(name))
    symbol_window = Window.partitionBy("symbol").orderBy("hour_no")
    expected_if_unchanged = F.lag(
        F.struct(F.expr("hour_no + 1 AS hour_no"), *BOOK_COLUMNS)
    ).over(symbol_window)
    runs_df = (
        books_df.withColumn(
            "moved", F.struct("hour_no", *BOOK_COLUMNS) != expected_if_unchanged
        )
        .withColumn("run", F.count_if("moved").over(symbol_window))
        .groupBy("symbol", "run", *BOOK_COLUMNS)
        .agg(
            hour_start(F.min("hour_no")).alias("run_start"),
            hour_start(F.max("hour_no")).alias("run_end"),
            F.count("*").alias("hours"),
        )
    )
    stale_runs_df = runs_df.filter(F.col("hours") >= min_hours)
    return stale_runs_df.select(
        "symbol", "run_start", "run_end", "hours", "best_bid_price", "best_ask_price"
    )


def volatility_spikes(
    history: DataFrame, min_quotes: int = 8, threshold: float = OUTLIER_Z_SCORE
) -> DataFrame:
    """Find quotes whose mark implied volatility is an outlier relative to the contract's daily median.

    Scores are based on the median absolute deviation (MAD), which is robust to the outliers themselves.
    """
    daily_window = Window.partitionBy("date", "symbol")
    return (
        current_quotes(history, finite("mark_iv"))
        .filter("mark_iv IS NOT NULL")
        .withColumns(
            {
                "quotes": F.count("*").over(daily_window),
                "median_iv": F.median("mark_iv").over(daily_window),
            }
        )
        .filter(F.col("quotes") >= min_quotes)
        .withColumn(
            "mad", F.median(F.expr("abs(mark_iv - median_iv)")).over(daily_window)
        )
        .withColumn(
            "score", F.try_divide(MAD_TO_Z_SCORE * F.expr("mark_iv - median_iv"), "mad")
        )
        .filter(F.abs("score") > threshold)
        .select(*QUOTE_KEY, "mark_iv", "median_iv", "mad", "score")
    )


def _find_gaps(hourly_df: DataFrame, key: str) -> DataFrame:
    next_observed_hour = F.lead("hour_no").over(
        Window.partitionBy(key).orderBy("hour_no")
    )
    intervals_df = hourly_df.select(
        key, F.expr("hour_no + 1 AS due"), next_observed_hour.alias("found")
    )
    return intervals_df.filter("found > due").select(
        key,
        hour_start(F.col("due")).alias("gap_start"),
        hour_start(F.col("found")).alias("gap_end"),
        F.expr("found - due AS gap_hours"),
    )
