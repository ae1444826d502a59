"""Per-contract time series. Each window partition has one row per hour, so the time range bounds its size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.casts import parse_amount
from quotelake.functions.clock import hour_start
from quotelake.functions.numbers import finite, is_finite, sum_amounts
from quotelake.operators.latest import current_quotes
from quotelake.schemas import QUOTE_KEY

FORWARD_FILL_COLUMNS = ("mark_price", "mark_iv", "openinterest_contracts")


def build_hourly_grid(history: DataFrame, max_fill_hours: int = 24) -> DataFrame:
    """Resample each contract to an hourly series, forward-filling each measure with its latest finite value.

    Neither values nor rows are filled for more than ``max_fill_hours`` hours, or past the last quote.
    """
    time_window = Window.partitionBy("symbol").orderBy("hour_no")
    fill_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    last_finite_cols = (
        F.last(F.when(is_finite(name), F.struct("hour_no", name)), ignorenulls=True)
        .over(fill_window)
        .alias(name)
        for name in FORWARD_FILL_COLUMNS
    )
    next_quote_hour = F.lead("hour_no").over(time_window).alias("next_quoted")
    grid_hours = F.expr(
        f"sequence(hour_no, least(coalesce(next_quoted - 1, hour_no), hour_no + {max_fill_hours}))"
    )
    fill_exprs = (
        f"if(grid_hour - {name}.hour_no <= {max_fill_hours}, {name}.{name}, NULL) AS {name}"
        for name in FORWARD_FILL_COLUMNS
    )
    return (
        current_quotes(history, *FORWARD_FILL_COLUMNS)
        .select("symbol", "hour_no", next_quote_hour, *last_finite_cols)
        .withColumn("grid_hour", F.explode(grid_hours))
        .select(
            "symbol",
            hour_start(F.col("grid_hour")).alias("hour_start"),
            F.expr("grid_hour = hour_no AS quoted"),
            *map(F.expr, fill_exprs),
        )
    )


def build_daily_bars(history: DataFrame) -> DataFrame:
    """Build daily OHLCV bars per contract from its traded hours, with the day's last open interest."""
    measures = map(finite, ("open", "high", "low", "close", "openinterest_contracts"))
    quotes = current_quotes(
        history,
        *measures,
        parse_amount("volume_contracts"),
        parse_amount("volume_usdt"),
    )
    is_traded = F.col("volume_contracts") > 0

    def value_if_traded(name: str) -> Column:
        return F.when(is_traded, F.col(name))

    def hour_if_not_null(value: Column) -> Column:
        return F.when(value.isNotNull(), F.col("hour"))

    open_interest = F.col("openinterest_contracts")
    return quotes.groupBy("date", "symbol").agg(
        F.count("*").alias("quotes"),
        F.count_if(is_traded).alias("traded_hours"),
        F.min_by("open", hour_if_not_null(value_if_traded("open")))
        .cast("float")
        .alias("open"),
        F.max(value_if_traded("high")).cast("float").alias("high"),
        F.min(value_if_traded("low")).cast("float").alias("low"),
        F.max_by("close", hour_if_not_null(value_if_traded("close")))
        .cast("float")
        .alias("close"),
        sum_amounts(value_if_traded("volume_contracts")).alias("volume_contracts"),
        sum_amounts(value_if_traded("volume_usdt")).alias("volume_usdt"),
        F.max_by(open_interest, hour_if_not_null(open_interest))
        .cast("float")
        .alias("open_interest"),
    )


def compute_rolling_activity(history: DataFrame) -> DataFrame:
    """Compute the contract's rolling 24-hour volume, VWAP and change in open interest at each quote."""
    time_window = Window.partitionBy("symbol").orderBy("hour_no")

    def trailing_sum(amount_expr: str) -> Column:
        # Spark recomputes a sliding frame for every row. Subtracting two running totals is O(1) per row and exact here.
        current_window, lagged_window = (
            time_window.rangeBetween(Window.unboundedPreceding, end) for end in (0, -24)
        )
        return F.sum(F.expr(amount_expr)).over(current_window) - F.coalesce(
            F.sum(F.expr(amount_expr)).over(lagged_window), F.lit(0)
        )

    quotes = current_quotes(
        history,
        parse_amount("volume_contracts").alias("contracts"),
        parse_amount("volume_usdt").alias("money"),
        finite("openinterest_contracts").alias("interest"),
    )
    turnover, volume = (
        trailing_sum(f"if(contracts > 0 AND money > 0, {name}, 0)")
        for name in ("money", "contracts")
    )
    return quotes.select(
        *QUOTE_KEY,
        trailing_sum("1").alias("quotes_24h"),
        trailing_sum("if(contracts > 0, contracts, 0)")
        .cast("decimal(28,2)")
        .alias("volume_24h"),
        F.try_divide(turnover.cast("double"), volume.cast("double")).alias("vwap_24h"),
        (
            F.col("interest")
            - F.max("interest").over(time_window.rangeBetween(-24, -24))
        ).alias("interest_change_24h"),
    )
