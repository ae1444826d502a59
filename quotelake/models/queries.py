"""Entry points that fit the models to the exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.models import curves, garch, implied, liquidity, smile, surface
from quotelake.session import materialize
from quotelake.sources.exports import read_export, read_exports


def solve_implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Black-Scholes implied volatility at the mid price of each two-sided quote."""
    return implied.mid_volatilities(
        *read_exports(
            spark, data_dir, "quote_history", "option_listings", "index_ticks"
        )
    )


def repair_price_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mark price with its repaired value on the nearest monotonic price curve."""
    return curves.repair_prices(
        *read_exports(spark, data_dir, "quote_history", "option_listings")
    )


def fit_volatility_smile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic volatility smile per expiry and hour."""
    return smile.quadratic_smiles(
        *read_exports(
            spark, data_dir, "quote_history", "option_listings", "index_ticks"
        )
    )


def smile_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of all volatility smiles."""
    return smile.principal_components(
        *read_exports(spark, data_dir, "quote_history", "option_listings")
    )


def calibrate_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every open contract hourly on an arbitrage-free surface and include its mark IV where quoted."""
    history, listings, ticks = read_exports(
        spark, data_dir, "quote_history", "option_listings", "index_ticks"
    )
    surfaces = materialize(surface.fit_surfaces(history, listings, ticks), "surfaces")
    return surface.with_marks(surface.value_contracts(surfaces, listings), history)


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GARCH(1,1) parameters and next-hour volatility forecast for each underlying."""
    return garch.garch_forecasts(read_export(spark, data_dir, "index_ticks"))


def predict_next_hour_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's next-hour trade probability and actual outcome for the held-out hours."""
    return liquidity.next_hour_trades(
        read_export(spark, data_dir, "quote_history")
    ).rows


def impute_iv_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's observed volatility spread and the spread predicted without its order book."""
    return liquidity.imputed_spreads(read_export(spark, data_dir, "quote_history")).rows


def cluster_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's liquidity features and tier (1 to 4)."""
    return liquidity.liquidity_tiers(read_export(spark, data_dir, "quote_history"))
