"""Tests for the fitted models against brute-force references, mathematical invariants and held-out data."""

import itertools
import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotelake.analytics.sql import (
    HOURLY_RETURNS,
    LISTED_QUOTES,
    MEASURED_QUOTES,
    QUOTES_WITH_SPOT,
)
from quotelake.functions.pricing import implied_volatility, time_value
from quotelake.models import liquidity, queries, surface
from quotelake.models.curves import never_rising
from quotelake.models.smile import principal_components
from quotelake.session import create_small_dataframe
from quotelake.sources.exports import read_export
from tests import builders
from tests.builders import timestamp_at, date_hour_at
from tests.compare import collect_rows, run_sql

KEY = ["date", "hour", "symbol"]
CHAIN = ["underlying", "date", "hour", "expires_at"]


def to_pandas(df):
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def black_scholes(option_type, spot, strike, years, volatility):
    sign = 1 if option_type == "C" else -1
    total_vol = volatility * math.sqrt(years)
    d1 = math.log(spot / strike) / total_vol + total_vol / 2
    cdf_values = (math.erfc(-sign * d / math.sqrt(2)) / 2 for d in (d1, d1 - total_vol))
    return sign * (spot * next(cdf_values) - strike * next(cdf_values))


def roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_pricing_and_implied_volatility_round_trip(spark):
    cases = list(
        itertools.product(
            [100.0], [20.0, 95.0, 100.0, 400.0], [1e-4, 0.1, 2.0], [0.0101, 0.4, 3.0]
        )
    )
    options_df = create_small_dataframe(
        spark, cases, "spot double, strike double, years double, iv double"
    )
    pricing_cols = [options_df[name] for name in ("spot", "strike", "years")]
    price = time_value(*pricing_cols, options_df["iv"])
    priced_df = options_df.select("*", price, implied_volatility(*pricing_cols, price))
    for spot, strike, years, iv, value, solved_iv in priced_df.collect():
        assert value == pytest.approx(
            black_scholes("C" if strike > spot else "P", spot, strike, years, iv),
            abs=1e-11,
        )
        assert value < 1e-3 or solved_iv == pytest.approx(iv, rel=1e-9)


def test_implied_volatility_reproduces_mid_price(spark, folder):
    quotes = run_sql(
        f"""SELECT date, hour, symbol, type, spot, strike::DOUBLE, (best_bid_price + best_ask_price) / 2,
                   (epoch(expires_at) - epoch(hour_end)) / 31536000 AS years
            FROM {QUOTES_WITH_SPOT}
            WHERE spot > 0 AND years > 0 AND strike > 0 AND best_bid_price > 0 AND best_bid_price <= best_ask_price""",
        folder,
    )
    iv_rows = collect_rows(queries.solve_implied_volatility(spark, folder))
    assert sum(row[-1] is not None for row in iv_rows) > 100
    for (*key, option_type, spot, strike, mid, years), (*actual, iv) in zip(
        collect_rows(quotes), iv_rows, strict=True
    ):
        assert actual == [*key, spot, mid]
        min_price, max_price = (
            black_scholes(option_type, spot, strike, years, bound)
            for bound in (0.01, 10)
        )
        extrinsic_value = mid - max(
            spot - strike if option_type == "C" else strike - spot, 0
        )
        assert (iv is not None) == (
            min_price <= mid <= max_price and extrinsic_value >= 0.00001 * spot
        )
        if iv is not None:
            low, high = (
                black_scholes(option_type, spot, strike, years, iv * bump)
                for bump in (1 - 1e-7, 1 + 1e-7)
            )
            assert low <= mid <= high


def test_isotonic_regression_fits_each_curve_independently():
    curves = pa.array([[9.0], [1.0, 2.0, 6.0], [7.0], [5.0, 3.0, 4.0, 4.0, 1.0]]).slice(
        1
    )
    assert never_rising(curves).to_pylist() == [
        [3, 3, 3],
        [7],
        [5, 11 / 3, 11 / 3, 11 / 3, 1],
    ]


def test_volatility_smile_matches_least_squares_fit(spark, folder):
    marks_sql = f"SELECT *, ln(strike / spot) AS x FROM {QUOTES_WITH_SPOT} WHERE spot > 0 AND strike > 0 AND mark_iv > 0"
    expected = {}
    for chain, points in run_sql(marks_sql, folder).to_pandas().groupby(CHAIN):
        if points["strike"].nunique() >= 4:
            coefficients = np.polyfit(points["x"], points["mark_iv"], 2)
            rmse = np.sqrt(
                np.mean(
                    (np.polyval(coefficients, points["x"]) - points["mark_iv"]) ** 2
                )
            )
            expected[chain] = pytest.approx(
                (len(points), *coefficients[::-1], rmse), rel=1e-7, abs=1e-7
            )
    assert (
        expected
        and {
            row[:4]: row[4:]
            for row in collect_rows(queries.fit_volatility_smile(spark, folder))
        }
        == expected
    )


def test_smile_factors_are_covariance_eigenvectors(spark, folder):
    calls_sql = f"""SELECT *, floor(4 * delta) AS bucket FROM {LISTED_QUOTES}
                WHERE type = 'C' AND mark_iv > 0 AND delta >= 0 AND delta < 1"""
    smiles = (
        run_sql(calls_sql, folder)
        .to_pandas()
        .pivot_table("mark_iv", CHAIN, "bucket")
        .dropna()
    )
    factors = to_pandas(queries.smile_factors(spark, folder))
    assert len(factors) == 16 and set(factors["observations"]) == {len(smiles)}
    assert factors["variance"].is_monotonic_decreasing
    for _, component in factors.groupby("component"):
        vector = component["loading"].to_numpy()
        variance = component["variance"].iloc[0]
        assert smiles.cov().to_numpy() @ vector == pytest.approx(
            variance * vector, abs=1e-10
        )
        assert vector @ vector == pytest.approx(1) and max(vector, key=abs) > 0


def test_pca_returns_no_factors_with_too_few_smiles(spark):
    history_df = builders.make_history(spark, {"delta": 0.5, "mark_iv": 0.5})
    assert (
        principal_components(history_df, builders.make_listings(spark, {})).count() == 0
    )


def test_surface_prices_are_arbitrage_free(spark, folder):
    valuations = to_pandas(queries.calibrate_surface(spark, folder)).astype(
        {"strike": float}
    )
    assert not valuations.duplicated(KEY).any() and np.isfinite(
        valuations[["model_iv", "model_price"]]
    ).all(axis=None)
    is_put = valuations["type"] == "P"
    valuations["call"] = (
        valuations["model_price"] + is_put * (valuations["spot"] - valuations["strike"])
    ) / valuations["spot"]
    for _, snapshot in valuations.groupby(CHAIN[:3]):
        assert (
            snapshot.groupby(["strike", "expires_at"])["call"].agg(np.ptp).max() < 1e-12
        )
        grid = snapshot.pivot_table("call", "strike", "expires_at")
        assert not (grid.ffill(axis=1).diff(axis=1) < -1e-12).any(axis=None)
        for _, curve in grid.items():
            slopes = (
                np.diff(curve.dropna())
                / np.diff(curve.dropna().index)
                * snapshot["spot"].iloc[0]
            )
            assert all(np.diff([-1, *slopes, 0]) > -1e-7)


def test_surface_iv_matches_mark_iv_within_tolerance(spark, data_dir):
    valuations = to_pandas(queries.calibrate_surface(spark, data_dir))
    relative_errors = (valuations["model_iv"] / valuations["mark_iv"] - 1).abs()
    assert (
        relative_errors.median() < 0.01
        and relative_errors.quantile(0.9) < 0.03
        and relative_errors.isna().any()
    )


def test_surface_values_unquoted_contracts_and_ignores_outliers(spark):
    def true_iv(strike, hours):
        theta = 0.36 * hours / 8760
        z = 0.9 * math.log(strike / 100) / math.sqrt(theta * (1 + theta))
        return 0.6 * math.sqrt((1 - 0.4 * z + math.sqrt((z - 0.4) ** 2 + 1 - 0.16)) / 2)

    contracts = {
        f"{k}-{h}": (k, h)
        for k in range(80, 125, 5)
        for h in (100, 400, 900, 2000, 4000)
    }
    listing_rows = (
        {"symbol": symbol, "strike": Decimal(k), "expires_at": timestamp_at(8 + h)}
        for symbol, (k, h) in contracts.items()
    )
    marks = {
        symbol: true_iv(k, h)
        for symbol, (k, h) in contracts.items()
        if k != 105 and h in (400, 2000)
    } | {"90-400": 4.0}
    marks |= {"85-2000": 3e38, "115-2000": 1e-40}
    history_df = builders.make_history(
        spark, *({"symbol": symbol, "mark_iv": iv} for symbol, iv in marks.items())
    )
    listings_df = builders.make_listings(
        spark,
        *listing_rows,
        {"symbol": "not yet", "listed_at": timestamp_at(8)},
        {"expires_at": timestamp_at(8)},
    )
    surfaces_df = surface.fit_surfaces(
        history_df, listings_df, builders.make_ticks(spark, {})
    )
    assert collect_rows(surfaces_df.select("outliers", "converged")) == [(3, True)]
    actual = dict(
        collect_rows(
            surface.value_contracts(surfaces_df, listings_df).select(
                "symbol", "model_iv"
            )
        )
    )
    assert actual == pytest.approx(
        {symbol: true_iv(k, h) for symbol, (k, h) in contracts.items()}, rel=0.005
    )


@pytest.mark.parametrize("mark", [2.0**-10, 64.0])
def test_surface_fits_hour_with_only_extreme_marks(spark, mark):
    listings_df = builders.make_listings(spark, {})
    surfaces_df = surface.fit_surfaces(
        builders.make_history(spark, {"mark_iv": mark}),
        listings_df,
        builders.make_ticks(spark, {}),
    )
    assert surface.value_contracts(
        surfaces_df, listings_df
    ).first().model_iv == pytest.approx(mark)


def test_garch_is_no_worse_than_grid_search_and_reports_correct_loss(spark, folder):
    def evaluate_garch(squared_returns, alpha, beta):
        long_run_variance = variance = sum(squared_returns) / len(squared_returns)
        loss = 0
        for squared_return in squared_returns:
            loss += math.log(variance) + squared_return / variance
            variance = (
                long_run_variance * (1 - alpha - beta)
                + alpha * squared_return
                + beta * variance
            )
        return loss / len(squared_returns), math.sqrt(8760 * variance)

    returns_sql = f"""SELECT underlying, list(log_return ** 2 ORDER BY hour_start) FROM {HOURLY_RETURNS}
                 GROUP BY underlying HAVING count(*) >= 24 AND max(abs(log_return)) > 0"""
    returns = collect_rows(run_sql(returns_sql, folder))
    fits = collect_rows(queries.forecast_volatility(spark, folder))
    assert fits
    for (underlying, squared_returns), (*actual, alpha, beta, loss, forecast) in zip(
        returns, fits, strict=True
    ):
        assert (
            actual == [underlying, len(squared_returns)]
            and min(alpha, beta) >= 0
            and alpha + beta <= 0.999
        )
        assert (loss, forecast) == pytest.approx(
            evaluate_garch(squared_returns, alpha, beta)
        )
        assert (
            loss
            <= min(
                evaluate_garch(squared_returns, a / 20, b / 20)[0]
                for a in range(20)
                for b in range(20 - a)
            )
            + 1e-12
        )


def test_trade_predictions_cover_held_out_hours(spark, folder, data_dir):
    labels_sql = f"""WITH quotes AS {MEASURED_QUOTES}
        SELECT q.date, q.hour, q.symbol, (n.volume_contracts > 0) IS TRUE
        FROM quotes q JOIN quotes n ON n.symbol = q.symbol AND n.hour_start = q.hour_end
        QUALIFY dense_rank() OVER (ORDER BY q.hour_start DESC) <= 6"""
    predictions = liquidity.next_hour_trades(
        read_export(spark, folder, "quote_history")
    )
    assert collect_rows(predictions.rows.drop("probability")) == collect_rows(
        run_sql(labels_sql, folder)
    )
    actual = to_pandas(predictions.rows)
    auc = roc_auc(actual["traded_next"], actual["probability"])
    assert actual["probability"].between(
        0, 1
    ).all() and predictions.held_out_score == pytest.approx(auc, abs=0.002)
    assert folder != data_dir or auc > 0.7


def test_imputed_spreads_outperform_median_baseline(spark, folder, data_dir):
    roles_sql = f"""SELECT date, hour, symbol,
        CASE WHEN (best_sell_iv > best_buy_iv) IS NOT TRUE THEN 'impute'
             WHEN dense_rank() OVER (ORDER BY hour_start DESC) <= 6 THEN 'test' ELSE 'train' END
        FROM {MEASURED_QUOTES}"""
    predictions = liquidity.imputed_spreads(read_export(spark, folder, "quote_history"))
    assert collect_rows(predictions.rows.select(*KEY, "role")) == collect_rows(
        run_sql(roles_sql, folder)
    )
    actual = to_pandas(predictions.rows)
    train, test = (actual[actual["role"] == role] for role in ("train", "test"))
    mae = (test["predicted_spread"] - test["iv_spread"]).abs().mean()
    assert actual["predicted_spread"].between(
        0, 1e300
    ).all() and predictions.held_out_score == pytest.approx(mae)
    assert (
        folder != data_dir
        or mae < 0.8 * (train["iv_spread"].median() - test["iv_spread"]).abs().mean()
    )


def test_predictions_have_no_target_leakage(spark, data_dir):
    history_df = read_export(spark, data_dir, "quote_history").where(
        "hour BETWEEN 0 AND 23"
    )
    is_last_hour = (
        F.struct("date", "hour")
        == history_df.agg(F.max(F.struct("date", "hour"))).scalar()
    )
    for predict, target_col, replacement, prediction_col in (
        (liquidity.next_hour_trades, "volume_contracts", F.lit("0"), "probability"),
        (
            liquidity.imputed_spreads,
            "best_sell_iv",
            F.lit(9).cast("float"),
            "predicted_spread",
        ),
    ):
        perturbed_df = history_df.withColumn(
            target_col, F.when(is_last_hour, replacement).otherwise(F.col(target_col))
        )
        before, after = (
            to_pandas(predict(df).rows) for df in (history_df, perturbed_df)
        )
        assert not before.drop(columns=prediction_col).equals(
            after.drop(columns=prediction_col)
        )
        assert after[prediction_col].to_numpy() == pytest.approx(
            before[prediction_col].to_numpy(), rel=1e-6
        )


@pytest.mark.parametrize("hours", [0, 1, 3, 12])
def test_models_handle_small_constant_datasets(spark, hours):
    history_df = builders.make_history(
        spark,
        *(
            date_hour_at(h) | {"best_buy_iv": 0.25, "best_sell_iv": 0.5}
            for h in range(hours)
        ),
    )
    probabilities = [
        row.probability for row in liquidity.next_hour_trades(history_df).rows.collect()
    ]
    spreads = [
        row.predicted_spread
        for row in liquidity.imputed_spreads(history_df).rows.collect()
    ]
    assert len(probabilities) == min(max(hours - 1, 0), 6) and len(spreads) == hours
    assert all(0 <= value <= 1 for value in probabilities + spreads)
    assert [row.tier for row in liquidity.liquidity_tiers(history_df).collect()] == [1][
        :hours
    ]


def test_liquidity_tiers_are_converged_clusters_ordered_by_traded_share(
    spark, folder, data_dir
):
    features_sql = f"""SELECT symbol, avg((volume_contracts > 0 IS TRUE)::INTEGER),
               ln(1 + avg(greatest(volume_contracts, 0))), ln(1 + avg(greatest(openinterest_contracts, 0))),
               avg(best_sell_iv - best_buy_iv) AS spread
        FROM {MEASURED_QUOTES} GROUP BY symbol HAVING spread IS NOT NULL"""
    actual = to_pandas(queries.cluster_contracts(spark, folder))
    expected = collect_rows(run_sql(features_sql, folder))
    features = actual[list(liquidity.TIER_FEATURES)]
    assert list(actual["symbol"]) == [row[0] for row in expected]
    assert features.to_numpy() == pytest.approx(np.array([row[1:] for row in expected]))
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(actual["tier"]).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids["traded_share"].is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == actual["tier"]).mean() >= 0.98
    assert (
        folder != data_dir
        or distances.min(axis=1).sum() <= 0.55 * (scaled_features**2).to_numpy().sum()
    )
