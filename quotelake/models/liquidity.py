"""Contract liquidity models trained with Spark ML.

The supervised models hold out the latest hours for testing and use only backward-looking features.
"""

import logging
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions.casts import parse_amount
from quotelake.functions.numbers import finite, is_positive_finite
from quotelake.operators.latest import current_quotes
from quotelake.operators.layers import volatility_spread
from quotelake.schemas import QUOTE_KEY
from quotelake.session import materialize

HELD_OUT_HOURS = 6
TIER_FEATURES = ("traded_share", "log_volume", "log_interest", "mean_spread")

_MAX_LOG_SPREAD = 80.0

log = logging.getLogger(__name__)


class Predictions(NamedTuple):
    """Model predictions and the evaluation metric on the held-out hours, if available."""

    rows: DataFrame
    held_out_score: float | None


def next_hour_trades(
    history: DataFrame, held_out_hours: int = HELD_OUT_HOURS
) -> Predictions:
    """Predict the ``probability`` that a contract trades in the next hour, for each held-out hour.

    Trains a logistic regression on recent activity, moneyness and time of day. The evaluation metric is ROC AUC.
    """
    next_row = F.lead(F.struct("hour_no", "traded")).over(_symbol_time_window())
    hour_angle = F.radians(F.col("hour") * 15)
    features = F.array(*_activity_features(), F.sin(hour_angle), F.cos(hour_angle))
    examples = (
        _activity(history)
        .select(
            *QUOTE_KEY,
            "hour_no",
            features.alias("features"),
            next_row.alias("following")
        )
        .filter("following.hour_no = hour_no + 1")
        .selectExpr(*QUOTE_KEY, "hour_no", "features", "following.traded AS label")
    )
    examples = materialize(examples, "trade-examples")
    is_held_out = _in_latest_hours(examples, held_out_hours)
    train_df = examples.filter(~is_held_out)
    test_df = examples.filter(is_held_out)
    if train_df.isEmpty():
        predictions = test_df.withColumn("probability", F.lit(0.5))
        auc = None
    else:
        log_odds = _fit_linear(
            LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4), train_df
        )
        predictions = test_df.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            predictions
        )
    log.info("Area under the ROC curve on the held-out hours: %s", auc)
    return Predictions(
        predictions.selectExpr(*QUOTE_KEY, "label = 1 AS traded_next", "probability"),
        auc,
    )


def imputed_spreads(
    history: DataFrame, held_out_hours: int = HELD_OUT_HOURS
) -> Predictions:
    """Estimate a ``predicted_spread`` for every quote, including those with a one-sided or crossed order book.

    Regresses the log volatility spread on the contract's activity and its spreads in earlier training hours. The
    quote's own order book is never used as a feature. The evaluation metric is mean absolute error.
    """
    spread = F.when(is_positive_finite(volatility_spread()), volatility_spread()).alias(
        "iv_spread"
    )
    is_held_out = _in_latest_hours(current_quotes(history), held_out_hours)
    role = (
        F.when(F.col("iv_spread").isNull(), "impute")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    expanding_mean, rolling_mean = (
        F.avg("label").over(_symbol_time_window().rowsBetween(start, -1))
        for start in (Window.unboundedPreceding, -8)
    )
    base_features = [*_activity_features(), F.coalesce(F.log("mark_iv"), F.lit(0.0))]
    # Cold start: contracts with no spread history rely on the base features alone, so fit separate coefficients.
    cold_start_features = [
        F.when(expanding_mean.isNull(), feature).otherwise(0.0)
        for feature in (F.lit(1.0), *base_features)
    ]
    features = F.array(
        F.coalesce(expanding_mean, F.lit(0.0)),
        F.coalesce(rolling_mean, expanding_mean, F.lit(0.0)),
        *base_features,
        *cold_start_features
    )
    quotes = (
        _activity(history, spread, finite("mark_iv"))
        .withColumn("role", role)
        .withColumn("label", F.expr("if(role = 'train', ln(iv_spread), NULL)"))
        .select(*QUOTE_KEY, "role", "iv_spread", "label", features.alias("features"))
    )
    quotes = materialize(quotes, "spread-examples")
    train_df = quotes.filter("role = 'train'")
    if train_df.isEmpty():
        predictions = quotes.withColumn("predicted_spread", F.lit(0.0))
    else:
        log_spread = _fit_linear(
            LinearRegression(solver="normal", regParam=0.0001), train_df
        )
        predictions = quotes.withColumn(
            "predicted_spread", F.exp(F.least(log_spread, F.lit(_MAX_LOG_SPREAD)))
        )
    mae = (
        predictions.filter("role = 'test'")
        .selectExpr("avg(abs(predicted_spread - iv_spread))")
        .first()[0]
    )
    log.info("Mean absolute error of the spread on the held-out hours: %s", mae)
    return Predictions(
        predictions.select(*QUOTE_KEY, "role", "iv_spread", "predicted_spread"), mae
    )


def liquidity_tiers(history: DataFrame, num_tiers: int = 4, seed: int = 0) -> DataFrame:
    """Cluster contracts with k-means on standardized liquidity features. A higher ``tier`` trades more often."""
    spread = (finite("best_sell_iv") - finite("best_buy_iv")).alias("spread")
    contracts = (
        _activity(history, spread)
        .groupBy("symbol")
        .agg(
            F.avg("traded").alias("traded_share"),
            F.log1p(F.avg("volume")).alias("log_volume"),
            F.log1p(F.avg("interest")).alias("log_interest"),
            F.avg("spread").alias("mean_spread"),
        )
        .filter("mean_spread IS NOT NULL")
    )
    contracts = materialize(contracts, "contract-liquidity")
    if len(contracts.select(*TIER_FEATURES).distinct().take(2)) < 2:
        return contracts.withColumn("tier", F.lit(1))
    stages = [
        VectorAssembler(inputCols=list(TIER_FEATURES), outputCol="measured"),
        StandardScaler(inputCol="measured", outputCol="features", withMean=True),
        KMeans(k=num_tiers, seed=seed, maxIter=100, tol=0.002, predictionCol="cluster"),
    ]
    clustered = Pipeline(stages=stages).fit(contracts).transform(contracts)
    cluster_activity = (
        clustered.groupBy("cluster")
        .agg(F.avg("traded_share").alias("share"))
        .select("share", "cluster")
    )
    clusters_by_activity = [
        cluster for _, cluster in sorted(cluster_activity.collect())
    ]
    tier = F.array_position(F.lit(clusters_by_activity), F.col("cluster")).cast("int")
    return clustered.select(*contracts.columns, tier.alias("tier"))


def _fit_linear(
    estimator: LinearRegression | LogisticRegression, train_df: DataFrame
) -> Column:
    """Fit the estimator on ``features`` and ``label`` and return its linear predictor as a column expression."""
    model = estimator.fit(
        train_df.select(array_to_vector("features").alias("features"), "label")
    )
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def _activity(history: DataFrame, *extra_cols: Column) -> DataFrame:
    volume = F.greatest(
        parse_amount("volume_contracts").cast("double"), F.lit(0.0)
    ).alias("volume")
    open_interest = F.greatest(finite("openinterest_contracts"), F.lit(0.0)).alias(
        "interest"
    )
    quotes = current_quotes(
        history, volume, open_interest, finite("delta"), *extra_cols
    )
    return quotes.withColumn("traded", F.signum("volume"))


def _activity_features() -> list[Column]:
    cumulative_window = _symbol_time_window().rowsBetween(Window.unboundedPreceding, 0)
    traded_hours = F.sum("traded").over(cumulative_window)
    total_hours = F.count("*").over(cumulative_window)
    return [
        F.col("traded"),
        F.log((traded_hours + 1) / (total_hours - traded_hours + 1)),
        F.avg("traded").over(_symbol_time_window().rowsBetween(-5, 0)),
        F.log1p("volume"),
        F.log1p("interest"),
        F.expr("least(abs(abs(delta) - 0.5d), 0.5d)"),
    ]


def _symbol_time_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("hour_no")


def _in_latest_hours(df: DataFrame, num_hours: int) -> Column:
    latest_hours = (
        df.select("hour_no").distinct().orderBy(F.desc("hour_no")).take(num_hours)
    )
    return (
        F.col("hour_no") >= latest_hours[-1]["hour_no"]
        if latest_hours
        else F.lit(False)
    )
