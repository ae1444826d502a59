"""Volatility smile models. Both fits reduce to sums, so they run as built-in Spark aggregations."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.analytics.market import CALL, CHAIN_KEYS, get_listed_quotes, with_spot
from quotelake.functions.numbers import finite
from quotelake.session import create_small_dataframe

MIN_STRIKES = 4
DELTA_BUCKETS = 4
MIN_OBSERVATIONS = 5


def quadratic_smiles(
    history: DataFrame, listings: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Fit each chain's mark IV to ``level + slope*x + curvature*x*x`` by least squares, where x = ln(strike/spot).

    Projects volatility onto the orthogonal polynomials 1, ``line`` and ``bend``. Unlike the normal equations, this is
    numerically stable when strikes are close together and far from the money. All steps share one shuffle.
    """
    marks = get_listed_quotes(history, listings, finite("mark_iv")).filter(
        "mark_iv > 0 AND strike > 0"
    )
    chain_window = Window.partitionBy(*CHAIN_KEYS)

    def chain_mean(expression: str) -> Column:
        return F.avg(F.expr(expression)).over(chain_window)

    def project_onto(values: str, basis: str) -> Column:
        return F.try_divide(
            chain_mean(f"{values} * {basis}"), chain_mean(f"{basis} * {basis}")
        )

    points = (
        with_spot(marks, ticks)
        .filter("spot IS NOT NULL")
        .selectExpr(*CHAIN_KEYS, "strike", "ln(strike / spot) AS x", "mark_iv")
        .withColumns({"centre": chain_mean("x"), "mean_iv": chain_mean("mark_iv")})
        .withColumns({"line": F.expr("x - centre"), "y": F.expr("mark_iv - mean_iv")})
        .withColumns(
            {
                "width": chain_mean("line * line"),
                "tilt": project_onto("line * line", "line"),
            }
        )
        .withColumn("bend", F.expr("line * line - tilt * line - width"))
        .withColumns({"a": project_onto("y", "line"), "b": project_onto("y", "bend")})
    )
    return (
        points.groupBy(*CHAIN_KEYS)
        .agg(
            F.count_distinct("strike").alias("strikes"),
            F.count("*").alias("points"),
            F.expr(
                "max(mean_iv - a * centre + b * (centre * centre + tilt * centre - width)) AS level"
            ),
            F.expr("max(a - b * (2 * centre + tilt)) AS slope"),
            F.expr("max(b) AS curvature"),
            F.expr("sqrt(avg(pow(y - a * line - b * bend, 2))) AS rmse"),
        )
        .filter(F.col("strikes") >= MIN_STRIKES)
        .drop("strikes")
    )


def principal_components(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Run PCA on the smiles, each represented by a chain's mean call IV in four equal-width delta buckets.

    Spark aggregates the smiles into a 4x4 covariance matrix, so only that matrix is decomposed on the driver.
    """
    buckets = range(DELTA_BUCKETS)
    smiles = (
        get_listed_quotes(history, listings, finite("mark_iv"), finite("delta"))
        .filter(f"type = '{CALL}' AND mark_iv > 0 AND 0 <= delta AND delta < 1")
        .groupBy(*CHAIN_KEYS)
        .agg(
            *(
                F.expr(
                    f"avg(if(floor({DELTA_BUCKETS} * delta) = {i}, mark_iv, NULL)) AS iv{i}"
                )
                for i in buckets
            )
        )
        .dropna()
    )
    covariance_exprs = (
        f"covar_samp(iv{min(i, j)}, iv{max(i, j)})" for i in buckets for j in buckets
    )
    num_observations, *covariances = smiles.selectExpr(
        "count(*)", *covariance_exprs
    ).first()
    rows = []
    if num_observations >= MIN_OBSERVATIONS:
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.reshape(covariances, (DELTA_BUCKETS, DELTA_BUCKETS))
        )
        for component, (variance, eigenvector) in enumerate(
            zip(eigenvalues[::-1], eigenvectors.T[::-1]), start=1
        ):
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            rows += [
                (
                    component,
                    i,
                    float(loadings[i]),
                    max(float(variance), 0.0),
                    num_observations,
                )
                for i in buckets
            ]
    schema = (
        "component int, bucket int, loading double, variance double, observations long"
    )
    return create_small_dataframe(history.sparkSession, rows, schema)
