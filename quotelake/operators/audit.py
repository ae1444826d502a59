"""Data quality checks and audit logging for job inputs and outputs."""

import functools
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quotelake.errors import EmptyInputError
from quotelake.functions.casts import quoted

PREVIEW_ROWS = 5

log = logging.getLogger(__name__)


def require_rows(df: DataFrame, source: str) -> DataFrame:
    """Return ``df``, or raise if it is empty so that an empty source cannot overwrite downstream layers."""
    if df.isEmpty():
        raise EmptyInputError(f"{source} holds no rows")
    return df


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a ``rows`` metric that counts rows during the write, avoiding a second pass."""
    observation = Observation()
    return df.observe(observation, F.expr("count(*) AS rows")), observation


def log_preview(df: DataFrame, path: str) -> None:
    """Log the first few rows of the written output."""
    log.info("Preview of %s:\n%s", path, "\n".join(map(str, df.take(PREVIEW_ROWS))))


def log_counts(labels: DataFrame, title: str) -> None:
    """Log the value counts of a DataFrame with a single low-cardinality column."""
    log.info(
        "%s: %s", title, dict(sorted(labels.groupBy(*labels.columns).count().collect()))
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with the total ``row_count`` and its ``null_count``, computed in a single pass."""
    stats_exprs = (
        f"named_struct('column_name', '{name}', 'row_count', count(*), 'null_count', count_if({quoted(name)} IS NULL))"
        for name in df.columns
    )
    return df.selectExpr(f"inline(array({', '.join(stats_exprs)}))")


def rows_per_date(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return the ``row_count`` per date for each DataFrame, with its name in ``label_col``."""
    labeled_dfs = (
        df.select(F.lit(name).alias(label_col), "date")
        for name, df in dfs_by_name.items()
    )
    return (
        functools.reduce(DataFrame.union, labeled_dfs)
        .groupBy(label_col, "date")
        .agg(F.count("*").alias("row_count"))
    )
