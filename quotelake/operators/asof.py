"""As-of (point-in-time) joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import materialize


def asof_join(
    facts: DataFrame, series: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Left join each fact to the latest ``series`` row for its key at or before its time, with no lookback limit.

    ``series`` must have at most one row per key and time, and ``time_col`` must be coarse, such as an epoch hour.
    Only distinct (key, time) pairs are sorted, so a key's window partition is bounded by the time range rather than
    its fact count. ``facts`` is materialized because it is read twice: for those pairs and for the final join.
    """
    facts = materialize(facts, "facts")
    value_cols = [name for name in series.columns if name not in (key_col, time_col)]
    observations = series.select(
        key_col, time_col, F.struct(*value_cols).alias("_known")
    )
    timeline = observations.unionByName(
        facts.select(key_col, time_col).distinct(), allowMissingColumns=True
    )
    is_fact_row = F.col("_known").isNull()
    fill_window = (
        Window.partitionBy(key_col)
        .orderBy(time_col, is_fact_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        "_latest", F.last("_known", ignorenulls=True).over(fill_window)
    ).filter(is_fact_row)
    return facts.join(
        forward_filled.select(key_col, time_col, "_latest.*"),
        [key_col, time_col],
        "left",
    )
