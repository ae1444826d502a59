"""Replay a stored table as a stream, for backfills or for testing a change on real data."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake import storage
from quotelake.session import run_concurrently
from quotelake.streaming.runner import read_stream

NUM_REPLAY_BATCHES = 3


def split_into_batches(
    df: DataFrame, sort_key: Column, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split a DataFrame into roughly equal batches covering consecutive ranges of a numeric ``sort_key``."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.agg(F.percentile_approx(sort_key, quantiles, 100)).first()[0] or [
        0
    ] * len(quantiles)
    lower_filters = [F.lit(True), *(sort_key > boundary for boundary in boundaries)]
    upper_filters = [*(sort_key <= boundary for boundary in boundaries), F.lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def replay(df: DataFrame, id_column: str, landing_path: str) -> Iterator[DataFrame]:
    """Publish a table to a new folder in id-ordered batches, yielding a stream over the folder after each batch."""
    spark = df.sparkSession
    # An id range spans only a few source files, so rebalance to spread each batch across all cores.
    batches = {
        f"wave-{i}": batch_df.hint("rebalance")
        for i, batch_df in enumerate(split_into_batches(df, F.col(id_column)))
    }
    # File sources ignore names that start with an underscore, so the rename publishes each batch atomically.
    run_concurrently(
        spark,
        lambda name: batches[name].write.parquet(f"{landing_path}/_{name}"),
        list(batches),
    )
    for name in batches:
        storage.rename(spark, f"{landing_path}/_{name}", f"{landing_path}/{name}")
        yield read_stream(spark, landing_path, df.schema)
