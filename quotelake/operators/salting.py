"""Salted joins for unaggregated rows whose join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quotelake.functions.casts import quoted

MIN_HOT_ROWS = 2_000
SALTS_PER_TASK = 4


class SaltedFacts:
    """A fact table whose hot keys are salted with the hash of an id column to spread them across tasks in every join.

    Adaptive query execution detects skew by compressed size and can miss a key made up of near-duplicate rows. This
    class counts rows per key instead, scanning only the key columns, unless the caller passes a precomputed
    ``counts_df`` with the keys and a ``count`` column. A key is hot if it exceeds half of an average shuffle
    partition, so there are at most two per partition. Only the lookup rows for hot keys are replicated.
    """

    def __init__(
        self,
        facts_df: DataFrame,
        keys: Sequence[str],
        id_column: str,
        counts_df: DataFrame | None = None,
    ):
        self.facts = facts_df
        self.keys = list(keys)
        self.id_column = id_column
        self._key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
        self._tasks = int(
            facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        weighted_df = (
            facts_df.withColumn("count", F.lit(1)) if counts_df is None else counts_df
        )
        key_counts_df = weighted_df.groupBy(F.expr(self._key_hash)).agg(
            F.sum("count").alias("rows")
        )
        observation = Observation()
        top_keys = (
            key_counts_df.observe(observation, F.sum("rows").alias("rows"))
            .orderBy(F.desc("rows"))
            .take(2 * self._tasks)
        )
        skew_threshold = observation.get["rows"] / self._tasks / 2 if top_keys else 0
        self._hot = [
            key_hash
            for key_hash, count in top_keys
            if count >= MIN_HOT_ROWS and count > skew_threshold
        ]

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Return an inner, left, semi or anti join with ``lookup_df``, whose join keys must match in name and type."""
        if not self._hot:
            return self.facts.join(lookup_df, self.keys, how)
        num_salts = SALTS_PER_TASK * self._tasks
        is_hot = f"{self._key_hash} IN ({', '.join(f'{key_hash}L' for key_hash in self._hot)})"
        fact_salt = F.expr(
            f"if({is_hot}, pmod(hash({quoted(self.id_column)}), {num_salts}), 0)"
        )
        lookup_salts = F.expr(f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))")
        salted_df = self.facts.withColumn("_salt", fact_salt)
        return salted_df.join(
            lookup_df.withColumn("_salt", lookup_salts), [*self.keys, "_salt"], how
        ).drop("_salt")
