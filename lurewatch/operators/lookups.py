"""Left joins against a lookup table, using broadcasting or salting to handle key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from lurewatch.operators.bounded import fits_broadcast
from lurewatch.session import get_shuffle_partitions
from lurewatch.sources.storage import checkpoint

# Salts are hash-partitioned, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 16
_MAX_SALTS = 4096


class LookupTable:
    """A lookup table with one or a few rows per join key, checkpointed and sized once for reuse across joins."""

    def __init__(
        self, lookup_df: DataFrame, join_keys: Sequence[str], may_broadcast: bool = True
    ):
        self._table = checkpoint(lookup_df)
        self._keys = list(join_keys)
        self._is_small = may_broadcast and fits_broadcast(self._table)

    def attach(
        self, df: DataFrame, identity: Column, key_source: DataFrame | None = None
    ) -> DataFrame:
        """Left join ``df`` to the lookup table. Lookup columns are null for null or unmatched keys.

        A small table is broadcast. Otherwise, rows with hot keys (including null) are salted by ``identity``
        and source partition ID, and only the lookup rows for those keys are replicated across salts.
        Pass ``key_source`` to detect hot keys from a DataFrame that is cheaper to scan than ``df``.
        """
        if self._is_small:
            return df.join(broadcast(self._table), self._keys, "left")
        n_partitions = get_shuffle_partitions(df.sparkSession)
        salts = min(_SALTS_PER_PARTITION * n_partitions, _MAX_SALTS)
        is_hot_key = self._hot_keys(df if key_source is None else key_source, salts)
        salt = pmod(F.hash(identity, spark_partition_id()), lit(salts))
        salted_df = df.withColumn("_salt", when(is_hot_key, salt).otherwise(0))
        all_salts = sequence(lit(0), when(is_hot_key, salts - 1).otherwise(0))
        replicated_df = self._table.withColumn("_salt", explode(all_salts))
        return salted_df.join(replicated_df, [*self._keys, "_salt"], "left").drop(
            "_salt"
        )

    def _hot_keys(self, df: DataFrame, salts: int) -> Column:
        """Build a predicate matching keys whose row count exceeds both total rows / ``salts`` and ``salts``.

        The first pass finds at most ``salts`` candidates. The second counts them to avoid replicating false positives.
        """
        key_hash = f"xxhash64({', '.join(self._keys)})"

        def key_hash_in(hashes: Sequence[int]) -> Column:
            return expr(
                f"{key_hash} IN ({', '.join(f'{value}L' for value in hashes)})"
                if hashes
                else "false"
            )

        [(candidates,)] = (
            df.selectExpr(f"{key_hash} AS key").freqItems(["key"], 1 / salts).collect()
        )
        counts = dict(
            df.groupBy(when(key_hash_in(candidates), expr(key_hash)).alias("key"))
            .count()
            .collect()
        )
        threshold = max(sum(counts.values()) / salts, salts)
        return key_hash_in(
            [key for key in candidates if counts.get(key, 0) > threshold]
        )
