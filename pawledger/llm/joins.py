"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from pawledger.operators.skew import with_group_aggregates

MAX_BROADCAST_ROWS = 500_000
NUM_SALT_BUCKETS = 64


def join_side_table(
    df: DataFrame,
    side_df: DataFrame,
    key: str,
    salt_by: str,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a materialized side table that has narrow rows and is much smaller than the corpus.

    The side table is counted and broadcast if it has at most ``broadcast_rows`` rows. Otherwise it is replicated
    across :data:`NUM_SALT_BUCKETS` salt buckets, and each key's rows in ``df`` are salted by hashing ``salt_by``.
    """
    if side_df.count() <= broadcast_rows:
        return df.join(broadcast(side_df), key, how)
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_by), NUM_SALT_BUCKETS))
    replicated_df = side_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Salted left join to a lookup table that has one row per non-null key and may grow with the corpus."""
    value_aggs = (
        F.max(column).alias(column) for column in lookup_df.columns if column != key
    )
    return with_group_aggregates(df, key, salt_by, *value_aggs, others=lookup_df)
