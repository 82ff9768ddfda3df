"""Add group-level aggregates to each row, using salting to handle skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, pmod

from pawledger.operators.frames import union_by_name

NUM_SALT_BUCKETS = 1024


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_column: str,
    *aggregates: Column,
    others: DataFrame | None = None,
) -> DataFrame:
    """Add to each row of ``df`` the aggregates over all rows of ``df`` and ``others`` with the same non-null ``key``.

    A window function would send an entire group to one task. So would a plain join back to the aggregate,
    because Spark's skew join optimization does not apply through an aggregation. Instead, each row is salted
    by hashing ``salt_column``, and a group's aggregates are replicated once per salt present in that group.
    A hot key is split across up to :data:`NUM_SALT_BUCKETS` buckets, while small groups are not inflated.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_column), NUM_SALT_BUCKETS))
    combined_df = salted_df if others is None else union_by_name([salted_df, others])
    aggregated_df = combined_df.groupBy(key).agg(
        *aggregates, collect_set("_salt").alias("_salt")
    )
    return salted_df.join(
        aggregated_df.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")
