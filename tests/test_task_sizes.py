"""Tests for per-task data volume and skew handling during loads. All rows are synthetic."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from pawledger.jobs import stock
from pawledger.operators.tagging import compare_new_client_tags, tag_new_clients
from pawledger.session import persisted
from tests.support import on, page, stock_record

TAGGERS = [
    (tag_new_clients, "is_new_client"),
    (partial(compare_new_client_tags, anchor=on("2026-04-01")), "new_on_day"),
]


def make_skewed_account_data(spark):
    """Return invoices sharing one client and timestamp, and owners whose first activity is at that timestamp."""
    id_col = col("id").cast("string")
    timestamp_col = lit("2026-04-10 10:00:00").cast("timestamp_ntz")
    invoices_df = spark.range(8000, numPartitions=4).withColumns(
        {"invoice_id": id_col, "client_id": lit("7"), "invoice_date": timestamp_col}
    )
    owners_df = spark.range(20, numPartitions=1).withColumns(
        {"client_id": id_col, "first_activity": timestamp_col}
    )
    return invoices_df.localCheckpoint(), owners_df.localCheckpoint()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("tag, flag", TAGGERS)
def test_owners_are_not_exploded_before_broadcast(spark, tag, flag):
    tagged_df = tag(*make_skewed_account_data(spark))
    assert [row[flag] for row in tagged_df.collect()] == [True] * 8000
    assert "Generate" not in get_executed_plan(tagged_df)


@pytest.mark.parametrize("tag, flag", TAGGERS)
def test_aqe_splits_skewed_account_day_partition(spark, tag, flag):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    tagged_df = tag(*make_skewed_account_data(session))
    assert [row[flag] for row in tagged_df.collect()] == [True] * 8000
    assert re.search(r"skew=true.*LeftOuter", get_executed_plan(tagged_df))


def test_single_file_stock_snapshot_is_distributed_across_partitions(warehouse_over):
    pages = [
        page(page_id, "stock", [stock_record(str(page_id), "1")])
        for page_id in range(60)
    ]
    with persisted(
        stock._read_latest_snapshot(warehouse_over(feed_pages=pages))
    ) as snapshot_df:
        partition_sizes = [
            row["count"]
            for row in snapshot_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60 and max(partition_sizes) <= 20
