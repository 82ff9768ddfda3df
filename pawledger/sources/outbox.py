"""Outbox directory of XML messages for a sender to consume: UTF-8 text, one ``request id <TAB> document`` per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, split

from pawledger.sources.files import HadoopFileSystem


def read_outbox(spark: SparkSession, outbox_dir: str) -> DataFrame:
    fields = split("value", "\t", 2)
    return spark.read.text(outbox_dir).select(
        fields[0].cast("bigint").alias("request_id"), fields[1].alias("xml")
    )


def append_new_messages(messages: DataFrame, outbox_dir: str) -> None:
    """Append messages not yet in the outbox. Idempotent: a rerun completes an interrupted run without duplicates."""
    spark = messages.sparkSession
    if HadoopFileSystem(spark, outbox_dir).exists(outbox_dir):
        messages = messages.join(
            read_outbox(spark, outbox_dir), "request_id", "left_anti"
        )
    messages.select(concat_ws("\t", "request_id", "xml")).write.mode("append").text(
        outbox_dir
    )
