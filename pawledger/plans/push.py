"""Push changes to the practice system.

Each outbox plan appends the messages for one request type to ``outbox_dir``, skipping those that
already exist, and returns all messages of that type.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pawledger.days import DayRange
from pawledger.operators import push
from pawledger.plans.defaults import TODAY
from pawledger.schemas import PUSH_REPLIES, PUSH_REQUESTS
from pawledger.session import new_scratch_path
from pawledger.sources.outbox import append_new_messages
from pawledger.sources.warehouse import read_table


def outbox_client_inserts(
    spark: SparkSession, data_dir: str, outbox_dir: str | None = None
) -> DataFrame:
    """Write XML messages that register new clients."""
    return _write_to_outbox(
        push.build_client_inserts(read_table(spark, data_dir, PUSH_REQUESTS)),
        outbox_dir,
    )


def outbox_client_updates(
    spark: SparkSession, data_dir: str, outbox_dir: str | None = None
) -> DataFrame:
    """Write XML messages that update clients."""
    return _write_to_outbox(
        push.build_client_updates(read_table(spark, data_dir, PUSH_REQUESTS)),
        outbox_dir,
    )


def outbox_patient_inserts(
    spark: SparkSession, data_dir: str, outbox_dir: str | None = None
) -> DataFrame:
    """Write XML messages that register new patients."""
    return _write_to_outbox(
        push.build_patient_inserts(read_table(spark, data_dir, PUSH_REQUESTS)),
        outbox_dir,
    )


def outbox_patient_updates(
    spark: SparkSession, data_dir: str, outbox_dir: str | None = None
) -> DataFrame:
    """Write XML messages that update patients."""
    return _write_to_outbox(
        push.build_patient_updates(read_table(spark, data_dir, PUSH_REQUESTS)),
        outbox_dir,
    )


def outbox_appointment_inserts(
    spark: SparkSession, data_dir: str, outbox_dir: str | None = None
) -> DataFrame:
    """Write XML messages that book appointments, each with a deterministic external ID."""
    return _write_to_outbox(
        push.build_appointment_inserts(read_table(spark, data_dir, PUSH_REQUESTS)),
        outbox_dir,
    )


def outbox_appointment_cancels(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    outbox_dir: str | None = None,
) -> DataFrame:
    """Write XML messages that cancel appointments, recording who cancelled and when."""
    return _write_to_outbox(
        push.build_appointment_cancels(
            read_table(spark, data_dir, PUSH_REQUESTS), today
        ),
        outbox_dir,
    )


def parse_push_replies(
    spark: SparkSession, data_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Parse the practice system's replies into success status, assigned ID and action taken."""
    return push.parse_replies(read_table(spark, data_dir, PUSH_REPLIES, days))


def _write_to_outbox(messages: DataFrame, outbox_dir: str | None) -> DataFrame:
    append_new_messages(
        messages, outbox_dir or new_scratch_path(messages.sparkSession, "outbox")
    )
    return messages
