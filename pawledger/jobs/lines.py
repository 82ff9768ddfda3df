"""Load landed invoice pages into the wide invoice line table used by the sales, product and client reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from pawledger.days import DayRange
from pawledger.jobs.storing import stage_rewrite
from pawledger.operators.line_merge import build_incoming_lines, merge_lines
from pawledger.schemas import FEED_PAGES, INVOICE_LINES, PET_OWNERS
from pawledger.session import materialize_to_parquet
from pawledger.sources import feeds
from pawledger.sources.warehouse import Partitions, Warehouse


def load_lines(warehouse: Warehouse, days: DayRange | None = None) -> None:
    """Atomically merge the invoices from all pages, or only from those requested for ``days``.

    Only the partitions that these invoices are written to or moved out of are rewritten.
    """
    records = materialize_to_parquet(
        feeds.explode_invoice_items(
            warehouse.read_source(FEED_PAGES, days), in_detail=True
        )
    )
    incoming_df = materialize_to_parquet(
        build_incoming_lines(feeds.get_latest_valid_records(records))
    )
    max_id = warehouse.read(INVOICE_LINES).agg(zeroifnull(F.max("id"))).first()[0]

    def merge_partitions(existing_df: DataFrame, _: Partitions) -> DataFrame:
        return merge_lines(
            existing_df, incoming_df, warehouse.read_source(PET_OWNERS), max_id
        )

    warehouse.publish(
        [
            stage_rewrite(
                warehouse, INVOICE_LINES, incoming_df, ["invoice_id"], merge_partitions
            )
        ]
    )
