"""Streaming tables built from landed JSON records: deduplicated records and the current state of each delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.frames import cached
from haulhouse.operators.joins import build_id_range_filter
from haulhouse.schemas import LOCAL_TIME, Table
from haulhouse.sources.tables import KeyedTable, StoredTable
from haulhouse.staging.records import (
    RECORD,
    REJECTED_RECORDS,
    is_valid,
    get_latest_versions,
    parse_typed_records,
    get_valid_records,
)
from haulhouse.streaming.runner import StreamingTable, start_foreach_batch

INGESTED_RECORDS = Table("ingested_records", **RECORD.fields, text_digest="binary")

_STATE_ATTRIBUTES = (
    "tracking_number",
    "delivery_status",
    "delivered_datetime",
    "recipient_signature",
)
DELIVERY_STATE = Table(
    "delivery_state",
    **RECORD.pick("delivery_id", "updated_at", *_STATE_ATTRIBUTES),
    first_updated_at=LOCAL_TIME,
    records="bigint",
)


def ingest_records(
    raw_df: DataFrame, base_path: str, every: str | None = None
) -> StreamingTable:
    """Deduplicate and append valid records as typed rows, and quarantine invalid ones with their rejection reason.

    Records are deduplicated on the SHA-256 digest of their raw text. Duplicates share a delivery id, so only the
    stored rows in the batch's id ranges are compared.
    """
    ingested_table = StoredTable(
        raw_df.sparkSession, base_path, INGESTED_RECORDS, order_by=["delivery_id"]
    )
    rejected_table = StoredTable(raw_df.sparkSession, base_path, REJECTED_RECORDS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            rejected_table.append(batch_df.filter(~is_valid()), batch_id)
            valid_df = batch_df.filter(is_valid()).select(INGESTED_RECORDS.columns)
            existing_df = ingested_table.read().filter(
                build_id_range_filter(valid_df, "delivery_id")
            )
            ingested_table.append(
                valid_df.distinct().join(existing_df, "text_digest", "left_anti"),
                batch_id,
            )

    hashed_df = parse_typed_records(raw_df).withColumns(
        {
            "text_digest": F.unhex(F.sha2("raw_data", 256)),
            "raw_data": F.when(~is_valid(), F.col("raw_data")),
        }
    )
    return start_foreach_batch(hashed_df, ingested_table, process_batch, every)


def track_delivery_state(
    raw_df: DataFrame, base_path: str, every: str | None = None
) -> StreamingTable:
    """Upsert each delivery's latest version, earliest update time and valid record count."""
    state_table = KeyedTable(
        raw_df.sparkSession, base_path, DELIVERY_STATE, ["delivery_id"]
    )
    versions_df = get_valid_records(raw_df, _STATE_ATTRIBUTES)
    updates_df = get_latest_versions(
        versions_df, first_updated_at=F.min("updated_at"), records=F.count("*")
    )
    return start_foreach_batch(updates_df, state_table, state_table.upsert, every)
