"""Upsert new delivery versions into the deliveries table.

The landing table retains only recent records, so each delivery's latest version is persisted separately and still
applies after its source record has expired.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.operators.frames import select_with_flag
from haulhouse.operators.joins import build_id_range_filter, disable_broadcast
from haulhouse.schemas import DELIVERIES, Table
from haulhouse.sources.scratch import scratch_space
from haulhouse.sources.tables import KeyedTable
from haulhouse.staging.records import (
    RECORD,
    VERSION_ORDER,
    get_latest_versions,
    get_valid_records,
)

STAGED_VERSIONS = Table("staged_versions", **RECORD.fields, raw_data="string")


def get_staged_versions_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that holds the latest version of every delivery ingested so far."""
    return KeyedTable(spark, output_dir, STAGED_VERSIONS, ["delivery_id"])


def upsert_latest_versions(versions_table: KeyedTable, landed_df: DataFrame) -> int:
    """Upsert each delivery's latest landed version if it is new or newer than the stored one. Return the row count."""
    incoming_df = get_latest_versions(get_valid_records(landed_df))
    if not versions_table.batches():
        return versions_table.upsert(incoming_df)
    with scratch_space(versions_table.spark) as scratch:
        incoming_df, version = scratch.write(incoming_df).rows, F.struct(*VERSION_ORDER)
        existing_df = versions_table.read(
            where=build_id_range_filter(incoming_df, "delivery_id")
        ).select("delivery_id", version.alias("stored"))
        joined_df = incoming_df.join(existing_df, "delivery_id", "left")
        return versions_table.upsert(
            joined_df.filter(F.isnull("stored") | (version > F.col("stored")))
        )


def upsert_deliveries(deliveries_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return the deliveries with ``versions_df`` upserted by ``delivery_id``. Matched rows are replaced in full.

    Only deliveries within the versions' ID ranges (see ``build_id_range_filter``) can match, so the rest avoid a
    shuffle.
    """
    changed_ids_df = versions_df.select("delivery_id")
    id_range_filter = build_id_range_filter(changed_ids_df, "delivery_id")
    unmatched_df = deliveries_df.filter(id_range_filter).join(
        disable_broadcast(changed_ids_df), "delivery_id", "left_anti"
    )
    out_of_range_df = deliveries_df.filter(~id_range_filter | F.isnull("delivery_id"))
    return unmatched_df.unionByName(out_of_range_df).unionByName(
        versions_df.select(DELIVERIES.columns)
    )


def with_row_actions(
    merged_df: DataFrame, deliveries_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Add a ``row_action`` column with each row's merge result: 'updated', 'inserted' or 'kept'.

    The action is derived from ``versions_df`` and ``deliveries_df`` rather than stored, to keep the merge idempotent.
    """
    changed_ids_df = versions_df.select("delivery_id")
    matched_ids_df = select_with_flag(
        deliveries_df.join(changed_ids_df, "delivery_id", "left_semi"),
        "was_stored",
        "delivery_id",
    )
    actions_df = changed_ids_df.join(matched_ids_df, "delivery_id", "left").select(
        "delivery_id",
        F.when(F.col("was_stored"), "updated")
        .otherwise("inserted")
        .alias("row_action"),
    )
    return merged_df.join(actions_df, "delivery_id", "left").fillna(
        {"row_action": "kept"}
    )
