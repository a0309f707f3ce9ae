"""Parquet tables that are updated in atomic batches.

Each batch is written to a hidden directory and committed with a single rename, so readers never see a partial batch.
Committed batches are immutable, which makes writes idempotent and keeps every earlier version readable. A table
supports one writer at a time, and its file system must provide atomic directory renames.

    <table>/replaced/etl_batch_id=<id>    a full snapshot
    <table>/appended/etl_batch_id=<id>    rows appended since the snapshot
    <table>/merged/<first id>-<last id>   a sorted copy of a range of appended batches, read instead of the originals
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.operators.joins import lookup
from haulhouse.schemas import Field, Table
from haulhouse.sources.files import conform_to_schema, create_empty_df
from haulhouse.sources.filesystem import FileSystem
from haulhouse.sources.scratch import write_with_metrics

BATCH_ID_COL = "etl_batch_id"
APPENDED = "appended"
REPLACED = "replaced"
MERGED = "merged"

# Merge runs once their total batch count reaches this multiple of the largest run's batch count.
MERGE_FACTOR = 8

_COMPACTION_CHANGE_RATIO = 0.1


class StoredTable:
    """A Parquet table defined by ``schema`` and stored under the schema's name in ``folder``.

    Batch IDs increase monotonically; a write without an ID uses the next available one. If the schema declares
    ``etl_batch_id``, that column holds each row's batch ID. Rows are conformed to the schema on write.

    Set ``order_by`` on tables that receive many small batches to merge them into progressively larger sorted runs.
    After n batches, both the number of directories per read and the number of rewrites per row are O(log n).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Table,
        order_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.path = f"{folder}/{schema.name}"
        self._order_by = order_by
        self._appended = Table(
            schema.name, **(schema.fields | {BATCH_ID_COL: "bigint"})
        )
        self._files = FileSystem(spark, self.path)

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        self._files.make_folder(self.path)

    def batches(self) -> list[int]:
        """Return the IDs of all committed batches, oldest first."""
        return sorted({*self._ids(APPENDED), *self._ids(REPLACED)})

    def replacements(self) -> list[int]:
        """Return the batch IDs of all full snapshots, oldest first."""
        return self._ids(REPLACED)

    def is_empty(self) -> bool:
        """Return whether the table currently has no rows."""
        return not self.batches() or self.read().isEmpty()

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its state after batch ``as_of``. Later batches are not scanned."""
        snapshot_ids, appended_ids = self._live_batches(as_of)
        if not snapshot_ids:
            return self._scan_appended(appended_ids, self.schema)
        rows = self._scan(REPLACED, snapshot_ids, self.schema)
        return (
            rows.unionByName(self._scan_appended(appended_ids, self.schema))
            if appended_ids
            else rows
        )

    def read_all_batches(self) -> DataFrame:
        """Read every batch, including those superseded by a later snapshot."""
        snapshots_df = self._scan(REPLACED, self.replacements(), self.schema)
        return snapshots_df.unionByName(
            self._scan_appended(self._ids(APPENDED), self.schema)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch, or return an empty DataFrame if the batch does not exist."""
        for kind in (APPENDED, REPLACED):
            if batch_id in self._ids(kind):
                return self._scan(kind, [batch_id], self.schema)
        return create_empty_df(self.spark, self.schema)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Append a batch unless it is already committed, and return the number of rows written."""
        rows_written = self._write_once(
            conform_to_schema(rows, self.schema), APPENDED, batch_id
        )
        if self._order_by:
            self._merge_newest_runs()
        return rows_written

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Overwrite the table unless the batch is already committed. ``rows`` may be derived from this table."""
        return self._write_once(
            conform_to_schema(rows, self.schema), REPLACED, batch_id
        )

    def append_batches(self, rows: DataFrame) -> None:
        """Append multiple batches in one pass, partitioned by ``etl_batch_id``. Committed batches are skipped."""
        with self._files.temporary_folder(self.path) as temp_dir:
            conform_to_schema(rows, self.schema).hint(
                "rebalance", BATCH_ID_COL
            ).write.partitionBy(BATCH_ID_COL).parquet(f"{temp_dir}/rows")
            new_batch_ids = sorted(
                set(self._ids_in(f"{temp_dir}/rows")) - set(self.batches())
            )
            if new_batch_ids:
                self._require_newest(new_batch_ids[0])
            for batch_id in new_batch_ids:
                self._publish(
                    f"{temp_dir}/rows/{BATCH_ID_COL}={batch_id}", APPENDED, batch_id
                )

    def replace_split(
        self, rows: DataFrame, accept: Column, rejects: "StoredTable"
    ) -> None:
        """Overwrite this table with the rows matching ``accept`` and ``rejects`` with the rest, in one pass."""
        combined_schema = Table(
            "split", **(rejects.schema.fields | self.schema.fields), accepted="boolean"
        )
        flagged_df = conform_to_schema(
            rows.withColumn("accepted", accept.eqNullSafe(True)), combined_schema
        )
        with self._files.temporary_folder(self.path) as temp_dir:
            flagged_df.write.partitionBy("accepted").parquet(f"{temp_dir}/rows")
            for table, accepted in ((rejects, "false"), (self, "true")):
                partition_dir = f"{temp_dir}/rows/accepted={accepted}"
                self._files.make_folder(partition_dir)
                table._publish(partition_dir, REPLACED, table._next_id())

    def _next_id(self) -> int:
        return max(self.batches(), default=-1) + 1

    def _require_newest(self, batch_id: int) -> None:
        """Reject an out-of-order batch, which would change earlier versions of the table."""
        latest_id = max(self.batches(), default=batch_id)
        if batch_id < latest_id:
            raise ValueError(
                f"batch {batch_id} is older than batch {latest_id} of {self.path}"
            )

    def _write_once(self, rows: DataFrame, kind: str, batch_id: int | None) -> int:
        if batch_id is None:
            return self._write(rows, kind, self._next_id())
        if batch_id in self.batches():
            return 0
        self._require_newest(batch_id)
        return self._write(rows, kind, batch_id)

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> int:
        with self._files.temporary_folder(self.path) as temp_dir:
            metrics = write_with_metrics(
                rows.drop(BATCH_ID_COL), f"{temp_dir}/rows", written=F.count("*")
            )
            self._publish(f"{temp_dir}/rows", kind, batch_id)
        return metrics["written"] or 0

    def _publish(self, folder: str, kind: str, batch_id: int) -> None:
        self._files.move(folder, self._folder_of(kind, batch_id))

    def _folder_of(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}/{BATCH_ID_COL}={batch_id}"

    def _ids_in(self, folder: str) -> list[int]:
        prefix = f"{BATCH_ID_COL}="
        names = self._files.names_in(folder)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def _ids(self, kind: str, as_of: int | None = None) -> list[int]:
        return [
            batch_id
            for batch_id in self._ids_in(f"{self.path}/{kind}")
            if as_of is None or batch_id <= as_of
        ]

    def _live_batches(self, as_of: int | None = None) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the batches appended after it."""
        snapshot_ids = self._ids(REPLACED, as_of)[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._ids(APPENDED, as_of)
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]

    def _scan(self, kind: str, batch_ids: Sequence[int], schema: Table) -> DataFrame:
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema.ddl).option(
            "basePath", f"{self.path}/{kind}"
        )
        return reader.parquet(
            *(self._folder_of(kind, batch_id) for batch_id in batch_ids)
        ).select(schema.columns)

    def _runs(self, batch_ids: list[int]) -> list[list[int]]:
        """Group appended batch IDs into the longest merged runs. Each unmerged batch forms its own run."""
        index_by_id = {batch_id: index for index, batch_id in enumerate(batch_ids)}
        run_ends = [index + 1 for index in index_by_id.values()]
        for name in (
            self._files.names_in(f"{self.path}/{MERGED}") if len(batch_ids) > 1 else []
        ):
            first_index, last_index = (
                index_by_id.get(int(batch_id)) for batch_id in name.split("-")
            )
            if first_index is not None and last_index is not None:
                run_ends[first_index] = max(run_ends[first_index], last_index + 1)
        runs, start = [], 0
        while start < len(batch_ids):
            runs.append(batch_ids[start : run_ends[start]])
            start = run_ends[start]
        return runs

    def _folder_of_run(self, run: list[int]) -> str:
        return f"{self.path}/{MERGED}/{run[0]}-{run[-1]}"

    def _scan_appended(self, batch_ids: list[int], schema: Table) -> DataFrame:
        runs = self._runs(batch_ids)
        rows = self._scan(APPENDED, [run[0] for run in runs if len(run) == 1], schema)
        merged_dirs = [self._folder_of_run(run) for run in runs if len(run) > 1]
        return (
            rows.unionByName(self.spark.read.schema(schema.ddl).parquet(*merged_dirs))
            if merged_dirs
            else rows
        )

    def _merge_newest_runs(self) -> None:
        candidate_ids = []
        max_run_length = 0
        ids_to_merge = []
        for run in reversed(self._runs(self._live_batches()[1])):
            candidate_ids = run + candidate_ids
            max_run_length = max(max_run_length, len(run))
            if len(candidate_ids) >= MERGE_FACTOR * max_run_length:
                ids_to_merge = candidate_ids
        if ids_to_merge:
            with self._files.temporary_folder(self.path) as temp_dir:
                write_with_metrics(
                    self._scan_appended(ids_to_merge, self._appended).sort(
                        *self._order_by
                    ),
                    f"{temp_dir}/rows",
                )
                self._files.move(f"{temp_dir}/rows", self._folder_of_run(ids_to_merge))


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per non-null ``key``. Updates write only the changed rows.

    Reads apply the changes to the latest snapshot. Every ``compact_after`` change batches, the table is compacted
    into a new snapshot if the changes have reached 10% of the last snapshot's size. This keeps reads fast, and keeps
    the total compaction cost proportional to the volume of changes rather than the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Table,
        key: Sequence[str],
        compact_after: int = 100,
    ) -> None:
        super().__init__(spark, folder, schema, order_by=key)
        self.key = list(key)
        self.values = [column for column in schema.columns if column not in self.key]
        self.compact_after = compact_after
        self._appended = Table(
            schema.name,
            **self._appended.fields,
            is_deleted=Field("boolean", default=False),
        )

    def read(
        self,
        as_of: int | None = None,
        where: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of batch ``as_of``, filtered by ``where`` and semi-joined to ``among``.

        Both filters may reference only key columns, because they are applied before the changes are merged.
        """

        def apply_filters(rows: DataFrame) -> DataFrame:
            rows = rows if where is None else rows.filter(where)
            return (
                rows
                if among is None
                else lookup(rows, among, among.columns, "left_semi")
            )

        snapshot_ids, appended_ids = self._live_batches(as_of)
        rows = apply_filters(self._scan(REPLACED, snapshot_ids, self.schema))
        if appended_ids:
            latest_changes_df = (
                apply_filters(self._scan_appended(appended_ids, self._appended))
                .groupBy(*self.key)
                .agg(
                    F.max_by(F.struct(*self.values, "is_deleted"), BATCH_ID_COL).alias(
                        "change"
                    )
                )
                .select(*self.key, "change.*")
            )
            upserts_df = latest_changes_df.filter(~F.col("is_deleted")).drop(
                "is_deleted"
            )
            rows = rows.join(latest_changes_df, self.key, "left_anti").unionByName(
                upserts_df
            )
        return rows.select(self.schema.columns)

    def upsert(self, changes_df: DataFrame, batch_id: int | None = None) -> int:
        """Upsert rows by key, and delete those flagged by the optional ``is_deleted`` column."""
        changes_df = conform_to_schema(changes_df, self._appended).fillna(
            {"is_deleted": False}
        )
        if not self.batches():
            return self.replace(changes_df.filter(~F.col("is_deleted")), batch_id)
        rows_written = self._write_once(changes_df, APPENDED, batch_id)
        if self._is_due_for_compaction():
            self.compact()
        else:
            self._merge_newest_runs()
        return rows_written

    def exchange(
        self,
        existing_df: DataFrame,
        replacement_df: DataFrame,
        batch_id: int | None = None,
    ) -> int:
        """Replace the rows in ``existing_df`` with ``replacement_df``, writing only the differences."""
        old_df = existing_df.select(*self.key, F.struct(*self.values).alias("old"))
        new_df = conform_to_schema(replacement_df, self.schema).select(
            *self.key, F.struct(*self.values).alias("new")
        )
        diff_df = old_df.join(new_df, self.key, "full").filter(
            ~F.equal_null("old", "new")
        )
        return self.upsert(
            diff_df.select(*self.key, "new.*", F.isnull("new").alias("is_deleted")),
            batch_id,
        )

    def compact(self) -> None:
        """Compact the changes into a snapshot sorted by key, so that key range scans can skip most files."""
        _, appended_ids = self._live_batches()
        if appended_ids:
            self._write(self.read().sort(*self.key), REPLACED, appended_ids[-1])

    def _is_due_for_compaction(self) -> bool:
        snapshot_ids, appended_ids = self._live_batches()
        if not appended_ids or len(appended_ids) % self.compact_after:
            return False
        snapshot_bytes = sum(
            self._files.size_of(self._folder_of(REPLACED, batch_id))
            for batch_id in snapshot_ids
        )
        change_bytes = sum(
            self._files.size_of(self._folder_of(APPENDED, batch_id))
            for batch_id in appended_ids
        )
        return change_bytes >= _COMPACTION_CHANGE_RATIO * snapshot_bytes
