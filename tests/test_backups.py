"""Test that incomplete or corrupt backups are detected and never restored."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from haulhouse.sources.backups import BackupStore, CorruptBackupError
from haulhouse.sources.files import read_table
from tests.support import rows


def test_failed_backup_creates_no_restore_point(spark, tmp_path, output):
    backups = BackupStore(spark, output)
    with pytest.raises(Exception, match="lost"):
        backups.take(
            {
                "good": spark.range(3),
                "bad": spark.range(3).selectExpr("string(raise_error('lost')) AS id"),
            }
        )
    assert backups.points() == []
    with pytest.raises(ValueError, match="no restore point 1"):
        backups.restore(1, str(tmp_path / "restored"))


@pytest.mark.parametrize(
    "damaged",
    [
        {"a": ["x"], "b": [None]},
        {"a": ["x", "y "], "b": [None, ""]},
        {"a": [None, "y"], "b": ["x", ""]},
        {"a": ["x", "y"], "c": [None, ""]},
    ],
    ids=["lost_row", "changed_value", "moved_value", "renamed_column"],
)
def test_corrupt_backup_raises_and_restores_no_tables(spark, tmp_path, output, damaged):
    backups = BackupStore(spark, output)
    restore_dir = tmp_path / "restored"
    pairs_df = spark.sql("VALUES ('x', NULL), ('y', '') AS t(a, b)").coalesce(1)
    backups.take({"whole": spark.range(3), "pairs": pairs_df})

    # Simulate corruption. Delete the CRC file so the file system's own checksum does not catch it.
    (part_file,) = Path(output).rglob("pairs.parquet/part-*")
    part_file.with_name(f".{part_file.name}.crc").unlink()
    pq.write_table(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in damaged.items()}
        ),
        part_file,
    )
    with pytest.raises(CorruptBackupError, match="pairs"):
        backups.restore(1, str(restore_dir))
    assert not list(restore_dir.iterdir())
