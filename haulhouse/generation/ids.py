"""Generate row IDs for tables of any size and derive unique codes from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 2_000_000

# Modular multiplication is a bijection for any prime that does not divide the modulus.
_MULTIPLIER = 982_451_653


def generate_row_ids(spark: SparkSession, num_rows: int, id_column: str) -> DataFrame:
    """Generate IDs from 1 to ``num_rows``, scaling the number of partitions with the row count."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_TASK
    )
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF(id_column)


def permute_id(id_column: str, seed: int, modulus: int) -> Column:
    """Map an ID to a pseudorandom value in ``[0, modulus)``, unique across any ``modulus`` consecutive IDs.

    Random sampling would produce collisions, and detecting them would require a shuffle.
    """
    offset = F.pmod(F.xxhash64(F.lit(str(seed))), modulus)
    return (
        (F.col(id_column).cast("decimal(19,0)") * _MULTIPLIER + offset) % modulus
    ).cast("bigint")
