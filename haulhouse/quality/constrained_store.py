"""Storage for the operational tables that enforces their declared constraints on load, as a database would."""

from collections.abc import Mapping
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.columns import any_of, first_matching_label
from haulhouse.operators.frames import (
    run_concurrently,
    create_literal_df,
    select_with_flag,
    union_all,
)
from haulhouse.operators.joins import lookup
from haulhouse.quality.constraints import get_table_rules
from haulhouse.schemas import OPERATIONAL_TABLES, Table
from haulhouse.sources.tables import StoredTable

# Listed in priority order; only the first matching reason is recorded.
REJECTION_REASONS = ("missing", "too_long", "duplicate", "orphan")


def _find_duplicates(df: DataFrame, primary_key: str, unique_column: str) -> DataFrame:
    """Return rows that share their ``unique_column`` value with a row that has a lower primary key."""
    duplicate_values = (
        df.groupBy(unique_column)
        .agg(F.min(primary_key).alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return lookup(df, duplicate_values, unique_column).filter(
        F.col(primary_key) > F.col("first_id")
    )


def _find_conflicts(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per ID that violates a unique or foreign key constraint.

    ``is_duplicate`` is false if the row has only foreign key violations.
    """
    duplicates = [
        _find_duplicates(df, table.key, column).select(
            table.key, F.lit(True).alias("is_duplicate")
        )
        for column, field in table.fields.items()
        if field.unique
    ]
    orphans = [
        lookup(
            df.dropna(subset=column),
            parents[parent].select(column),
            column,
            "left_anti",
        ).select(table.key, F.lit(False).alias("is_duplicate"))
        for column, parent in table.parents.items()
    ]
    return (
        union_all(duplicates + orphans)
        .groupBy(table.key)
        .agg(F.bool_or("is_duplicate").alias("is_duplicate"))
    )


def with_rejection_reasons(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``reason`` column with each row's first constraint violation, or null if the row is valid.

    Duplicates and orphans are detected using only the relevant columns, so full-width rows are joined only once.
    """
    rules = list(get_table_rules(table))
    rejection_conditions = {
        "missing": any_of(
            rule.broken_if for rule in rules if rule.rule_name == "not_null"
        ),
        "too_long": any_of(
            rule.broken_if for rule in rules if rule.rule_name == "max_length"
        ),
        "duplicate": F.col("is_duplicate"),
        "orphan": F.col("has_conflict"),
    }
    conflicts = select_with_flag(
        _find_conflicts(df, table, parents), "has_conflict", table.key, "is_duplicate"
    )
    return df.join(conflicts, table.key, "left").select(
        *table.columns, first_matching_label(rejection_conditions).alias("reason")
    )


class ConstrainedStore:
    """Stores the operational tables in a directory, routing rows that violate constraints to ``rejected_*`` tables."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.accepted = {
            name: StoredTable(spark, base_dir, table)
            for name, table in OPERATIONAL_TABLES.items()
        }
        self.rejected = {
            name: StoredTable(
                spark,
                base_dir,
                Table(f"rejected_{name}", **table.fields, reason="string"),
            )
            for name, table in OPERATIONAL_TABLES.items()
        }

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite all tables. Child tables are validated against their stored parents, so rejections cascade."""
        sorter = TopologicalSorter(
            {name: table.parents.values() for name, table in OPERATIONAL_TABLES.items()}
        )
        sorter.prepare()
        while ready := sorter.get_ready():
            run_concurrently(
                self.spark,
                *(partial(self._load_table, name, tables[name]) for name in ready),
            )
            sorter.done(*ready)

    def outcomes(self) -> DataFrame:
        """Return each table's counts of input rows, rejected rows by reason, and loaded rows."""
        dfs = [create_literal_df(self.spark, table_name=list(OPERATIONAL_TABLES))]
        for name in OPERATIONAL_TABLES:
            table_name = F.lit(name).alias("table_name")
            dfs.append(
                self.accepted[name]
                .read()
                .select(table_name, F.lit("loaded").alias("outcome"))
            )
            dfs.append(
                self.rejected[name]
                .read()
                .select(table_name, F.col("reason").alias("outcome"))
            )
        counts = [
            F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_rows")
            for outcome in (*REJECTION_REASONS, "loaded")
        ]
        return (
            union_all(dfs)
            .groupBy("table_name")
            .agg(F.count("outcome").alias("input_rows"), *counts)
        )

    def _load_table(self, name: str, df: DataFrame) -> None:
        table = OPERATIONAL_TABLES[name]
        parents = {
            parent: self.accepted[parent].read() for parent in table.parents.values()
        }
        validated_df = with_rejection_reasons(df, table, parents)
        self.accepted[name].replace_split(
            validated_df, accept=F.isnull("reason"), rejects=self.rejected[name]
        )
