"""Audits of the constraints declared in ``schemas``, which Parquet, unlike a database, does not enforce."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.frames import create_literal_df, select_with_flag, union_all
from haulhouse.schemas import OPERATIONAL_TABLES, Table


class Rule(NamedTuple):
    """A single-column constraint. ``broken_if`` is the row-level violation predicate, or None for uniqueness rules."""

    table_name: str
    column_name: str
    rule_name: str
    broken_if: Column | None = None


def get_table_rules(table: Table) -> Iterator[Rule]:
    """Yield a table's primary key, unique, not-null and max-length rules."""
    yield Rule(table.name, table.key, "primary_key")
    for column, field in table.fields.items():
        if field.unique:
            yield Rule(table.name, column, "unique")
        if field.required:
            yield Rule(table.name, column, "not_null", F.isnull(column))
        if field.max_length:
            yield Rule(
                table.name, column, "max_length", F.length(column) > field.max_length
            )


def _find_violation_candidates(df: DataFrame, rules: Mapping[int, Rule]) -> DataFrame:
    """Unpivot a table into violation candidates by rule ID in a single scan.

    Uniqueness rules emit every non-null value. Row-level rules emit a marker for each violating row.
    """
    stack_args = []
    for rule_id, rule in rules.items():
        is_marker = rule.broken_if is not None
        value = (
            F.when(rule.broken_if, "")
            if is_marker
            else F.col(rule.column_name).cast("string")
        )
        stack_args += [F.lit(rule_id), F.lit(is_marker), value]
    return df.select(
        F.stack(F.lit(len(rules)), *stack_args).alias("rule", "is_marker", "value")
    ).dropna(subset="value")


def count_column_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violating rows per rule, including zero counts. Uniqueness rules exclude each value's first occurrence."""
    rules = dict(
        enumerate(
            rule
            for name in tables
            for rule in get_table_rules(OPERATIONAL_TABLES[name])
        )
    )
    candidates = union_all(
        _find_violation_candidates(
            df,
            {
                rule_id: rule
                for rule_id, rule in rules.items()
                if rule.table_name == name
            },
        )
        for name, df in tables.items()
    )
    violation_count = F.when(F.col("is_marker"), F.col("count")).otherwise(
        F.col("count") - 1
    )
    counts_by_rule = (
        candidates.groupBy(*candidates.columns)
        .count()
        .groupBy("rule")
        .agg(F.sum(violation_count).alias("violations"))
    )
    rules_df = create_literal_df(
        candidates.sparkSession,
        rule=list(rules),
        table_name=[rule.table_name for rule in rules.values()],
        column_name=[rule.column_name for rule in rules.values()],
        rule_name=[rule.rule_name for rule in rules.values()],
    )
    return (
        rules_df.join(counts_by_rule, "rule", "left")
        .drop("rule")
        .fillna({"violations": 0})
    )


def _audit_foreign_key(
    tables: Mapping[str, DataFrame], child: str, column: str, parent: str
) -> DataFrame:
    """Return a summary row for one foreign key. Child rows are pre-aggregated by key to avoid join skew on hot keys."""
    key_counts = tables[child].groupBy(column).count()
    is_orphan = F.isnotnull(column) & F.isnull("has_parent")

    def count_child_rows(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    return key_counts.join(
        select_with_flag(tables[parent], "has_parent", column), column, "left"
    ).agg(
        F.lit(child).alias("child_table"),
        F.lit(column).alias("child_column"),
        F.lit(parent).alias("parent_table"),
        count_child_rows(F.col("has_parent")).alias("matched_rows"),
        count_child_rows(F.isnull(column)).alias("null_rows"),
        count_child_rows(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
    )


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the matched, null and orphaned child rows for each foreign key."""
    return union_all(
        _audit_foreign_key(tables, child, column, parent)
        for child in tables
        for column, parent in OPERATIONAL_TABLES[child].parents.items()
    )
