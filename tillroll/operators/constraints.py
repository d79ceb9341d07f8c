"""Schema rules checked as whole-table jobs: row rules, keys, references, deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import broken_rules


def row_rule_violations(df: DataFrame, table: str, key: str, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per distinct (table_name, row_key, rule) broken."""
    return (
        df.select(F.col(key).cast("string").alias("row_key"), F.explode(broken_rules(rules)).alias("rule"))
        .select(F.lit(table).alias("table_name"), "row_key", "rule")
        .distinct()
    )


def not_null_rules(df: DataFrame) -> list[tuple[str, Column]]:
    """A NOT NULL rule for every column, named '<column> not null'."""
    return [(f"{c} not null", F.col(c).isNull()) for c in df.columns]


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by more than one row, plus one row counting the NULL keys."""
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
        F.lit(table).alias("table_name"), "key_value", "row_count"
    )


def missing_parents(
    child: DataFrame, child_key: str, ref: str, parent: DataFrame, parent_key: str, relationship: str
) -> DataFrame:
    """Child rows whose non-NULL reference names no parent (exact match)."""
    parents = parent.select(F.col(parent_key).alias("_parent")).distinct()
    orphans = child.filter(F.col(ref).isNotNull()).join(parents, F.col(ref) == F.col("_parent"), "left_anti")
    return orphans.select(
        F.lit(relationship).alias("relationship"),
        F.col(child_key).cast("string").alias("child_key"),
        F.col(ref).cast("string").alias("missing_value"),
    ).distinct()


def delete_with_dependents(
    parent: DataFrame, key: str, doomed: Column, child: DataFrame, ref: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete parents matching ``doomed`` and, in cascade, their children.

    Returns (surviving parents, surviving children, one outcome row per deleted
    parent with the number of children deleted with it).
    """
    gone = parent.filter(doomed).select(F.col(key).alias("_gone"))
    per_parent = child.groupBy(F.col(ref).alias("_gone")).agg(F.count(F.lit(1)).alias("_n"))
    outcome = gone.join(per_parent, "_gone", "left").select(
        F.col("_gone").cast("string").alias("key_value"),
        F.lit("deleted").alias("outcome"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("dependents_deleted"),
    )
    survivors = parent.filter(~F.coalesce(doomed, F.lit(False)))
    children = child.join(gone, F.col(ref) == F.col("_gone"), "left_anti")
    return survivors, children, outcome


def delete_restricted(
    parent: DataFrame, key: str, doomed: Column, child: DataFrame, ref: str
) -> tuple[DataFrame, DataFrame]:
    """Delete parents matching ``doomed`` unless a child still refers to them.

    Returns (surviving parents, one outcome row per request: deleted or blocked).
    """
    refs = child.select(F.col(ref).alias("_ref")).distinct()
    asked = parent.filter(doomed).select(F.col(key).alias("_key"))
    checked = asked.join(refs, F.col("_key") == F.col("_ref"), "left").select(
        F.col("_key"), F.col("_ref").isNotNull().alias("_blocked")
    )
    outcome = checked.select(
        F.col("_key").cast("string").alias("key_value"),
        F.when(F.col("_blocked"), F.lit("blocked")).otherwise(F.lit("deleted")).alias("outcome"),
        F.lit(0).cast("bigint").alias("dependents_deleted"),
    )
    deleted = checked.filter(~F.col("_blocked")).select("_key")
    survivors = parent.join(deleted, F.col(key) == F.col("_key"), "left_anti")
    return survivors, outcome


def remap_keys(child: DataFrame, ref: str, mapping: DataFrame, old: str = "old_key", new: str = "new_key") -> DataFrame:
    """Carry changed parent keys into a child: ``ref`` takes the new key where one exists."""
    m = mapping.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    joined = child.join(m, F.col(ref) == F.col("_old"), "left")
    return joined.withColumn(ref, F.coalesce(F.col("_new"), F.col(ref))).drop("_old", "_new")
