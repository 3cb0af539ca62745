"""Generic data checks: column rules, key uniqueness, references, and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.sinks import cut_lineage


def check_columns(df: DataFrame, keys: Sequence[str], rules: Sequence[tuple[str, Column]],
                  name: str = "failed") -> DataFrame:
    """Rows breaking at least one rule, with the array of broken rule names in rule order.

    One projection evaluates every rule; a rule whose condition is NULL passes."""
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]))
    return df.select(*keys, failed.alias(name)).where(F.size(name) > 0)


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, and the NULL key if any row lacks one, with counts.

    The count is a partial aggregate, so a key repeated on a third of the rows
    is pre-counted in every task before the shuffle."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1))


def check_foreign_keys(child: DataFrame, child_key: str, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct (child key, reference) pairs whose non-null reference has no parent row."""
    parents = parent.select(F.col(parent_key).alias(ref)).where(F.col(ref).isNotNull()).distinct()
    return (
        child.select(child_key, ref).where(F.col(ref).isNotNull()).distinct()
        .join(parents, ref, "left_anti")
    )


def not_in(left: DataFrame, col: str, values: DataFrame, value_col: str) -> DataFrame:
    """SQL ``NOT IN`` with its NULL rule: a NULL among the values removes every row, and a
    NULL on the left never qualifies. Without any values every row stays.

    A scalar subquery tells whether there are values and a NULL among them; the rest is a plain
    anti-join, which can shuffle rather than broadcast the values."""
    holds_null = values.agg(F.bool_or(F.col(value_col).isNull())).scalar()
    apart = left.join(values.select(F.col(value_col).alias(col)).distinct(), col, "left_anti").select(left.columns)
    return apart.where(holds_null.isNull() | (~holds_null & F.col(col).isNotNull()))


def assign_keys(new: DataFrame, order: Sequence[str], start: int | Column = 0, name: str = "key") -> DataFrame:
    """Give rows consecutive surrogate keys ``start + 1 .. start + n`` in ``order``.

    No single-partition sort: rows are range-partitioned and sorted on the
    ordering (which must be unique), each row takes its position inside its
    partition, and each partition an offset, the running sum of the sizes of the
    partitions before it; only those per-partition counts meet in one place.
    The positioned rows are checkpointed to the shared folder, so a recomputed
    task can never renumber rows.
    """
    ordered = new.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = cut_lineage(ordered.withColumn("__mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("__part", F.shiftright("__mid", 33)).withColumn(
        "__pos", F.col("__mid") - F.shiftleft(F.shiftright("__mid", 33), 33) + 1
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    return tagged.join(F.broadcast(offsets), "__part").select(
        *new.columns, (base + F.col("__offset") + F.col("__pos")).cast("bigint").alias(name)
    )
