"""Totals repeated on every row: whole-table totals and per-key totals.

A window without a partition key (``SUM(x) OVER ()``) sends every row through
one task.  Here whole-table totals are aggregated once (partial aggregates per
task, one tiny final step) and attached as an uncorrelated scalar subquery,
which Spark evaluates once and inlines as a constant.  Per-key totals have a
window form and a grouped form; the grouped form aggregates map-side first,
so a key holding a third of the rows does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplymart.functions.labels import label_gate


def scalar_totals(totals_source: DataFrame, aggregates: dict[str, Column]) -> dict[str, Column]:
    """Whole-table aggregates of ``totals_source`` as constant columns.

    Returns one column expression per name, to use in a ``select`` of any
    other DataFrame.  The aggregation runs once, as a scalar subquery.
    """
    packed = totals_source.select(F.struct(*[agg.alias(n) for n, agg in aggregates.items()]).alias("t")).scalar()
    return {n: packed.getField(n) for n in aggregates}


def with_global_totals(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """``df`` with whole-table totals on every row (``agg OVER ()``)."""
    totals = scalar_totals(df, aggregates)
    return df.select("*", *[c.alias(n) for n, c in totals.items()])


def global_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """The table's row count on every row."""
    return with_global_totals(df, {name: F.count(F.lit(1))})


def global_sum(df: DataFrame, column: str, name: str) -> DataFrame:
    """A grand total on every row."""
    return with_global_totals(df, {name: F.sum(column)})


def global_status_counts(df: DataFrame, status_col: str, labels: dict[str, str], lenient: bool = False) -> DataFrame:
    """One count per label on every row; ``labels`` maps output names to labels."""
    return with_global_totals(
        df, {name: F.sum(label_gate(status_col, label, 1, lenient)).cast("bigint") for name, label in labels.items()}
    )


def partition_sum_window(df: DataFrame, key: str, value: Column | str, name: str) -> DataFrame:
    """Window form: the key's total on every row (``SUM(v) OVER (PARTITION BY k)``).

    All rows of a key meet in one task; prefer :func:`partition_sum_grouped`
    when keys are few or skewed.
    """
    v = F.col(value) if isinstance(value, str) else value
    return df.withColumn(name, F.sum(v).over(Window.partitionBy(key)))


def partition_sum_grouped(df: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """Grouped form of per-key totals: aggregate, then join back on the key.

    NULL keys form one group, as in a window: the join back is null-safe.
    """
    sums = df.groupBy(F.col(key).alias("__k")).agg(*[F.sum(v).alias(n) for n, v in values.items()])
    return df.join(sums, df[key].eqNullSafe(sums["__k"]), "inner").drop("__k")


def partition_conditional_sum(df: DataFrame, key: str, label_col: str, label: str, value: str, name: str) -> DataFrame:
    """Per-key total of rows carrying one label; 0 when the key has none."""
    return partition_sum_grouped(df, key, {name: label_gate(label_col, label, F.col(value))})
