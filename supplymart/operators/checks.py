"""Table checks: row counts, missing cells, presence probes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its row count (one distributed count each)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Missing cells per column and in total (column ``*``), in one pass.

    NaN in floating columns counts as missing, as the cleaning rule drops it.
    """
    exprs = []
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(f.name)
        exprs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*exprs)
    stacked = wide.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns]))
        .alias("cell")
    ).select("cell.column_name", "cell.null_count")
    total = wide.select(F.lit("*").alias("column_name"), sum((F.col(c) for c in df.columns), F.lit(0)).alias("null_count"))
    return stacked.unionByName(total).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint").alias("null_count")
    )


def limit_probe(df: DataFrame) -> bool:
    """Whether the table holds at least one row (reads at most one)."""
    return not df.isEmpty()


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def table_presence(
    spark: SparkSession,
    warehouse,
    target: str | None,
    probes: Sequence[tuple[str, str]],
    fmt: str = "parquet",
) -> DataFrame:
    """One row per probed (table, destination): is_present and has_rows.

    Stored names are looked up in the catalog, ignoring case; published names
    under the target folder.  A missing table and an empty one are reported
    differently, and neither stops the audit.
    """
    rows = []
    for name, destination in probes:
        lname = name.lower()
        if destination == "stored":
            present = warehouse.exists(lname)
            has_rows = present and limit_probe(warehouse.read(lname))
        else:
            path = f"{target.rstrip('/')}/{lname}"
            present = _path_exists(spark, path)
            has_rows = False
            if present:
                try:
                    has_rows = limit_probe(spark.read.format(fmt).load(path))
                except Exception:
                    has_rows = False
        rows.append((lname, destination, bool(present), bool(has_rows)))
    return spark.createDataFrame(rows, "table_name string, destination string, is_present boolean, has_rows boolean")
