"""Repairing misspelt keys and labels of the staging tables, with a log of every change."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart import schemas
from supplymart.plans.quality import LABEL_COLUMNS, ORPHAN_KEYS, label_variants, near_key
from supplymart.plans.staging import CLEANED_TABLES_SQL, cleaned_all
from supplymart.sinks.warehouse import Warehouse

CHANGE_LOG = "staging_text_changes"


def key_repairs(staged: DataFrame, table_name: str, column: str, dimension: DataFrame, dim_key: str) -> DataFrame:
    """Keys that match no dimension id until trimmed and upper-cased, with the id they then equal."""
    ids = dimension.select(F.col(dim_key).alias("_id")).distinct()
    keys = staged.groupBy(F.col(column).alias("raw_value")).agg(F.count("*").alias("row_count"))
    unknown = keys.join(ids, keys["raw_value"] == ids["_id"], "left_anti").withColumn("repaired_value", near_key("raw_value"))
    return unknown.join(ids, unknown["repaired_value"] == ids["_id"], "left_semi").select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", "repaired_value", "row_count"
    )


def text_repairs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every misspelt key or label of the staging tables, what it becomes and how many rows hold it."""
    repairs = [key_repairs(tables[table], table, column, tables[dim], dim_key) for table, column, dim, dim_key in ORPHAN_KEYS]
    for source, column, known in LABEL_COLUMNS:
        table = schemas.CLEANED_NAMES[source]
        repairs.append(label_variants(tables[table], table, column, known).where("folded_match is not null").select(
            "table_name", "column_name", F.col("label").alias("raw_value"), F.col("folded_match").alias("repaired_value"), "row_count"
        ))
    log = repairs[0]
    for part in repairs[1:]:
        log = log.union(part)
    return log


def repair_staging_text(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stores the repaired staging tables and the change log, which is returned.

    ``tables`` holds the cleaned tables by name.  The log is written first and
    read back, so that it joins by its true size.  Rows that become equal are
    kept once; repaired tables need no further repair.
    """
    warehouse.replace_rows(CHANGE_LOG, text_repairs(tables))
    log = warehouse.read(CHANGE_LOG)
    columns: dict[str, list[str]] = {}
    for table, column in [k[:2] for k in ORPHAN_KEYS] + [(schemas.CLEANED_NAMES[s], c) for s, c, _ in LABEL_COLUMNS]:
        columns.setdefault(table, []).append(column)
    for table, repaired in columns.items():
        rows = tables[table]
        for column in repaired:
            changes = log.where((F.col("table_name") == table) & (F.col("column_name") == column)).select(
                F.col("raw_value").alias("_raw"), F.col("repaired_value").alias("_repaired")
            )
            rows = rows.join(changes, rows[column] == changes["_raw"], "left").withColumn(
                column, F.coalesce("_repaired", column)
            ).drop("_raw", "_repaired")
        warehouse.replace_rows(table, rows.dropDuplicates())
    return log


def run_repair_staging_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repairs the cleaned staging tables of a folder of sources; returns the change log."""
    from supplymart.plans.context import new_job_space

    space = new_job_space(spark, "repair_staging_text")
    return repair_staging_text(space.warehouse, cleaned_all(spark, source_dir, space.load_date))


# -- reference SQL (DuckDB dialect) ------------------------------------------


def _key_sql(table: str, column: str, dim: str, dim_key: str) -> str:
    near = f"upper(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'))"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value, {near} AS repaired_value,
       COUNT(*) AS row_count FROM {table}
WHERE {column} NOT IN (SELECT {dim_key} FROM {dim}) AND {near} IN (SELECT {dim_key} FROM {dim}) GROUP BY 3"""


def _label_sql(table: str, column: str, known: tuple[str, ...]) -> str:
    fold = lambda c: f"trim(regexp_replace(lower(strip_accents({c})), '\\s+', ' ', 'g'))"
    labels = ", ".join(f"('{label}')" for label in known)
    return f"""SELECT '{table}', '{column}', {column}, k.label, COUNT(*)
FROM {table} JOIN (VALUES {labels}) k(label) ON {fold(column)} = {fold('k.label')}
WHERE {column} NOT IN (SELECT * FROM (VALUES {labels})) GROUP BY 3, 4"""


REPAIR_STAGING_TEXT_SQL = f"WITH {CLEANED_TABLES_SQL} " + " UNION ALL ".join(
    [_key_sql(*key) for key in ORPHAN_KEYS] + [_label_sql(schemas.CLEANED_NAMES[s], c, known) for s, c, known in LABEL_COLUMNS]
)
