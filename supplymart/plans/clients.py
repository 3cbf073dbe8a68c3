"""Client jobs: how many come back, and erasing clients from all stored and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart.functions.dates import month_start
from supplymart.plans import facts
from supplymart.plans.history import added_rows_table
from supplymart.plans.staging import CLEANED_TABLES_SQL, cleaned
from supplymart.sinks.publish import publish_dataset, target_path
from supplymart.sinks.warehouse import Warehouse


def client_retention_by_cohort(stg: DataFrame) -> DataFrame:
    """Clients of each starting month that order again in later months.

    Deliveries shrink to one row per client and active month before clients
    are looked at one by one.
    """
    active = stg.select("id_client", month_start("date_commande").alias("month")).distinct()
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = (
        active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("id_client")))
        .groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count("*").alias("active_clients"))
    )
    # In its first month the whole cohort is active.
    whole = F.max("active_clients").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_clients", whole).withColumn("retention", F.col("active_clients") / F.col("cohort_clients"))


def erase_clients(warehouse: Warehouse, target: str, clients: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Removes the clients in ``clients`` (column id_client) wherever the marts hold them.

    ``stg_livraison`` loses their rows, ``fact_livraison`` is built anew from
    the rest and published again, so its totals leave them out too.  Earlier
    rows of both tables, and the copy of the last rows appended, are then
    emptied in the store, whichever run wrote them.  A stopped run is finished
    by running it again.  Returns the rows removed and left per changed table
    and destination.
    """
    spark = warehouse.spark
    published = lambda: spark.read.format(fmt).load(target_path(target, "fact_livraison")).count()
    sizes = lambda: [warehouse.row_count("stg_livraison"), warehouse.row_count("fact_livraison"), published()]
    before = sizes()
    listed = clients.select("id_client").distinct()
    warehouse.replace_rows("stg_livraison", warehouse.read("stg_livraison").join(listed, "id_client", "left_anti"))
    fact = facts.fact_livraison(*(warehouse.read(name) for name in ("stg_livraison", "dim_entrepot", "dim_produit")))
    warehouse.replace_rows("fact_livraison", fact)
    publish_dataset({"fact_livraison": warehouse.read("fact_livraison")}, target, fmt)
    added = added_rows_table("stg_livraison")
    if warehouse.exists(added):
        warehouse.replace_rows(added, warehouse.read(added).limit(0))
    for name in ("stg_livraison", "fact_livraison", added):
        if warehouse.exists(name):
            warehouse.forget_earlier_rows(name)
    changed = [("stg_livraison", "stored"), ("fact_livraison", "stored"), ("fact_livraison", "published")]
    rows = [(*where, old - new, new) for where, old, new in zip(changed, before, sizes())]
    return spark.createDataFrame(rows, "table_name string, destination string, rows_removed bigint, rows_left bigint")


def run_client_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return client_retention_by_cohort(cleaned(spark, source_dir, "livraison"))


# Reference SQL (DuckDB dialect).
CLIENT_RETENTION_BY_COHORT_SQL = f"""WITH {CLEANED_TABLES_SQL},
a AS (SELECT DISTINCT id_client, date_trunc('month', date_commande)::DATE AS m FROM stg_livraison),
f AS (SELECT id_client, MIN(m) AS cohort_month FROM a GROUP BY 1),
n AS (SELECT cohort_month, COUNT(*) AS cohort_clients FROM f GROUP BY 1)
SELECT f.cohort_month, date_diff('month', f.cohort_month, a.m)::INT AS months_since,
       COUNT(*) AS active_clients, n.cohort_clients, COUNT(*) / n.cohort_clients AS retention
FROM a JOIN f USING (id_client) JOIN n ON n.cohort_month = f.cohort_month GROUP BY 1, 2, 4"""
