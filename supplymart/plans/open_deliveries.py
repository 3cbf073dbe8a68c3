"""Deliveries followed until they arrive, with those that are still on their way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart import schemas
from supplymart.operators.cleaning import prepare_source
from supplymart.plans.staging import CLEANED_TABLES_SQL
from supplymart.sources.tables import read_source

#: A delivery: its id may be used by several warehouses.
DELIVERY = ["id_commande", "entrepot_source"]
ARRIVED = (schemas.STATUS_DELIVERED, schemas.STATUS_LATE)


def tracked_deliveries(raw: DataFrame) -> DataFrame:
    """Deliveries cleaned as for staging, but those in transit need no delivery day; known statuses only."""
    rows = prepare_source(raw, "livraison")
    status = F.col("statut_livraison")
    needed = [c for c in rows.columns if c != "date_livraison"]
    arrives = status.isin(*ARRIVED) & F.col("date_livraison").isNotNull()
    return rows.na.drop(subset=needed).where(arrives | (status == schemas.STATUS_IN_TRANSIT)).distinct()


def delivery_time_survival(tracked: DataFrame) -> DataFrame:
    """Chance, by source warehouse, that a delivery is still open after so many days.

    Open deliveries count for as long as they have been watched, which a plain
    average of completed ones would leave out.  Deliveries shrink to one row
    for each warehouse and number of days before any window runs.
    """
    last_day = tracked.agg(F.max("date_commande")).first()[0]
    arrival = F.min(F.when(F.col("statut_livraison").isin(*ARRIVED), F.col("date_livraison"))).alias("arrival")
    deliveries = tracked.groupBy(*DELIVERY).agg(F.min("date_commande").alias("start"), arrival)
    days = F.datediff(F.coalesce("arrival", F.lit(last_day).cast("date")), "start")
    lasting = deliveries.withColumn("days", days).where("days >= 0").groupBy("entrepot_source", "days").agg(
        F.count("*").alias("n"), F.count("arrival").alias("completed")
    )
    warehouse = Window.partitionBy("entrepot_source").orderBy("days")
    at_risk = F.sum("n").over(warehouse.rowsBetween(0, Window.unboundedFollowing))
    still_open = F.product(1 - F.col("completed") / F.col("at_risk")).over(warehouse.rowsBetween(Window.unboundedPreceding, 0))
    risks = lasting.withColumn("at_risk", at_risk).where("completed > 0")
    return risks.select("entrepot_source", "days", "at_risk", "completed", still_open.alias("p_open"))


def delivery_events(tracked: DataFrame) -> DataFrame:
    """``(id_commande, entrepot_source, event, event_date)``: dispatches and arrivals of tracked deliveries."""
    arrival = F.when(F.col("statut_livraison").isin(*ARRIVED), F.col("date_livraison"))
    event = lambda kind, day: F.struct(F.lit(kind).alias("event"), day.alias("event_date"))
    events = F.explode(F.array(event("dispatch", F.col("date_expedition")), event("arrival", arrival)))
    return tracked.select(*DELIVERY, events.alias("e")).select(*DELIVERY, "e.*").where("event_date is not null")


def run_delivery_time_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_time_survival(tracked_deliveries(read_source(spark, source_dir, "livraison")))


# Reference SQL (DuckDB dialect).
TRACKED_DELIVERIES_SQL = f"""{CLEANED_TABLES_SQL},
tracked AS (
  SELECT DISTINCT * FROM livraison_dates
  WHERE id_client IS NOT NULL AND id_produit IS NOT NULL AND date_commande IS NOT NULL AND date_expedition IS NOT NULL
    AND quantite IS NOT NULL AND entrepot_source IS NOT NULL
    AND (statut_livraison = 'en transit' OR statut_livraison IN ('livré', 'en retard') AND date_livraison IS NOT NULL))"""
DELIVERY_TIME_SURVIVAL_SQL = f"""WITH {TRACKED_DELIVERIES_SQL},
d AS (SELECT id_commande, entrepot_source, MIN(date_commande) AS start,
             MIN(date_livraison) FILTER (WHERE statut_livraison <> 'en transit') AS arrival FROM tracked GROUP BY 1, 2),
l AS (SELECT entrepot_source, arrival IS NOT NULL AS done, COALESCE(arrival, (SELECT MAX(date_commande) FROM tracked)) - start AS days
      FROM d),
c AS (SELECT entrepot_source, days, COUNT(*) AS completed FROM l WHERE days >= 0 AND done GROUP BY 1, 2),
k AS (SELECT c.*, (SELECT COUNT(*) FROM l WHERE l.entrepot_source = c.entrepot_source AND l.days >= c.days) AS at_risk FROM c)
SELECT entrepot_source, days::INT AS days, at_risk, completed,
       product(1 - completed / at_risk) OVER (PARTITION BY entrepot_source ORDER BY days) AS p_open FROM k"""
OVERDUE_DELIVERIES_SQL = f"""WITH {TRACKED_DELIVERIES_SQL},
e AS (SELECT id_commande, entrepot_source, date_expedition AS dispatch,
             CASE WHEN statut_livraison <> 'en transit' THEN date_livraison END AS arrival FROM tracked),
d AS (SELECT id_commande, entrepot_source, MIN(dispatch) AS dispatched_on, MIN(arrival) AS arrival FROM e GROUP BY 1, 2)
SELECT id_commande, entrepot_source, dispatched_on, dispatched_on + 7 AS due_date FROM d
WHERE (arrival IS NULL OR arrival > dispatched_on + 7)
  AND dispatched_on + 7 < (SELECT greatest(MAX(dispatch), MAX(arrival)) FROM e)"""
