"""Delivery reports over ``stg_livraison``.

Completed deliveries are those labelled exactly ``livré`` or ``en retard``;
lateness is read from the label, lead time is signed calendar days from order
to delivery.  All reports are grouped aggregates (map-side partial first), so
the client or warehouse holding a large share of rows stays spread out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart import schemas
from supplymart.functions.dates import days_between, month_start
from supplymart.functions.labels import anomaly_flag
from supplymart.plans.staging import CLEANED_TABLES_SQL, cleaned



def _late() -> F.Column:
    return F.col("statut_livraison") == F.lit(schemas.STATUS_LATE)


def completed(stg: DataFrame) -> DataFrame:
    """Deliveries labelled exactly delivered or late, with their lead time."""
    return stg.where(F.col("statut_livraison").isin(schemas.STATUS_DELIVERED, schemas.STATUS_LATE)).withColumn(
        "lead_days", days_between("date_commande", "date_livraison")
    )


def ordered_shipped_delivered_units(orders: DataFrame, movements: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Units ordered, shipped and delivered per product and month, 0 where a table has none.

    The three tables are stacked, never joined, so rows of one cannot multiply
    those of another, and one partial aggregate before the only shuffle does.
    """
    measures = {
        "ordered_units": (orders, "date_commande"),
        "shipped_units": (movements.where(F.col("type_mouvement") == F.lit(schemas.MOVE_OUTBOUND)), "date_mouvement"),
        "delivered_units": (completed(deliveries), "date_livraison"),
    }
    stacked = [
        df.select("id_produit", month_start(day).alias("month_start"),
                  *((F.col("quantite") if name == measure else F.lit(0).cast("bigint")).alias(name) for name in measures))
        for measure, (df, day) in measures.items()
    ]
    return stacked[0].union(stacked[1]).union(stacked[2]).groupBy("id_produit", "month_start").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def run_ordered_shipped_delivered_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where orders and logistics drift apart, from the cleaned orders, movements and deliveries."""
    return ordered_shipped_delivered_units(*(cleaned(spark, source_dir, s) for s in ("commande", "mouvement", "livraison")))


def delivery_status_by_warehouse(stg: DataFrame) -> DataFrame:
    """Deliveries, units and negative-quantity rows per source warehouse and status."""
    return stg.groupBy("entrepot_source", "statut_livraison").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("quantite").alias("units"),
        F.count_if(F.col("quantite") < 0).alias("negative_rows"),
    )


def lead_time_stats_by_warehouse(stg: DataFrame) -> DataFrame:
    """Lead-time mean, range and rows over seven days, per source warehouse."""
    return completed(stg).groupBy("entrepot_source").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg("lead_days").cast("double").alias("avg_lead_days"),
        F.min("lead_days").alias("min_lead_days"),
        F.max("lead_days").alias("max_lead_days"),
        F.count_if(F.col("lead_days") > 7).alias("over_7_days"),
    )


def late_rate_by_month(stg: DataFrame) -> DataFrame:
    """Share of completed deliveries labelled late, per month of the order date."""
    return (
        completed(stg)
        .groupBy(F.year("date_commande").alias("order_year"), F.month("date_commande").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("completed"), F.count_if(_late()).alias("late"))
        .withColumn("late_rate", F.col("late").cast("double") / F.col("completed"))
    )


def client_delivery_summary(stg: DataFrame) -> DataFrame:
    """Per client: deliveries, units, distinct products, late rows, mean lead time."""
    return stg.groupBy("id_client").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("quantite").alias("units"),
        F.count_distinct("id_produit").alias("products"),
        F.count_if(_late()).alias("late"),
        F.avg(days_between("date_commande", "date_livraison")).cast("double").alias("avg_lead_days"),
    )


def dispatch_delay_by_warehouse(stg: DataFrame) -> DataFrame:
    """Mean days order-to-dispatch and dispatch-to-delivery, and out-of-order rows."""
    dispatch = days_between("date_commande", "date_expedition")
    transit = days_between("date_expedition", "date_livraison")
    return stg.groupBy("entrepot_source").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg(dispatch).cast("double").alias("avg_dispatch_days"),
        F.avg(transit).cast("double").alias("avg_transit_days"),
        F.count_if(
            (F.col("date_expedition") < F.col("date_commande")) | (F.col("date_livraison") < F.col("date_expedition"))
        ).alias("out_of_order"),
    )


def conflicting_delivery_ids(stg: DataFrame) -> DataFrame:
    """Delivery ids carrying two or more distinct statuses, with those statuses."""
    return (
        stg.groupBy("id_commande")
        .agg(F.array_sort(F.collect_set("statut_livraison")).alias("statuses"), F.count(F.lit(1)).alias("row_count"))
        .where(F.size("statuses") >= 2)
        .select("id_commande", "statuses", "row_count")
    )


def lead_time_histogram(stg: DataFrame) -> DataFrame:
    """Completed deliveries and late ones per lead time in days."""
    return completed(stg).groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(_late()).alias("late")
    )


def delivered_units_by_product_month(stg: DataFrame) -> DataFrame:
    """Deliveries and units per product id, delivery month and status."""
    return stg.groupBy(
        "id_produit",
        F.year("date_livraison").alias("delivery_year"),
        F.month("date_livraison").alias("delivery_month"),
        "statut_livraison",
    ).agg(F.count(F.lit(1)).alias("deliveries"), F.sum("quantite").alias("units"))


def delivery_anomalies(stg: DataFrame) -> DataFrame:
    """Cleaned deliveries with a negative quantity, flagged (they stay in the facts)."""
    return stg.where(F.col("quantite") < 0).withColumn("anomaly", anomaly_flag("quantite"))


SLA_DAYS = 7


def delivery_sla_breaches(stg: DataFrame, sla_days: int = SLA_DAYS) -> DataFrame:
    """Completed deliveries over the lead-time service level, per source warehouse and order month.

    ``unlabelled_breaches`` counts deliveries over the level that are still
    labelled delivered on time: the label and the dates disagree.
    """
    over = F.col("lead_days") > F.lit(sla_days)
    return (
        completed(stg)
        .groupBy("entrepot_source", F.year("date_commande").alias("order_year"),
                 F.month("date_commande").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("completed"),
            F.count_if(over).alias("over_sla"),
            F.count_if(_late()).alias("labelled_late"),
            F.count_if(over & ~_late()).alias("unlabelled_breaches"),
        )
        .withColumn("breach_rate", F.col("over_sla").cast("double") / F.col("completed"))
    )


# -- jobs ---------------------------------------------------------------------


def _stg(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaned(spark, source_dir, "livraison")


def run_delivery_status_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_status_by_warehouse(_stg(spark, source_dir))


def run_lead_time_stats_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return lead_time_stats_by_warehouse(_stg(spark, source_dir))


def run_late_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_rate_by_month(_stg(spark, source_dir))


def run_client_delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return client_delivery_summary(_stg(spark, source_dir))


def run_dispatch_delay_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return dispatch_delay_by_warehouse(_stg(spark, source_dir))


def run_conflicting_delivery_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return conflicting_delivery_ids(_stg(spark, source_dir))


def run_lead_time_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return lead_time_histogram(_stg(spark, source_dir))


def run_delivered_units_by_product_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivered_units_by_product_month(_stg(spark, source_dir))


def run_delivery_sla_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_sla_breaches(_stg(spark, source_dir))


def run_delivery_anomalies_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the negative-quantity deliveries in their own quarantine table."""
    from supplymart.plans.context import new_job_space

    space = new_job_space(spark, "delivery_anomalies")
    stg = cleaned(spark, source_dir, "livraison", space.load_date)
    space.warehouse.replace_rows("quarantine_delivery_anomalies", delivery_anomalies(stg))
    return space.warehouse.read("quarantine_delivery_anomalies")


# -- reference SQL (DuckDB dialect) ------------------------------------------

_COMPLETED = "statut_livraison IN ('livré', 'en retard')"
_LEAD = "CAST(date_diff('day', date_commande, date_livraison) AS INTEGER)"

DELIVERY_STATUS_BY_WAREHOUSE_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT entrepot_source, statut_livraison, COUNT(*) AS deliveries, CAST(SUM(quantite) AS BIGINT) AS units,
       COUNT(*) FILTER (WHERE quantite < 0) AS negative_rows
FROM stg_livraison GROUP BY 1, 2"""

LEAD_TIME_STATS_BY_WAREHOUSE_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT entrepot_source, COUNT(*) AS deliveries, AVG({_LEAD})::DOUBLE AS avg_lead_days,
       MIN({_LEAD}) AS min_lead_days, MAX({_LEAD}) AS max_lead_days,
       COUNT(*) FILTER (WHERE {_LEAD} > 7) AS over_7_days
FROM stg_livraison WHERE {_COMPLETED} GROUP BY 1"""

LATE_RATE_BY_MONTH_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT CAST(year(date_commande) AS INT) AS order_year, CAST(month(date_commande) AS INT) AS order_month,
       COUNT(*) AS completed, COUNT(*) FILTER (WHERE statut_livraison = 'en retard') AS late,
       (COUNT(*) FILTER (WHERE statut_livraison = 'en retard'))::DOUBLE / COUNT(*) AS late_rate
FROM stg_livraison WHERE {_COMPLETED} GROUP BY 1, 2"""

CLIENT_DELIVERY_SUMMARY_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT id_client, COUNT(*) AS deliveries, CAST(SUM(quantite) AS BIGINT) AS units,
       COUNT(DISTINCT id_produit) AS products, COUNT(*) FILTER (WHERE statut_livraison = 'en retard') AS late,
       AVG({_LEAD})::DOUBLE AS avg_lead_days
FROM stg_livraison GROUP BY 1"""

DISPATCH_DELAY_BY_WAREHOUSE_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT entrepot_source, COUNT(*) AS deliveries,
       AVG(date_diff('day', date_commande, date_expedition))::DOUBLE AS avg_dispatch_days,
       AVG(date_diff('day', date_expedition, date_livraison))::DOUBLE AS avg_transit_days,
       COUNT(*) FILTER (WHERE date_expedition < date_commande OR date_livraison < date_expedition) AS out_of_order
FROM stg_livraison GROUP BY 1"""

CONFLICTING_DELIVERY_IDS_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT id_commande, list_sort(list(DISTINCT statut_livraison)) AS statuses, COUNT(*) AS row_count
FROM stg_livraison GROUP BY 1 HAVING COUNT(DISTINCT statut_livraison) >= 2"""

LEAD_TIME_HISTOGRAM_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT {_LEAD} AS lead_days, COUNT(*) AS deliveries,
       COUNT(*) FILTER (WHERE statut_livraison = 'en retard') AS late
FROM stg_livraison WHERE {_COMPLETED} GROUP BY 1"""

DELIVERED_UNITS_BY_PRODUCT_MONTH_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT id_produit, CAST(year(date_livraison) AS INT) AS delivery_year,
       CAST(month(date_livraison) AS INT) AS delivery_month, statut_livraison,
       COUNT(*) AS deliveries, CAST(SUM(quantite) AS BIGINT) AS units
FROM stg_livraison GROUP BY 1, 2, 3, 4"""

DELIVERY_ANOMALIES_QUARANTINE_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT *, 'Anomalies_livraisons' AS anomaly FROM stg_livraison WHERE quantite < 0"""

STREAM_STATUS_COUNTS_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT statut_livraison, COUNT(*) AS deliveries, CAST(SUM(quantite) AS BIGINT) AS units
FROM stg_livraison GROUP BY 1"""

DELIVERY_SLA_BREACHES_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT entrepot_source, CAST(year(date_commande) AS INT) AS order_year, CAST(month(date_commande) AS INT) AS order_month,
       COUNT(*) AS completed, COUNT(*) FILTER (WHERE {_LEAD} > 7) AS over_sla,
       COUNT(*) FILTER (WHERE statut_livraison = 'en retard') AS labelled_late,
       COUNT(*) FILTER (WHERE {_LEAD} > 7 AND statut_livraison <> 'en retard') AS unlabelled_breaches,
       (COUNT(*) FILTER (WHERE {_LEAD} > 7))::DOUBLE / COUNT(*) AS breach_rate
FROM stg_livraison WHERE {_COMPLETED} GROUP BY 1, 2, 3"""

ORDERED_SHIPPED_DELIVERED_UNITS_SQL = f"""WITH {CLEANED_TABLES_SQL},
ordered AS (SELECT id_produit, date_trunc('month', date_commande)::DATE AS month_start, SUM(quantite) AS units
            FROM stg_commandes GROUP BY 1, 2),
shipped AS (SELECT id_produit, date_trunc('month', date_mouvement)::DATE AS month_start, SUM(quantite) AS units
            FROM stg_mouvements WHERE type_mouvement = 'expédition' GROUP BY 1, 2),
delivered AS (SELECT id_produit, date_trunc('month', date_livraison)::DATE AS month_start, SUM(quantite) AS units
              FROM stg_livraison WHERE {_COMPLETED} GROUP BY 1, 2)
SELECT id_produit, month_start, COALESCE(ordered.units, 0)::BIGINT AS ordered_units,
       COALESCE(shipped.units, 0)::BIGINT AS shipped_units, COALESCE(delivered.units, 0)::BIGINT AS delivered_units
FROM ordered FULL JOIN shipped USING (id_produit, month_start) FULL JOIN delivered USING (id_produit, month_start)"""
