"""Product availability: orders placed without stock, and periods in which a country had none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart import schemas
from supplymart.plans.staging import CLEANED_TABLES_SQL, cleaned
from supplymart.plans.stock import PAIR, daily_net, daily_stock_balance


def orders_without_stock(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Order lines placed while their warehouse held none of the product, with the day of the next receipt.

    Stock counts movements before the order day.  Order days and movement days
    of a product and warehouse are merged into one history of at most a row
    for each day, so a product on a third of all lines costs no more than its
    days; lines then look up their day.
    """
    received = movements.where((F.col("type_mouvement") == schemas.MOVE_INBOUND) & (F.col("quantite") > 0))
    events = (
        daily_net(movements).select(*PAIR, F.col("date_mouvement").alias("day"), "net_change", F.lit(None).cast("date").alias("receipt"), F.lit(False).alias("ordered"))
        .union(received.select(*PAIR, "date_mouvement", F.lit(0), "date_mouvement", F.lit(False)).distinct())
        .union(orders.select(*PAIR, "date_commande", F.lit(0), F.lit(None), F.lit(True)).distinct())
    )
    days = events.groupBy(*PAIR, "day").agg(F.sum("net_change").alias("net"), F.max("receipt").alias("receipt"), F.max("ordered").alias("ordered"))
    history = Window.partitionBy(*PAIR).orderBy("day")
    stock = F.coalesce(F.sum("net").over(history.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("bigint")
    short = days.select(
        *PAIR, F.col("day").alias("date_commande"), "ordered", stock.alias("stock_at_order"),
        F.min("receipt").over(history.rowsBetween(0, Window.unboundedFollowing)).alias("next_receipt_date"),
    ).where("ordered and stock_at_order <= 0").drop("ordered")
    return orders.join(short, [*PAIR, "date_commande"]).select(*schemas.COMMANDE.names, "stock_at_order", "next_receipt_date")


def stockout_periods(movements: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Unbroken periods in which no warehouse of a country held a product.

    A warehouse changes the number of stocked warehouses on the days on which
    its balance crosses zero.  The running sum of these changes tells when a
    country has none left, without a row for every day.
    """
    balances = daily_stock_balance(movements).join(warehouses.select("id_entrepot", "pays").distinct(), "id_entrepot")
    own = Window.partitionBy("pays", *PAIR).orderBy("date_mouvement")
    stocked = (F.col("balance") > 0).cast("int")
    changes = balances.withColumn("change", stocked - F.lag(stocked, 1, 0).over(own)).groupBy("id_produit", "pays", "date_mouvement").agg(F.sum("change").alias("change"))
    country = Window.partitionBy("id_produit", "pays").orderBy("date_mouvement")
    out = changes.withColumn("is_out", F.sum("change").over(country) == 0)
    turns = out.withColumn("was_out", F.lag("is_out").over(country)).where("was_out is null or was_out <> is_out")
    last_day = movements.agg(F.max("date_mouvement")).first()[0]
    end = F.coalesce(F.date_sub(F.lead("date_mouvement").over(country), 1), F.lit(last_day).cast("date"))
    return turns.withColumn("end_date", end).where("is_out").select(
        "id_produit", "pays", F.col("date_mouvement").alias("start_date"), "end_date",
        (F.datediff("end_date", "date_mouvement") + 1).alias("days"), (F.col("end_date") == F.lit(last_day)).alias("ongoing"),
    )


def run_orders_without_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_without_stock(cleaned(spark, source_dir, "commande"), cleaned(spark, source_dir, "mouvement"))


def run_stockout_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return stockout_periods(cleaned(spark, source_dir, "mouvement"), cleaned(spark, source_dir, "entrepot"))


# Reference SQL (DuckDB dialect): each order day looks up its own sums.
_NET = "CASE type_mouvement WHEN 'réception' THEN quantite WHEN 'expédition' THEN -quantite ELSE 0 END"
ORDERS_WITHOUT_STOCK_SQL = f"""WITH {CLEANED_TABLES_SQL},
o AS (SELECT DISTINCT id_produit, id_entrepot, date_commande FROM stg_commandes),
s AS (SELECT o.*, CAST(COALESCE(SUM({_NET}) FILTER (WHERE date_mouvement < date_commande), 0) AS BIGINT) AS stock_at_order,
             MIN(date_mouvement) FILTER (WHERE date_mouvement >= date_commande AND type_mouvement = 'réception' AND quantite > 0) AS next_receipt_date
      FROM o LEFT JOIN stg_mouvements m ON m.id_produit = o.id_produit AND m.id_entrepot = o.id_entrepot GROUP BY ALL)
SELECT id_commande, id_produit, id_entrepot, quantite, prix_total, date_commande, stock_at_order, next_receipt_date
FROM stg_commandes JOIN s USING (id_produit, id_entrepot, date_commande) WHERE stock_at_order <= 0"""

# Day by day: a product is out when no warehouse of the country has a stretch of positive balance over that day.
STOCKOUT_PERIODS_SQL = f"""WITH {CLEANED_TABLES_SQL},
r AS (SELECT MAX(date_mouvement) AS last_day FROM stg_mouvements),
d AS (SELECT id_produit, id_entrepot, date_mouvement, SUM({_NET}) AS net FROM stg_mouvements GROUP BY ALL),
b AS (SELECT *, SUM(net) OVER w AS balance, COALESCE(LEAD(date_mouvement) OVER w - 1, (SELECT last_day FROM r)) AS until
      FROM d WINDOW w AS (PARTITION BY id_produit, id_entrepot ORDER BY date_mouvement)),
c AS (SELECT b.*, pays FROM b JOIN (SELECT DISTINCT id_entrepot, pays FROM dim_entrepot) USING (id_entrepot)),
f AS (SELECT id_produit, pays, MIN(date_mouvement) AS first_day FROM c GROUP BY 1, 2),
g AS (SELECT id_produit, pays, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM f, r),
p AS (SELECT DISTINCT id_produit, pays, unnest(generate_series(date_mouvement, until, INTERVAL 1 DAY))::DATE AS day FROM c WHERE balance > 0),
e AS (SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY id_produit, pays ORDER BY day) AS INT) AS run
      FROM (SELECT * FROM g ANTI JOIN p USING (id_produit, pays, day)))
SELECT id_produit, pays, MIN(day) AS start_date, MAX(day) AS end_date, COUNT(*)::INT AS days, MAX(day) = (SELECT last_day FROM r) AS ongoing
FROM e GROUP BY id_produit, pays, run"""
