"""Reports that guide what to stock: revenue classes, products ordered together, billed amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart.operators.totals import scalar_totals
from supplymart.plans.staging import CLEANED_TABLES_SQL, cleaned
from supplymart.session import shared_dir

MONEY = "decimal(28,2)"
# A product is in class A while those before it make less than 80% of revenue, in B while less than 95%.
CLASS_LIMITS = (("A", 80), ("B", 95))
PAIRS_PER_THOUSAND_ORDERS = 1


def abc_product_classes(stg: DataFrame) -> DataFrame:
    """Products ranked by revenue, with their share of it so far and their class.

    Products are dealt into ranges of revenue, so that none of them is ranked
    by a single task: a range starts at the rank and sum where the ones before
    it end.  The ranges are stored first, since they are read twice.
    """
    shared_dir(stg.sparkSession)
    order = [F.col("revenue").desc(), F.col("id_produit").asc()]
    products = (
        stg.groupBy("id_produit").agg(F.sum("prix_total").cast(MONEY).alias("revenue"))
        .repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    )
    gain = F.greatest("revenue", F.lit(0).cast(MONEY))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = products.groupBy("_range").agg(F.count("*").alias("_n"), F.sum(gain).alias("_gain")).select(
        "_range",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rank_before"),
        F.coalesce(F.sum("_gain").over(earlier), F.lit(0)).cast(MONEY).alias("_gain_before"),
    )
    total = scalar_totals(products, {"gain": F.sum(gain).cast(MONEY)})["gain"]
    so_far = Window.partitionBy("_range").orderBy(*order)
    ranked = products.join(starts, "_range").select(
        "id_produit", "revenue", total.alias("_total"),
        (F.col("_rank_before") + F.row_number().over(so_far)).alias("revenue_rank"),
        (F.col("_gain_before") + F.sum(gain).over(so_far.rowsBetween(Window.unboundedPreceding, 0))).cast(MONEY).alias("_gain"),
    )
    label = F.lit("C")
    for name, percent in reversed(CLASS_LIMITS):
        before = (F.col("_gain") - F.col("revenue")) * 100
        label = F.when((F.col("revenue") > 0) & (before < F.col("_total") * percent), F.lit(name)).otherwise(label)
    share = F.try_divide(F.col("_gain").cast("double"), F.col("_total").cast("double"))
    return ranked.select("id_produit", "revenue", "revenue_rank", share.alias("cumulative_share"), label.alias("abc_class"))


def frequent_product_pairs(stg: DataFrame, per_thousand: int = PAIRS_PER_THOUSAND_ORDERS) -> DataFrame:
    """Pairs of products that at least ``per_thousand`` of 1,000 orders hold together.

    Both products of such a pair are that frequent themselves.  Rarer ones
    leave before orders are paired with themselves, so a very long order adds
    only pairs of the few products left.
    """
    baskets = stg.select("id_commande", "id_produit").distinct()
    n_orders = scalar_totals(stg.select("id_commande").distinct(), {"n": F.count("*")})["n"]
    frequent = F.col("_n") * 1000 >= n_orders * per_thousand
    popular = baskets.groupBy("id_produit").agg(F.count("*").alias("_n")).where(frequent)
    kept = baskets.join(popular, "id_produit")
    first = kept.select("id_commande", F.col("id_produit").alias("product_a"), F.col("_n").alias("orders_a"))
    second = kept.select("id_commande", F.col("id_produit").alias("product_b"), F.col("_n").alias("orders_b"))
    together = (
        first.join(second, "id_commande").where("product_a < product_b")
        .groupBy("product_a", "product_b", "orders_a", "orders_b").agg(F.count("*").alias("_n")).where(frequent)
    )
    lift = F.col("_n").cast("double") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select("product_a", "product_b", F.col("_n").alias("orders_together"), "orders_a", "orders_b", lift.alias("lift"))


def order_price_check(stg: DataFrame, dim_produit: DataFrame) -> DataFrame:
    """Order lines per product whose amount is not quantity times a catalogue price.

    Equal lines are counted before they meet the prices; a product with
    several catalogue rows agrees if one of its prices does.
    """
    lines = stg.groupBy("id_produit", "quantite", "prix_total").agg(F.count("*").alias("_n"))
    prices = dim_produit.select("id_produit", "prix_unitaire").distinct()
    checked = lines.join(prices, "id_produit").groupBy("id_produit", "quantite", "prix_total", "_n").agg(
        F.bool_or(F.col("prix_total") == F.col("quantite") * F.col("prix_unitaire")).alias("_agrees")
    )
    deviating = lambda value: F.coalesce(F.sum(F.when(~F.col("_agrees"), value)), F.lit(0))
    return checked.groupBy("id_produit").agg(
        F.sum("_n").alias("checked_lines"),
        deviating(F.col("_n")).alias("deviating_lines"),
        deviating(F.col("prix_total") * F.col("_n")).cast(MONEY).alias("deviating_amount"),
    )


# -- jobs ---------------------------------------------------------------------


def run_abc_product_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return abc_product_classes(cleaned(spark, source_dir, "commande"))


def run_frequent_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequent_product_pairs(cleaned(spark, source_dir, "commande"))


def run_order_price_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_price_check(cleaned(spark, source_dir, "commande"), cleaned(spark, source_dir, "produit"))


# -- reference SQL (DuckDB dialect) ------------------------------------------

ABC_PRODUCT_CLASSES_SQL = f"""WITH {CLEANED_TABLES_SQL},
r AS (SELECT id_produit, SUM(prix_total)::DECIMAL(28,2) AS revenue FROM stg_commandes GROUP BY 1),
c AS (SELECT *, row_number() OVER o AS revenue_rank, SUM(greatest(revenue, 0)) OVER o AS upto,
             (SELECT SUM(greatest(revenue, 0)) FROM r) AS total
      FROM r WINDOW o AS (ORDER BY revenue DESC, id_produit ROWS UNBOUNDED PRECEDING))
SELECT id_produit, revenue, revenue_rank,
       CASE WHEN total > 0 THEN upto::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'C' WHEN (upto - revenue) * 100 < total * 80 THEN 'A'
            WHEN (upto - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM c"""

FREQUENT_PRODUCT_PAIRS_SQL = f"""WITH {CLEANED_TABLES_SQL},
b AS (SELECT DISTINCT id_commande, id_produit FROM stg_commandes),
n AS (SELECT COUNT(DISTINCT id_commande) AS orders FROM b),
p AS (SELECT id_produit, COUNT(*) AS orders FROM b GROUP BY 1),
t AS (SELECT x.id_produit AS a, y.id_produit AS b, COUNT(*) AS both_in
      FROM b x JOIN b y ON x.id_commande = y.id_commande AND x.id_produit < y.id_produit GROUP BY 1, 2)
SELECT t.a AS product_a, t.b AS product_b, both_in AS orders_together, pa.orders AS orders_a, pb.orders AS orders_b,
       both_in::DOUBLE * n.orders / (pa.orders::DOUBLE * pb.orders) AS lift
FROM t JOIN p pa ON pa.id_produit = t.a JOIN p pb ON pb.id_produit = t.b, n WHERE both_in * 1000 >= n.orders"""

ORDER_PRICE_CHECK_SQL = f"""WITH {CLEANED_TABLES_SQL},
l AS (SELECT s.id_produit, s.prix_total,
             EXISTS (SELECT 1 FROM dim_produit d
                     WHERE d.id_produit = s.id_produit AND d.prix_unitaire * s.quantite = s.prix_total) AS agrees
      FROM stg_commandes s WHERE s.id_produit IN (SELECT id_produit FROM dim_produit))
SELECT id_produit, COUNT(*) AS checked_lines, COUNT(*) FILTER (WHERE NOT agrees) AS deviating_lines,
       COALESCE(SUM(prix_total) FILTER (WHERE NOT agrees), 0)::DECIMAL(28,2) AS deviating_amount
FROM l GROUP BY 1"""
