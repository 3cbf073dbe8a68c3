"""Stock transfers: covers negative theoretical stock of a product with its surplus elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart.plans.staging import CLEANED_TABLES_SQL, cleaned
from supplymart.plans.stock import closing_stock_by_product_warehouse


def stock_transfer_plan(stg: DataFrame, dim_entrepot: DataFrame) -> DataFrame:
    """Units to move per product, giving and receiving warehouse.

    Short and sparing warehouses of a product are each lined up by id, units
    end to end on one scale.  Every end cuts the scale, and between two cuts
    there is one giver and one receiver: those whose ends come next.  So each
    product is read once in order, and no pairs of warehouses are compared.
    """
    known = dim_entrepot.select("id_entrepot").distinct()
    stock = closing_stock_by_product_warehouse(stg).join(known, "id_entrepot", "left_semi").where("stock <> 0")
    in_line = Window.partitionBy("id_produit", "spares").orderBy("id_entrepot").rowsBetween(Window.unboundedPreceding, 0)
    ends = stock.withColumn("spares", F.col("stock") > 0).withColumn("end", F.sum(F.abs("stock")).over(in_line))
    cuts = ends.groupBy("id_produit", "end").agg(
        F.max(F.when(F.col("spares"), F.col("id_entrepot"))).alias("giver"),
        F.max(F.when(~F.col("spares"), F.col("id_entrepot"))).alias("receiver"),
    )
    from_last = Window.partitionBy("id_produit").orderBy(F.col("end").desc())
    upto_here = from_last.rowsBetween(Window.unboundedPreceding, 0)
    return cuts.select(
        "id_produit",
        F.last("giver", ignorenulls=True).over(upto_here).alias("from_entrepot"),
        F.last("receiver", ignorenulls=True).over(upto_here).alias("to_entrepot"),
        (F.col("end") - F.lead("end", 1, 0).over(from_last)).alias("units"),
    ).where("from_entrepot is not null and to_entrepot is not null")


def run_stock_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_transfer_plan(cleaned(spark, source_dir, "mouvement"), cleaned(spark, source_dir, "entrepot"))


# Reference SQL (DuckDB dialect): units shared by the giver's and the receiver's stretch of the scale.
STOCK_TRANSFER_PLAN_SQL = f"""WITH {CLEANED_TABLES_SQL},
s AS (SELECT id_produit, id_entrepot,
             SUM(CASE type_mouvement WHEN 'réception' THEN quantite WHEN 'expédition' THEN -quantite ELSE 0 END) AS stock
      FROM stg_mouvements WHERE id_entrepot IN (SELECT id_entrepot FROM dim_entrepot) GROUP BY 1, 2),
e AS (SELECT *, SUM(abs(stock)) OVER (PARTITION BY id_produit, stock > 0 ORDER BY id_entrepot) AS upto
      FROM s WHERE stock <> 0),
t AS (SELECT g.id_produit, g.id_entrepot AS from_entrepot, r.id_entrepot AS to_entrepot,
             least(g.upto, r.upto) - greatest(g.upto - g.stock, r.upto + r.stock) AS units
      FROM e g JOIN e r ON g.id_produit = r.id_produit AND g.stock > 0 AND r.stock < 0)
SELECT id_produit, from_entrepot, to_entrepot, units::BIGINT AS units FROM t WHERE units > 0"""
