"""Order-line reports over ``stg_commandes`` (and ``dim_produit``).

All of them are grouped aggregates: Spark aggregates map-side first, so a
product or order holding a large share of lines does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart.functions.dates import month_start
from supplymart.operators.totals import scalar_totals
from supplymart.plans.staging import CLEANED_TABLES_SQL, cleaned

MONEY = "decimal(28,2)"
TOP_K_BUCKETS = 1024


def _year_month(df: DataFrame, date_col: str, prefix: str) -> DataFrame:
    return df.withColumns({f"{prefix}_year": F.year(date_col), f"{prefix}_month": F.month(date_col)})


def revenue_by_month(stg: DataFrame) -> DataFrame:
    """Lines, distinct orders, units and revenue per calendar month."""
    return (
        _year_month(stg, "date_commande", "order")
        .groupBy("order_year", "order_month")
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.count_distinct("id_commande").alias("orders"),
            F.sum("quantite").alias("units"),
            F.sum("prix_total").cast(MONEY).alias("revenue"),
        )
    )


def revenue_trailing_12_months(stg: DataFrame) -> DataFrame:
    """Revenue of each month and of the twelve months ending with it.

    Every month between the first and last one with lines appears, with 0
    when it has none.  Each month's revenue is fanned out to the twelve months
    whose window holds it and summed: no single-partition window.
    """
    monthly = stg.groupBy(month_start("date_commande").alias("month_start")).agg(
        F.sum("prix_total").cast(MONEY).alias("revenue")
    )
    bounds = monthly.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
    calendar = bounds.select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    spread = (
        monthly.select("month_start", "revenue", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("_ahead"))
        .groupBy(F.add_months("month_start", F.col("_ahead")).alias("month_start"))
        .agg(F.sum("revenue").alias("revenue_12m"))
    )
    return (
        calendar.join(monthly, "month_start", "left")
        .join(spread, "month_start", "left")
        .select(
            "month_start",
            F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
            F.coalesce("revenue_12m", F.lit(0)).cast(MONEY).alias("revenue_12m"),
        )
    )


def revenue_by_category_month(stg: DataFrame, dim_produit: DataFrame) -> DataFrame:
    """Revenue and units per product category and month.

    A line counts once in each distinct category of its product's catalogue
    rows, or once under a NULL category when the product is unknown.  Lines
    are pre-aggregated per (product, month) before meeting the catalogue.
    """
    per_product = (
        _year_month(stg, "date_commande", "order")
        .groupBy("id_produit", "order_year", "order_month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quantite").alias("q"), F.sum("prix_total").alias("p"))
    )
    categories = dim_produit.select(F.col("id_produit").alias("_cat_id"), "categorie").distinct()
    joined = per_product.join(categories, per_product["id_produit"] == categories["_cat_id"], "left")
    return joined.groupBy("order_year", "order_month", "categorie").agg(
        F.sum("n").cast("bigint").alias("order_lines"),
        F.sum("q").cast("bigint").alias("units"),
        F.sum("p").cast(MONEY).alias("revenue"),
    )


def units_sold_by_product(stg: DataFrame) -> DataFrame:
    """Lines, units and revenue per product id as written on the lines."""
    return stg.groupBy("id_produit").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantite").alias("units"),
        F.sum("prix_total").cast(MONEY).alias("revenue"),
    )


def top_products_by_revenue(stg: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest revenue in each order year.

    Ties are ordered by product id.  Ranking is done in two steps: the top
    ``k`` of each (year, hash bucket of id), then the top ``k`` of those per
    year, so no task sorts all products of a year.
    """
    yearly = stg.groupBy(F.year("date_commande").alias("order_year"), "id_produit").agg(
        F.sum("prix_total").cast(MONEY).alias("revenue")
    )
    order = [F.col("revenue").desc(), F.col("id_produit").asc()]
    bucket = F.pmod(F.xxhash64("id_produit"), F.lit(TOP_K_BUCKETS))
    local = (
        yearly.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy("order_year", "_bucket").orderBy(*order)))
        .where(F.col("_r") <= k)
    )
    ranked = local.withColumn("rank_in_year", F.row_number().over(Window.partitionBy("order_year").orderBy(*order)))
    return ranked.where(F.col("rank_in_year") <= k).select(
        "order_year", F.col("rank_in_year").cast("int").alias("rank_in_year"), "id_produit", "revenue"
    )


def order_summary(stg: DataFrame) -> DataFrame:
    """One row per order: lines, units, amount, dates, warehouses and products."""
    return stg.groupBy("id_commande").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantite").alias("units"),
        F.sum("prix_total").cast(MONEY).alias("amount"),
        F.min("date_commande").alias("first_order_date"),
        F.max("date_commande").alias("last_order_date"),
        F.count_distinct("id_entrepot").alias("warehouse_count"),
        F.count_distinct("id_produit").alias("product_count"),
    )


def sales_of_unavailable_products(stg: DataFrame, dim_produit: DataFrame) -> DataFrame:
    """Totals of lines whose product the catalogue marks as not orderable on every row."""
    unavailable = (
        dim_produit.groupBy(F.col("id_produit").alias("_u_id"))
        .agg(F.bool_or("disponible").alias("_any_available"))
        .where(~F.col("_any_available"))
    )
    per_product = stg.groupBy("id_produit").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantite").alias("units"),
        F.sum("prix_total").cast(MONEY).alias("revenue"),
        F.max("date_commande").alias("last_order_date"),
    )
    return per_product.join(unavailable, per_product["id_produit"] == unavailable["_u_id"], "left_semi")


def warehouse_sales_share(stg: DataFrame) -> DataFrame:
    """Revenue per warehouse id and its share of all revenue."""
    per_wh = stg.groupBy("id_entrepot").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("prix_total").cast(MONEY).alias("revenue")
    )
    total = scalar_totals(per_wh, {"total": F.sum("revenue")})["total"]
    return per_wh.select(
        "*", (F.col("revenue").cast("double") / F.nullif(total.cast("double"), F.lit(0.0))).alias("revenue_share")
    )


def order_size_distribution(stg: DataFrame) -> DataFrame:
    """Orders, units and revenue per number of lines in an order."""
    orders = stg.groupBy("id_commande").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantite").alias("u"), F.sum("prix_total").alias("r")
    )
    return orders.groupBy("line_count").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("u").cast("bigint").alias("units"),
        F.sum("r").cast(MONEY).alias("revenue"),
    )


# -- jobs ---------------------------------------------------------------------


def _stg(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaned(spark, source_dir, "commande")


def run_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_month(_stg(spark, source_dir))


def run_revenue_trailing_12_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_trailing_12_months(_stg(spark, source_dir))


def run_revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_category_month(_stg(spark, source_dir), cleaned(spark, source_dir, "produit"))


def run_units_sold_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return units_sold_by_product(_stg(spark, source_dir))


def run_top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_by_revenue(_stg(spark, source_dir))


def run_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_summary(_stg(spark, source_dir))


def run_sales_of_unavailable_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_of_unavailable_products(_stg(spark, source_dir), cleaned(spark, source_dir, "produit"))


def run_warehouse_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_sales_share(_stg(spark, source_dir))


def run_order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_size_distribution(_stg(spark, source_dir))


# -- reference SQL (DuckDB dialect) ------------------------------------------

REVENUE_BY_MONTH_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT CAST(year(date_commande) AS INT) AS order_year, CAST(month(date_commande) AS INT) AS order_month,
       COUNT(*) AS order_lines, COUNT(DISTINCT id_commande) AS orders,
       CAST(SUM(quantite) AS BIGINT) AS units, CAST(SUM(prix_total) AS DECIMAL(28,2)) AS revenue
FROM stg_commandes GROUP BY 1, 2"""

REVENUE_TRAILING_12_MONTHS_SQL = f"""WITH {CLEANED_TABLES_SQL},
monthly AS (SELECT date_trunc('month', date_commande)::DATE AS m, SUM(prix_total) AS revenue
            FROM stg_commandes GROUP BY 1),
calendar AS (SELECT unnest(generate_series((SELECT min(m) FROM monthly), (SELECT max(m) FROM monthly),
                                           INTERVAL 1 MONTH))::DATE AS m)
SELECT c.m AS month_start, CAST(COALESCE(mo.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST((SELECT COALESCE(SUM(x.revenue), 0) FROM monthly x
             WHERE x.m > c.m - INTERVAL 12 MONTH AND x.m <= c.m) AS DECIMAL(28,2)) AS revenue_12m
FROM calendar c LEFT JOIN monthly mo ON mo.m = c.m"""

REVENUE_BY_CATEGORY_MONTH_SQL = f"""WITH {CLEANED_TABLES_SQL},
cats AS (SELECT DISTINCT id_produit, categorie FROM dim_produit)
SELECT CAST(year(s.date_commande) AS INT) AS order_year, CAST(month(s.date_commande) AS INT) AS order_month,
       c.categorie, COUNT(*) AS order_lines, CAST(SUM(s.quantite) AS BIGINT) AS units,
       CAST(SUM(s.prix_total) AS DECIMAL(28,2)) AS revenue
FROM stg_commandes s LEFT JOIN cats c ON c.id_produit = s.id_produit GROUP BY 1, 2, 3"""

UNITS_SOLD_BY_PRODUCT_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT id_produit, COUNT(*) AS order_lines, CAST(SUM(quantite) AS BIGINT) AS units,
       CAST(SUM(prix_total) AS DECIMAL(28,2)) AS revenue
FROM stg_commandes GROUP BY id_produit"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""WITH {CLEANED_TABLES_SQL},
yearly AS (SELECT CAST(year(date_commande) AS INT) AS order_year, id_produit,
                  CAST(SUM(prix_total) AS DECIMAL(28,2)) AS revenue FROM stg_commandes GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_year
                                        ORDER BY revenue DESC, id_produit COLLATE C ASC) AS r FROM yearly)
SELECT order_year, CAST(r AS INT) AS rank_in_year, id_produit, revenue FROM ranked WHERE r <= 20"""

ORDER_SUMMARY_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT id_commande, COUNT(*) AS line_count, CAST(SUM(quantite) AS BIGINT) AS units,
       CAST(SUM(prix_total) AS DECIMAL(28,2)) AS amount, MIN(date_commande) AS first_order_date,
       MAX(date_commande) AS last_order_date, COUNT(DISTINCT id_entrepot) AS warehouse_count,
       COUNT(DISTINCT id_produit) AS product_count
FROM stg_commandes GROUP BY id_commande"""

SALES_OF_UNAVAILABLE_PRODUCTS_SQL = f"""WITH {CLEANED_TABLES_SQL},
unavailable AS (SELECT id_produit FROM dim_produit GROUP BY id_produit HAVING NOT bool_or(disponible))
SELECT s.id_produit, COUNT(*) AS order_lines, CAST(SUM(s.quantite) AS BIGINT) AS units,
       CAST(SUM(s.prix_total) AS DECIMAL(28,2)) AS revenue, MAX(s.date_commande) AS last_order_date
FROM stg_commandes s WHERE s.id_produit IN (SELECT id_produit FROM unavailable) GROUP BY s.id_produit"""

WAREHOUSE_SALES_SHARE_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT id_entrepot, COUNT(*) AS order_lines, CAST(SUM(prix_total) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(prix_total) AS DOUBLE) / NULLIF(CAST(SUM(SUM(prix_total)) OVER () AS DOUBLE), 0) AS revenue_share
FROM stg_commandes GROUP BY id_entrepot"""

ORDER_SIZE_DISTRIBUTION_SQL = f"""WITH {CLEANED_TABLES_SQL},
orders AS (SELECT id_commande, COUNT(*) AS line_count, SUM(quantite) AS u, SUM(prix_total) AS r
           FROM stg_commandes GROUP BY id_commande)
SELECT line_count, COUNT(*) AS orders, CAST(SUM(u) AS BIGINT) AS units, CAST(SUM(r) AS DECIMAL(28,2)) AS revenue
FROM orders GROUP BY line_count"""
