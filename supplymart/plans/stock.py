"""Theoretical stock reports over ``stg_movements``.

Net of a movement: its quantity when typed exactly ``réception``, minus it
when typed exactly ``expédition``, else 0.  Movements are first reduced to
one row per (product, warehouse, day) - a map-side partial aggregate - so the
running-balance windows afterwards hold at most one row per calendar day of a
pair, however many movements the busiest pair has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart import schemas
from supplymart.functions.labels import label_gate, net_movement
from supplymart.operators.totals import scalar_totals
from supplymart.plans.staging import CLEANED_TABLES_SQL, cleaned

PAIR = ["id_produit", "id_entrepot"]
DORMANT_DAYS = 90
DEFAULT_AS_OF = dt.date(2024, 12, 31)


def _flows(stg: DataFrame) -> dict:
    return {
        "inbound": F.sum(label_gate("type_mouvement", schemas.MOVE_INBOUND, F.col("quantite"))),
        "outbound": F.sum(label_gate("type_mouvement", schemas.MOVE_OUTBOUND, F.col("quantite"))),
    }


def _closing(stg: DataFrame, keys: list[str], with_count: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("movements")] if with_count else []
    aggs += [v.cast("bigint").alias(k) for k, v in _flows(stg).items()]
    return stg.groupBy(*keys).agg(*aggs).withColumn("stock", F.col("inbound") - F.col("outbound"))


def closing_stock_by_product_warehouse(stg: DataFrame) -> DataFrame:
    """Movements, inbound, outbound and stock per (product, warehouse)."""
    return _closing(stg, PAIR, with_count=True)


def closing_stock_by_product(stg: DataFrame) -> DataFrame:
    """Inbound, outbound and stock per product id (grouped form)."""
    return _closing(stg, ["id_produit"], with_count=False)


def closing_stock_by_warehouse(stg: DataFrame) -> DataFrame:
    """Inbound, outbound and stock per warehouse id (grouped form)."""
    return _closing(stg, ["id_entrepot"], with_count=False)


def stock_balance_reconciliation(stg: DataFrame) -> DataFrame:
    """Stock summed over products, over warehouses and over rows; all must agree."""
    net = net_movement("type_mouvement", "quantite")
    by_product = stg.groupBy("id_produit").agg(F.sum(net).alias("s"))
    by_warehouse = stg.groupBy("id_entrepot").agg(F.sum(net).alias("s"))
    p = scalar_totals(by_product, {"v": F.sum("s")})["v"]
    w = scalar_totals(by_warehouse, {"v": F.sum("s")})["v"]
    total = stg.agg(F.coalesce(F.sum(net), F.lit(0)).cast("bigint").alias("stock_total"))
    return total.select(
        F.coalesce(p, F.lit(0)).cast("bigint").alias("stock_by_products"),
        F.coalesce(w, F.lit(0)).cast("bigint").alias("stock_by_warehouses"),
        "stock_total",
    ).withColumn(
        "balanced",
        (F.col("stock_by_products") == F.col("stock_by_warehouses"))
        & (F.col("stock_by_warehouses") == F.col("stock_total")),
    )


def daily_net(stg: DataFrame) -> DataFrame:
    """Net change per (product, warehouse, day with movements)."""
    return stg.groupBy(*PAIR, "date_mouvement").agg(
        F.sum(net_movement("type_mouvement", "quantite")).cast("bigint").alias("net_change")
    )


def daily_stock_balance(stg: DataFrame) -> DataFrame:
    """End-of-day running balance per (product, warehouse)."""
    running = Window.partitionBy(*PAIR).orderBy("date_mouvement").rowsBetween(Window.unboundedPreceding, 0)
    return daily_net(stg).withColumn("balance", F.sum("net_change").over(running))


def stock_as_of_date(stg: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Balance per (product, warehouse) over movements dated on or before ``as_of``."""
    return (
        stg.where(F.col("date_mouvement") <= F.lit(as_of))
        .groupBy(*PAIR)
        .agg(F.sum(net_movement("type_mouvement", "quantite")).cast("bigint").alias("balance"))
        .select(*PAIR, F.lit(as_of).alias("as_of_date"), "balance")
    )


def negative_stock_alerts(stg: DataFrame) -> DataFrame:
    """Pairs ending below zero: final balance, first negative day, negative days."""
    daily = daily_stock_balance(stg)
    negative = F.col("balance") < 0
    return (
        daily.groupBy(*PAIR)
        .agg(
            F.max_by("balance", "date_mouvement").alias("final_balance"),
            F.min(F.when(negative, F.col("date_mouvement"))).alias("first_negative_date"),
            F.count_if(negative).alias("days_negative"),
        )
        .where(F.col("final_balance") < 0)
    )


def warehouse_capacity_use(stg: DataFrame, dim_entrepot: DataFrame) -> DataFrame:
    """Closing stock of each warehouse row against its declared capacity."""
    stock = stg.groupBy(F.col("id_entrepot").alias("_s_id")).agg(
        F.sum(net_movement("type_mouvement", "quantite")).cast("bigint").alias("_stock")
    )
    joined = dim_entrepot.join(stock, dim_entrepot["id_entrepot"] == stock["_s_id"], "left")
    s = F.coalesce("_stock", F.lit(0)).cast("bigint")
    return joined.select(
        "id_entrepot",
        "nom_entrepot",
        "ville",
        "capacite_max",
        s.alias("stock"),
        F.try_divide(s.cast("double"), F.col("capacite_max").cast("double")).alias("utilisation"),
        (s > F.col("capacite_max")).alias("over_capacity"),
    )


def monthly_movement_summary(stg: DataFrame) -> DataFrame:
    """Movements, units and distinct products per month and movement type label."""
    return stg.groupBy(
        F.year("date_mouvement").alias("move_year"), F.month("date_mouvement").alias("move_month"), "type_mouvement"
    ).agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum("quantite").alias("units"),
        F.count_distinct("id_produit").alias("products"),
    )


def dormant_stock(stg: DataFrame, days: int = DORMANT_DAYS) -> DataFrame:
    """Pairs with positive stock and no outbound movement in the last ``days`` days."""
    latest = scalar_totals(stg, {"r": F.max("date_mouvement")})["r"]
    outbound = F.col("type_mouvement") == F.lit(schemas.MOVE_OUTBOUND)
    per_pair = stg.groupBy(*PAIR).agg(
        F.sum(net_movement("type_mouvement", "quantite")).cast("bigint").alias("stock"),
        F.max(F.when(outbound, F.col("date_mouvement"))).alias("last_outbound_date"),
    )
    recent = F.coalesce(F.col("last_outbound_date") > F.date_sub(latest, days), F.lit(False))
    return per_pair.where((F.col("stock") > 0) & ~recent).select(*PAIR, "stock", "last_outbound_date")


def fifo_stock_age(stg: DataFrame) -> DataFrame:
    """Age of remaining stock when the oldest units leave first.

    The oldest unit still held was received on the latest day from which the
    receipts still reach the stock.  Movements are reduced to one row per
    (pair, day); the pair's stock and the receipts summed backwards from its
    last day are windows over that same partitioning, so one shuffle serves
    both, and each window holds one row per day with movements.
    """
    latest = scalar_totals(stg, {"r": F.max("date_mouvement")})["r"]
    daily = stg.groupBy(*PAIR, "date_mouvement").agg(
        F.sum(label_gate("type_mouvement", schemas.MOVE_INBOUND, F.col("quantite"))).alias("received"),
        F.sum(net_movement("type_mouvement", "quantite")).alias("net"),
    )
    whole_pair = Window.partitionBy(*PAIR)
    backwards = Window.partitionBy(*PAIR).orderBy(F.col("date_mouvement").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    marked = daily.withColumns(
        {"stock": F.sum("net").over(whole_pair), "received_since": F.sum("received").over(backwards)}
    )
    covering = F.when(F.col("received_since") >= F.col("stock"), F.col("date_mouvement"))
    per_pair = (
        marked.groupBy(*PAIR)
        .agg(F.max("stock").cast("bigint").alias("stock"), F.max(covering).alias("oldest_stock_date"))
        .where(F.col("stock") > 0)
    )
    return per_pair.select(
        *PAIR,
        "stock",
        "oldest_stock_date",
        F.datediff(latest, F.col("oldest_stock_date")).alias("age_days"),
    )


def warehouse_monthly_flow(stg: DataFrame) -> DataFrame:
    """Movements, inbound, outbound and net units per warehouse id and month."""
    net = net_movement("type_mouvement", "quantite")
    return stg.groupBy(
        "id_entrepot", F.year("date_mouvement").alias("move_year"), F.month("date_mouvement").alias("move_month")
    ).agg(
        F.count(F.lit(1)).alias("movements"),
        *[v.cast("bigint").alias(k) for k, v in _flows(stg).items()],
        F.sum(net).cast("bigint").alias("net_units"),
    )


def stock_turnover_by_warehouse(stg: DataFrame) -> DataFrame:
    """Outbound units of a month against the warehouse's average end-of-day stock.

    Balances run over all history per warehouse id, day by day (one row per
    day with movements after a per-day aggregate); the month's average is taken
    over its days with movements.  Turnover is NULL when that average is not
    positive.
    """
    outbound = label_gate("type_mouvement", schemas.MOVE_OUTBOUND, F.col("quantite"))
    daily = stg.groupBy("id_entrepot", "date_mouvement").agg(
        F.sum(net_movement("type_mouvement", "quantite")).cast("bigint").alias("net_change"),
        F.sum(outbound).cast("bigint").alias("outbound"),
    )
    running = Window.partitionBy("id_entrepot").orderBy("date_mouvement").rowsBetween(Window.unboundedPreceding, 0)
    balances = daily.withColumn("balance", F.sum("net_change").over(running))
    monthly = balances.groupBy(
        "id_entrepot", F.year("date_mouvement").alias("move_year"), F.month("date_mouvement").alias("move_month")
    ).agg(
        F.sum("outbound").cast("bigint").alias("outbound_units"),
        F.avg("balance").cast("double").alias("avg_stock"),
    )
    return monthly.withColumn(
        "turnover", F.when(F.col("avg_stock") > 0, F.col("outbound_units") / F.col("avg_stock"))
    )


# -- jobs ---------------------------------------------------------------------


def _stg(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaned(spark, source_dir, "mouvement")


def run_closing_stock_by_product_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return closing_stock_by_product_warehouse(_stg(spark, source_dir))


def run_closing_stock_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return closing_stock_by_product(_stg(spark, source_dir))


def run_closing_stock_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return closing_stock_by_warehouse(_stg(spark, source_dir))


def run_stock_balance_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_balance_reconciliation(_stg(spark, source_dir))


def run_daily_stock_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_stock_balance(_stg(spark, source_dir))


def run_stock_as_of_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_as_of_date(_stg(spark, source_dir))


def run_negative_stock_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return negative_stock_alerts(_stg(spark, source_dir))


def run_warehouse_capacity_use(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_capacity_use(_stg(spark, source_dir), cleaned(spark, source_dir, "entrepot"))


def run_monthly_movement_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_movement_summary(_stg(spark, source_dir))


def run_dormant_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return dormant_stock(_stg(spark, source_dir))


def run_fifo_stock_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return fifo_stock_age(_stg(spark, source_dir))


def run_warehouse_monthly_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_monthly_flow(_stg(spark, source_dir))


def run_stock_turnover_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_turnover_by_warehouse(_stg(spark, source_dir))


# -- reference SQL (DuckDB dialect) ------------------------------------------

_IN = "CASE WHEN type_mouvement = 'réception' THEN quantite ELSE 0 END"
_OUT = "CASE WHEN type_mouvement = 'expédition' THEN quantite ELSE 0 END"
_NET = "CASE WHEN type_mouvement = 'réception' THEN quantite WHEN type_mouvement = 'expédition' THEN -quantite ELSE 0 END"

CLOSING_STOCK_BY_PRODUCT_WAREHOUSE_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT id_produit, id_entrepot, COUNT(*) AS movements, CAST(SUM({_IN}) AS BIGINT) AS inbound,
       CAST(SUM({_OUT}) AS BIGINT) AS outbound, CAST(SUM({_IN}) - SUM({_OUT}) AS BIGINT) AS stock
FROM stg_mouvements GROUP BY 1, 2"""

CLOSING_STOCK_BY_PRODUCT_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT id_produit, CAST(SUM({_IN}) AS BIGINT) AS inbound, CAST(SUM({_OUT}) AS BIGINT) AS outbound,
       CAST(SUM({_IN}) - SUM({_OUT}) AS BIGINT) AS stock
FROM stg_mouvements GROUP BY 1"""

CLOSING_STOCK_BY_WAREHOUSE_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT id_entrepot, CAST(SUM({_IN}) AS BIGINT) AS inbound, CAST(SUM({_OUT}) AS BIGINT) AS outbound,
       CAST(SUM({_IN}) - SUM({_OUT}) AS BIGINT) AS stock
FROM stg_mouvements GROUP BY 1"""

STOCK_BALANCE_RECONCILIATION_SQL = f"""WITH {CLEANED_TABLES_SQL},
p AS (SELECT SUM(s) AS v FROM (SELECT SUM({_NET}) AS s FROM stg_mouvements GROUP BY id_produit)),
w AS (SELECT SUM(s) AS v FROM (SELECT SUM({_NET}) AS s FROM stg_mouvements GROUP BY id_entrepot)),
t AS (SELECT SUM({_NET}) AS v FROM stg_mouvements)
SELECT CAST(COALESCE(p.v, 0) AS BIGINT) AS stock_by_products, CAST(COALESCE(w.v, 0) AS BIGINT) AS stock_by_warehouses,
       CAST(COALESCE(t.v, 0) AS BIGINT) AS stock_total,
       COALESCE(p.v, 0) = COALESCE(w.v, 0) AND COALESCE(w.v, 0) = COALESCE(t.v, 0) AS balanced
FROM p, w, t"""

DAILY_STOCK_BALANCE_SQL = f"""WITH {CLEANED_TABLES_SQL},
d AS (SELECT id_produit, id_entrepot, date_mouvement, CAST(SUM({_NET}) AS BIGINT) AS net_change
      FROM stg_mouvements GROUP BY 1, 2, 3)
SELECT *, CAST(SUM(net_change) OVER (PARTITION BY id_produit, id_entrepot ORDER BY date_mouvement) AS BIGINT)
          AS balance
FROM d"""

STOCK_AS_OF_DATE_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT id_produit, id_entrepot, DATE '2024-12-31' AS as_of_date, CAST(SUM({_NET}) AS BIGINT) AS balance
FROM stg_mouvements WHERE date_mouvement <= DATE '2024-12-31' GROUP BY 1, 2"""

NEGATIVE_STOCK_ALERTS_SQL = f"""WITH {CLEANED_TABLES_SQL},
d AS (SELECT id_produit, id_entrepot, date_mouvement, SUM({_NET}) AS net_change
      FROM stg_mouvements GROUP BY 1, 2, 3),
b AS (SELECT *, SUM(net_change) OVER (PARTITION BY id_produit, id_entrepot ORDER BY date_mouvement) AS balance
      FROM d)
SELECT id_produit, id_entrepot, CAST(arg_max(balance, date_mouvement) AS BIGINT) AS final_balance,
       MIN(date_mouvement) FILTER (WHERE balance < 0) AS first_negative_date,
       COUNT(*) FILTER (WHERE balance < 0) AS days_negative
FROM b GROUP BY 1, 2 HAVING arg_max(balance, date_mouvement) < 0"""

WAREHOUSE_CAPACITY_USE_SQL = f"""WITH {CLEANED_TABLES_SQL},
s AS (SELECT id_entrepot, SUM({_NET}) AS stock FROM stg_mouvements GROUP BY 1)
SELECT e.id_entrepot, e.nom_entrepot, e.ville, e.capacite_max, CAST(COALESCE(s.stock, 0) AS BIGINT) AS stock,
       COALESCE(s.stock, 0)::DOUBLE / e.capacite_max::DOUBLE AS utilisation,
       COALESCE(s.stock, 0) > e.capacite_max AS over_capacity
FROM dim_entrepot e LEFT JOIN s ON s.id_entrepot = e.id_entrepot"""

MONTHLY_MOVEMENT_SUMMARY_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT CAST(year(date_mouvement) AS INT) AS move_year, CAST(month(date_mouvement) AS INT) AS move_month,
       type_mouvement, COUNT(*) AS movements, CAST(SUM(quantite) AS BIGINT) AS units,
       COUNT(DISTINCT id_produit) AS products
FROM stg_mouvements GROUP BY 1, 2, 3"""

DORMANT_STOCK_SQL = f"""WITH {CLEANED_TABLES_SQL},
r AS (SELECT MAX(date_mouvement) AS r FROM stg_mouvements),
p AS (SELECT id_produit, id_entrepot, SUM({_NET}) AS stock,
             MAX(date_mouvement) FILTER (WHERE type_mouvement = 'expédition') AS last_outbound_date
      FROM stg_mouvements GROUP BY 1, 2)
SELECT id_produit, id_entrepot, CAST(stock AS BIGINT) AS stock, last_outbound_date
FROM p, r WHERE stock > 0 AND NOT COALESCE(last_outbound_date > r.r - INTERVAL 90 DAY, false)"""

FIFO_STOCK_AGE_SQL = f"""WITH {CLEANED_TABLES_SQL},
r AS (SELECT MAX(date_mouvement) AS r FROM stg_mouvements),
st AS (SELECT id_produit, id_entrepot, SUM({_IN}) - SUM({_OUT}) AS stock FROM stg_mouvements GROUP BY 1, 2),
rc AS (SELECT id_produit, id_entrepot, date_mouvement, SUM(quantite) AS received FROM stg_mouvements
       WHERE type_mouvement = 'réception' GROUP BY 1, 2, 3),
oldest AS (SELECT st.id_produit, st.id_entrepot, MAX(rc.date_mouvement) AS d
           FROM st JOIN rc ON rc.id_produit = st.id_produit AND rc.id_entrepot = st.id_entrepot
           WHERE st.stock > 0
             AND (SELECT SUM(x.received) FROM rc x WHERE x.id_produit = st.id_produit
                  AND x.id_entrepot = st.id_entrepot AND x.date_mouvement >= rc.date_mouvement) >= st.stock
           GROUP BY 1, 2)
SELECT st.id_produit, st.id_entrepot, CAST(st.stock AS BIGINT) AS stock, o.d AS oldest_stock_date,
       CAST(date_diff('day', o.d, r.r) AS INTEGER) AS age_days
FROM st LEFT JOIN oldest o ON o.id_produit = st.id_produit AND o.id_entrepot = st.id_entrepot, r
WHERE st.stock > 0"""

WAREHOUSE_MONTHLY_FLOW_SQL = f"""WITH {CLEANED_TABLES_SQL}
SELECT id_entrepot, CAST(year(date_mouvement) AS INT) AS move_year, CAST(month(date_mouvement) AS INT) AS move_month,
       COUNT(*) AS movements, CAST(SUM({_IN}) AS BIGINT) AS inbound, CAST(SUM({_OUT}) AS BIGINT) AS outbound,
       CAST(SUM({_NET}) AS BIGINT) AS net_units
FROM stg_mouvements GROUP BY 1, 2, 3"""

STOCK_TURNOVER_BY_WAREHOUSE_SQL = f"""WITH {CLEANED_TABLES_SQL},
d AS (SELECT id_entrepot, date_mouvement, SUM({_NET}) AS net_change, SUM({_OUT}) AS outbound
      FROM stg_mouvements GROUP BY 1, 2),
b AS (SELECT *, SUM(net_change) OVER (PARTITION BY id_entrepot ORDER BY date_mouvement) AS balance FROM d),
m AS (SELECT id_entrepot, CAST(year(date_mouvement) AS INT) AS move_year, CAST(month(date_mouvement) AS INT) AS move_month,
             CAST(SUM(outbound) AS BIGINT) AS outbound_units, AVG(balance)::DOUBLE AS avg_stock FROM b GROUP BY 1, 2, 3)
SELECT *, CASE WHEN avg_stock > 0 THEN outbound_units / avg_stock END AS turnover FROM m"""
