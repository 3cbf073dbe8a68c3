"""One job per building block: each applies a single operator to the source tables.

They let every operator be run and checked on its own, at the size of the
data, against reference SQL.  The marts in ``facts.py`` compose the same
operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart import schemas
from supplymart.functions.dates import days_between, month_name_upper, parse_day_first, year_text
from supplymart.functions.labels import anomaly_flag, label_gate, net_movement
from supplymart.operators import checks, cleaning, joins, totals
from supplymart.operators.projections import project_alias
from supplymart.plans.staging import CLEANED_TABLES_SQL, cleaned
from supplymart.sources.tables import read_source, sql_query, table_scan


def _space(spark: SparkSession, name: str):
    from supplymart.plans.context import new_job_space

    return new_job_space(spark, name)


# -- scans -------------------------------------------------------------------

ORDER_LINES_PER_WAREHOUSE_SQL_TEXT = """
SELECT id_entrepot, COUNT(*) AS order_lines, CAST(SUM(prix_total) AS DECIMAL(28,2)) AS revenue
FROM {stg_commandes} GROUP BY id_entrepot"""


def run_sql_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """SQL text over the cleaned order lines: lines and revenue per warehouse id."""
    return sql_query(spark, ORDER_LINES_PER_WAREHOUSE_SQL_TEXT, stg_commandes=cleaned(spark, source_dir, "commande"))


def run_table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the cleaned order lines, then reads the whole table back by name."""
    from supplymart.plans.pipeline import stage_source

    space = _space(spark, "table_scan")
    stage_source(space.warehouse, "stg_commandes", read_source(spark, source_dir, "commande"), "commande",
                 space.load_date)
    return table_scan(spark, space.warehouse.qualified("stg_commandes"))


# -- sinks ---------------------------------------------------------------------


def run_create_table_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creates ``dim_entrepot`` from the cleaned frame's types and loads it; a second
    creation with fewer columns leaves the table and its rows alone."""
    space = _space(spark, "create_table")
    dim = cleaned(spark, source_dir, "entrepot", space.load_date)
    space.warehouse.create_table_if_absent("dim_entrepot", dim)
    space.warehouse.append_rows("dim_entrepot", dim)
    space.warehouse.create_table_if_absent("dim_entrepot", dim.select("id_entrepot"))
    return space.warehouse.read("dim_entrepot")


def run_replace_table_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores ``dim_entrepot`` twice; the second load replaces the first's rows."""
    space = _space(spark, "replace_rows")
    dim = cleaned(spark, source_dir, "entrepot", space.load_date)
    space.warehouse.replace_rows("dim_entrepot", dim.where(F.col("pays") == "France"))
    space.warehouse.replace_rows("dim_entrepot", dim)
    return space.warehouse.read("dim_entrepot")


def run_publish_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the five cleaned tables and reads back their row counts."""
    from supplymart.sinks.publish import publish_dataset, target_path

    space = _space(spark, "publish_dataset")
    tables = {schemas.CLEANED_NAMES[s]: cleaned(spark, source_dir, s, space.load_date) for s in schemas.SOURCE_SCHEMAS}
    publish_dataset(tables, space.publish_target)
    return checks.row_counts({n: spark.read.parquet(target_path(space.publish_target, n)) for n in tables})


# -- cleaning --------------------------------------------------------------------


def run_drop_null_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with every column present."""
    return cleaning.drop_null_rows(read_source(spark, source_dir, "commande"))


def run_drop_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, one copy of each set of equal rows."""
    return cleaning.drop_duplicate_rows(read_source(spark, source_dir, "commande"))


def run_stamp_load_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouses with today's load date."""
    return cleaning.stamp_load_date(read_source(spark, source_dir, "entrepot"), dt.date.today())


def run_clean_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines cleaned: complete rows, once each, stamped."""
    return cleaning.clean_table(read_source(spark, source_dir, "commande"), dt.date.today())


# -- projections and predicates --------------------------------------------------


def run_project_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines projected to their id, product and named month and year."""
    stg = cleaned(spark, source_dir, "commande")
    return project_alias(stg, {
        "id_commande": "id_commande",
        "id_produit": "id_produit",
        "month_name": month_name_upper("date_commande"),
        "year_name": year_text("date_commande"),
    })


def run_label_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery: 1 under the column of its exact status label, else 0."""
    stg = cleaned(spark, source_dir, "livraison")
    return stg.select(
        "id_commande",
        "statut_livraison",
        label_gate("statut_livraison", schemas.STATUS_DELIVERED).alias("is_livre"),
        label_gate("statut_livraison", schemas.STATUS_LATE).alias("is_en_retard"),
        label_gate("statut_livraison", schemas.STATUS_IN_TRANSIT).alias("is_en_transit"),
    )


def run_flag_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivery with its anomaly label (negative quantities only)."""
    stg = cleaned(spark, source_dir, "livraison")
    return stg.select("id_commande", "quantite", anomaly_flag("quantite").alias("anomalies_livraisons"))


# -- joins -----------------------------------------------------------------------


def run_left_join_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines resolved to the product dimension, keeping both keys."""
    stg = cleaned(spark, source_dir, "commande").select("id_commande", "id_produit")
    dim = cleaned(spark, source_dir, "produit")
    out = joins.left_join_dimension(stg, dim, "id_produit", "id_produit",
                                    {"id_produit": "dim_id_produit", "nom_produit": "nom_produit"})
    return out.select("id_commande", "id_produit", "dim_id_produit", "nom_produit")


def run_left_join_cast_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries resolved to the warehouse dimension on their source warehouse, as text."""
    stg = cleaned(spark, source_dir, "livraison").select("id_commande", "entrepot_source")
    dim = cleaned(spark, source_dir, "entrepot")
    out = joins.left_join_dimension(stg, dim, "entrepot_source", "id_entrepot",
                                    {"id_entrepot": "id_entrepot", "ville": "ville"}, cast_to_text=True)
    return out.select("id_commande", "entrepot_source", "id_entrepot", "ville")


def run_star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements resolved to both dimensions; the output keys are the dimensions'."""
    stg = cleaned(spark, source_dir, "mouvement").select(
        "date_mouvement", F.col("id_produit").alias("stg_id_produit"), F.col("id_entrepot").alias("stg_id_entrepot")
    )
    out = joins.star_join(stg, [
        (cleaned(spark, source_dir, "produit"), "stg_id_produit", "id_produit", {"id_produit": "id_produit"}),
        (cleaned(spark, source_dir, "entrepot"), "stg_id_entrepot", "id_entrepot", {"id_entrepot": "id_entrepot"}),
    ])
    return out.select("date_mouvement", "stg_id_produit", "stg_id_entrepot", "id_produit", "id_entrepot")


# -- checks ------------------------------------------------------------------------


def run_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each cleaned table."""
    return checks.row_counts(
        {schemas.CLEANED_NAMES[s]: cleaned(spark, source_dir, s) for s in schemas.SOURCE_SCHEMAS}
    )


def run_limit_probe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each cleaned table holds a row, reading at most one."""
    rows = [(schemas.CLEANED_NAMES[s], checks.limit_probe(cleaned(spark, source_dir, s)))
            for s in schemas.SOURCE_SCHEMAS]
    return spark.createDataFrame(rows, "table_name string, has_rows boolean")


# -- totals on every row -------------------------------------------------------------


def run_global_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the table's row count on every row."""
    stg = cleaned(spark, source_dir, "commande").select("id_commande", "id_produit")
    return totals.global_count(stg, "nombre_total_commandes")


def run_global_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the grand total of amounts on every row."""
    stg = cleaned(spark, source_dir, "commande").select("id_commande", "prix_total")
    return totals.with_global_totals(stg, {"ca": F.sum("prix_total").cast("decimal(28,2)")})


def run_global_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries with the count of each known status on every row."""
    stg = cleaned(spark, source_dir, "livraison").select("id_commande", "statut_livraison")
    return totals.global_status_counts(stg, "statut_livraison", {
        "nbre_commandes_livre": schemas.STATUS_DELIVERED,
        "nbre_commandes_en_retard": schemas.STATUS_LATE,
        "nbre_commandes_en_transit": schemas.STATUS_IN_TRANSIT,
    })


def run_partition_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with their product id's total units on every row."""
    stg = cleaned(spark, source_dir, "commande").select("id_commande", "id_produit", "quantite")
    return totals.partition_sum_grouped(stg, "id_produit", {"quantite_vendu_par_produit": F.col("quantite")})


def run_partition_conditional_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements with their product id's inbound units on every row (0 when none)."""
    stg = cleaned(spark, source_dir, "mouvement").select("id_produit", "type_mouvement", "quantite")
    return totals.partition_conditional_sum(stg, "id_produit", "type_mouvement", schemas.MOVE_INBOUND, "quantite",
                                            "total_receptionne_par_produit")


def _stock_by(spark: SparkSession, source_dir: str, key: str, name: str) -> DataFrame:
    stg = cleaned(spark, source_dir, "mouvement").select("id_produit", "id_entrepot", "type_mouvement", "quantite")
    return totals.partition_sum_grouped(stg, key, {name: net_movement("type_mouvement", "quantite")})


def run_stock_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements with their product id's inbound minus outbound units."""
    return _stock_by(spark, source_dir, "id_produit", "stock_theorique_par_produit")


def run_stock_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movements with their warehouse id's inbound minus outbound units."""
    return _stock_by(spark, source_dir, "id_entrepot", "stock_theorique_par_entrepot")


# -- scalar functions ------------------------------------------------------------------


def run_month_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order days with their upper-case English month name."""
    stg = cleaned(spark, source_dir, "commande")
    return stg.select("id_commande", "date_commande", month_name_upper("date_commande").alias("month_name"))


def run_year_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order days with their year as text."""
    stg = cleaned(spark, source_dir, "commande")
    return stg.select("id_commande", "date_commande", year_text("date_commande").alias("year_name"))


def run_upper_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names upper-cased."""
    raw = read_source(spark, source_dir, "produit")
    return raw.select("id_produit", F.upper("nom_produit").alias("nom_produit_upper"))


def run_lead_time_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed calendar days from order to delivery, for every delivery."""
    stg = cleaned(spark, source_dir, "livraison")
    return stg.select("id_commande", days_between("date_commande", "date_livraison").alias("delai_livraison"))


def run_parse_text_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery date text read day-first (NULL where it is no such date)."""
    raw = read_source(spark, source_dir, "livraison")
    return raw.select(
        "id_commande",
        "date_commande",
        parse_day_first("date_commande").alias("order_day"),
        parse_day_first("date_expedition").alias("dispatch_day"),
        parse_day_first("date_livraison").alias("delivery_day"),
    )


def run_cast_to_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery ids as text."""
    raw = read_source(spark, source_dir, "livraison")
    return raw.select("id_commande", F.col("id_commande").cast("string").alias("id_commande_text"))


# -- reference SQL (DuckDB dialect) ------------------------------------------------------

_W = f"WITH {CLEANED_TABLES_SQL}"
_IN = "CASE WHEN type_mouvement = 'réception' THEN quantite ELSE 0 END"
_NET = ("CASE WHEN type_mouvement = 'réception' THEN quantite WHEN type_mouvement = 'expédition' THEN -quantite "
        "ELSE 0 END")


def _day_first(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({col}, '%d/%m/%Y')::DATE END")


SQL_QUERY_SQL = f"{_W} " + ORDER_LINES_PER_WAREHOUSE_SQL_TEXT.replace("{stg_commandes}", "stg_commandes")
TABLE_SCAN_SQL = f"{_W} SELECT * FROM stg_commandes"
CREATE_TABLE_IF_ABSENT_SQL = f"{_W} SELECT * FROM dim_entrepot"
REPLACE_TABLE_ROWS_SQL = f"{_W} SELECT * FROM dim_entrepot"
PUBLISH_DATASET_SQL = f"""{_W}
SELECT 'dim_produit' AS table_name, COUNT(*) AS row_count FROM dim_produit UNION ALL
SELECT 'dim_entrepot', COUNT(*) FROM dim_entrepot UNION ALL
SELECT 'stg_commandes', COUNT(*) FROM stg_commandes UNION ALL
SELECT 'stg_livraison', COUNT(*) FROM stg_livraison UNION ALL
SELECT 'stg_mouvements', COUNT(*) FROM stg_mouvements"""
ROW_COUNTS_SQL = PUBLISH_DATASET_SQL
LIMIT_PROBE_SQL = f"""{_W}
SELECT 'dim_produit' AS table_name, COUNT(*) > 0 AS has_rows FROM dim_produit UNION ALL
SELECT 'dim_entrepot', COUNT(*) > 0 FROM dim_entrepot UNION ALL
SELECT 'stg_commandes', COUNT(*) > 0 FROM stg_commandes UNION ALL
SELECT 'stg_livraison', COUNT(*) > 0 FROM stg_livraison UNION ALL
SELECT 'stg_mouvements', COUNT(*) > 0 FROM stg_mouvements"""
DROP_NULL_ROWS_SQL = ("SELECT * FROM commande WHERE id_commande IS NOT NULL AND id_produit IS NOT NULL AND "
                      "id_entrepot IS NOT NULL AND quantite IS NOT NULL AND prix_total IS NOT NULL AND "
                      "date_commande IS NOT NULL")
DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM commande"
STAMP_LOAD_DATE_SQL = "SELECT *, current_date AS date_chargement FROM entrepot"
CLEAN_TABLE_SQL = f"{_W} SELECT * FROM stg_commandes"
PROJECT_ALIAS_SQL = (f"{_W} SELECT id_commande, id_produit, upper(strftime(date_commande, '%B')) AS month_name, "
                     "strftime(date_commande, '%Y') AS year_name FROM stg_commandes")
LABEL_GATE_SQL = f"""{_W} SELECT id_commande, statut_livraison,
  CASE WHEN statut_livraison = 'livré' THEN 1 ELSE 0 END AS is_livre,
  CASE WHEN statut_livraison = 'en retard' THEN 1 ELSE 0 END AS is_en_retard,
  CASE WHEN statut_livraison = 'en transit' THEN 1 ELSE 0 END AS is_en_transit
FROM stg_livraison"""
FLAG_ANOMALIES_SQL = (f"{_W} SELECT id_commande, quantite, CASE WHEN quantite < 0 THEN 'Anomalies_livraisons' "
                      "ELSE 'Pas anomalie' END AS anomalies_livraisons FROM stg_livraison")
LEFT_JOIN_DIMENSION_SQL = (f"{_W} SELECT s.id_commande, s.id_produit, p.id_produit AS dim_id_produit, p.nom_produit "
                           "FROM stg_commandes s LEFT JOIN dim_produit p ON p.id_produit = s.id_produit")
LEFT_JOIN_CAST_KEY_SQL = (f"{_W} SELECT s.id_commande, s.entrepot_source, e.id_entrepot, e.ville FROM stg_livraison s "
                          "LEFT JOIN dim_entrepot e ON e.id_entrepot = CAST(s.entrepot_source AS VARCHAR)")
STAR_JOIN_SQL = (f"{_W} SELECT s.date_mouvement, s.id_produit AS stg_id_produit, s.id_entrepot AS stg_id_entrepot, "
                 "p.id_produit, e.id_entrepot FROM stg_mouvements s "
                 "LEFT JOIN dim_produit p ON p.id_produit = s.id_produit "
                 "LEFT JOIN dim_entrepot e ON e.id_entrepot = s.id_entrepot")
GLOBAL_COUNT_SQL = f"{_W} SELECT id_commande, id_produit, COUNT(*) OVER () AS nombre_total_commandes FROM stg_commandes"
GLOBAL_SUM_SQL = (f"{_W} SELECT id_commande, prix_total, CAST(SUM(prix_total) OVER () AS DECIMAL(28,2)) AS ca "
                  "FROM stg_commandes")
GLOBAL_STATUS_COUNTS_SQL = f"""{_W} SELECT id_commande, statut_livraison,
  CAST(SUM(CASE WHEN statut_livraison = 'livré' THEN 1 ELSE 0 END) OVER () AS BIGINT) AS nbre_commandes_livre,
  CAST(SUM(CASE WHEN statut_livraison = 'en retard' THEN 1 ELSE 0 END) OVER () AS BIGINT) AS nbre_commandes_en_retard,
  CAST(SUM(CASE WHEN statut_livraison = 'en transit' THEN 1 ELSE 0 END) OVER () AS BIGINT) AS nbre_commandes_en_transit
FROM stg_livraison"""
PARTITION_SUM_SQL = (f"{_W} SELECT id_commande, id_produit, quantite, CAST(SUM(quantite) OVER (PARTITION BY id_produit) "
                     "AS BIGINT) AS quantite_vendu_par_produit FROM stg_commandes")
PARTITION_CONDITIONAL_SUM_SQL = (f"{_W} SELECT id_produit, type_mouvement, quantite, CAST(SUM({_IN}) OVER "
                                 "(PARTITION BY id_produit) AS BIGINT) AS total_receptionne_par_produit "
                                 "FROM stg_mouvements")
STOCK_BY_PRODUCT_SQL = (f"{_W} SELECT id_produit, id_entrepot, type_mouvement, quantite, CAST(SUM({_NET}) OVER "
                        "(PARTITION BY id_produit) AS BIGINT) AS stock_theorique_par_produit FROM stg_mouvements")
STOCK_BY_WAREHOUSE_SQL = (f"{_W} SELECT id_produit, id_entrepot, type_mouvement, quantite, CAST(SUM({_NET}) OVER "
                          "(PARTITION BY id_entrepot) AS BIGINT) AS stock_theorique_par_entrepot FROM stg_mouvements")
MONTH_NAME_SQL = (f"{_W} SELECT id_commande, date_commande, upper(strftime(date_commande, '%B')) AS month_name "
                  "FROM stg_commandes")
YEAR_NAME_SQL = f"{_W} SELECT id_commande, date_commande, strftime(date_commande, '%Y') AS year_name FROM stg_commandes"
UPPER_TEXT_SQL = "SELECT id_produit, upper(nom_produit) AS nom_produit_upper FROM produit"
LEAD_TIME_DAYS_SQL = (f"{_W} SELECT id_commande, CAST(date_diff('day', date_commande, date_livraison) AS INTEGER) "
                      "AS delai_livraison FROM stg_livraison")
PARSE_TEXT_DATES_SQL = (f"SELECT id_commande, date_commande, {_day_first('date_commande')} AS order_day, "
                        f"{_day_first('date_expedition')} AS dispatch_day, {_day_first('date_livraison')} AS "
                        "delivery_day FROM livraison")
CAST_TO_TEXT_SQL = "SELECT id_commande, CAST(id_commande AS VARCHAR) AS id_commande_text FROM livraison"
