"""Cleaned staging and dimension tables built from the raw sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from supplymart import schemas
from supplymart.operators.cleaning import clean_source
from supplymart.sources.tables import read_source


def dim_produit(produit: DataFrame, load_date: dt.date | None = None) -> DataFrame:
    """Products: complete rows, repeated rows once, load date stamped."""
    return clean_source(produit, "produit", load_date)


def dim_entrepot(entrepot: DataFrame, load_date: dt.date | None = None) -> DataFrame:
    """Warehouses: complete rows, repeated rows once, load date stamped."""
    return clean_source(entrepot, "entrepot", load_date)


def stg_commandes(commande: DataFrame, load_date: dt.date | None = None) -> DataFrame:
    """Order lines: complete rows, repeated rows once, load date stamped."""
    return clean_source(commande, "commande", load_date)


def stg_livraison(livraison: DataFrame, load_date: dt.date | None = None) -> DataFrame:
    """Deliveries: day-first dates read, complete rows, repeated rows once."""
    return clean_source(livraison, "livraison", load_date)


def stg_mouvements(mouvement: DataFrame, load_date: dt.date | None = None) -> DataFrame:
    """Stock movements: day-first dates read, complete rows, repeated rows once."""
    return clean_source(mouvement, "mouvement", load_date)


def cleaned(spark: SparkSession, source_dir: str, source_name: str, load_date: dt.date | None = None) -> DataFrame:
    """One cleaned table straight from a folder of raw source tables."""
    return clean_source(read_source(spark, source_dir, source_name), source_name, load_date)


def cleaned_all(spark: SparkSession, source_dir: str, load_date: dt.date | None = None) -> dict[str, DataFrame]:
    """The five cleaned tables by their stored names."""
    return {
        schemas.CLEANED_NAMES[src]: cleaned(spark, source_dir, src, load_date) for src in schemas.SOURCE_SCHEMAS
    }


def _day_first_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime({col}, '%d/%m/%Y')::DATE END AS {col}"
    )


def _complete(*cols: str) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


# Reference SQL (DuckDB dialect) for the five cleaned tables, as common table
# expressions over the raw source tables; the load date is the current date.
CLEANED_TABLES_SQL = f"""
dim_produit AS (
  SELECT DISTINCT *, current_date AS date_chargement FROM produit
  WHERE {_complete('id_produit', 'nom_produit', 'categorie', 'prix_unitaire', 'disponible', 'created_date')}),
dim_entrepot AS (
  SELECT DISTINCT *, current_date AS date_chargement FROM entrepot
  WHERE {_complete('id_entrepot', 'nom_entrepot', 'ville', 'pays', 'capacite_max', 'date_ouverture')}),
stg_commandes AS (
  SELECT DISTINCT *, current_date AS date_chargement FROM commande
  WHERE {_complete('id_commande', 'id_produit', 'id_entrepot', 'quantite', 'prix_total', 'date_commande')}),
livraison_dates AS (
  SELECT id_commande, id_client, id_produit, {_day_first_sql('date_commande')},
         {_day_first_sql('date_expedition')}, {_day_first_sql('date_livraison')},
         quantite, statut_livraison, entrepot_source
  FROM livraison),
stg_livraison AS (
  SELECT DISTINCT *, current_date AS date_chargement FROM livraison_dates
  WHERE {_complete('id_commande', 'id_client', 'id_produit', 'date_commande', 'date_expedition',
                   'date_livraison', 'quantite', 'statut_livraison', 'entrepot_source')}),
mouvement_dates AS (
  SELECT id_produit, id_entrepot, type_mouvement, quantite, {_day_first_sql('date_mouvement')}
  FROM mouvement),
stg_mouvements AS (
  SELECT DISTINCT *, current_date AS date_chargement FROM mouvement_dates
  WHERE {_complete('id_produit', 'id_entrepot', 'type_mouvement', 'quantite', 'date_mouvement')})
"""

DIM_PRODUIT_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM dim_produit"
DIM_ENTREPOT_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM dim_entrepot"
STG_COMMANDES_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM stg_commandes"
STG_LIVRAISON_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM stg_livraison"
STG_MOUVEMENTS_SQL = f"WITH {CLEANED_TABLES_SQL} SELECT * FROM stg_mouvements"


def _run_stage(spark: SparkSession, source_dir: str, source_name: str) -> DataFrame:
    from supplymart.plans.context import new_job_space
    from supplymart.plans.pipeline import stage_source

    space = new_job_space(spark, schemas.CLEANED_NAMES[source_name])
    table = schemas.CLEANED_NAMES[source_name]
    stage_source(space.warehouse, table, read_source(spark, source_dir, source_name), source_name, space.load_date)
    return space.warehouse.read(table)


def run_dim_produit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the product source and stores it as ``dim_produit``."""
    return _run_stage(spark, source_dir, "produit")


def run_dim_entrepot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the warehouse source and stores it as ``dim_entrepot``."""
    return _run_stage(spark, source_dir, "entrepot")


def run_stg_commandes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the order lines and stores them as ``stg_commandes``."""
    return _run_stage(spark, source_dir, "commande")


def run_stg_livraison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the deliveries and stores them as ``stg_livraison``."""
    return _run_stage(spark, source_dir, "livraison")


def run_stg_mouvements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the stock movements and stores them as ``stg_mouvements``."""
    return _run_stage(spark, source_dir, "mouvement")
