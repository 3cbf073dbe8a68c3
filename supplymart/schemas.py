"""Declared schemas of the five sources and the known text labels.

The source tables arrive as Parquet with these types; delimited text files are
read with the same schemas (day-first date columns stay text until cleaning).
"""

from __future__ import annotations

from pyspark.sql import types as T

PRODUIT = T.StructType([
    T.StructField("id_produit", T.StringType()),
    T.StructField("nom_produit", T.StringType()),
    T.StructField("categorie", T.StringType()),
    T.StructField("prix_unitaire", T.DecimalType(18, 2)),
    T.StructField("disponible", T.BooleanType()),
    T.StructField("created_date", T.DateType()),
])

ENTREPOT = T.StructType([
    T.StructField("id_entrepot", T.StringType()),
    T.StructField("nom_entrepot", T.StringType()),
    T.StructField("ville", T.StringType()),
    T.StructField("pays", T.StringType()),
    T.StructField("capacite_max", T.LongType()),
    T.StructField("date_ouverture", T.DateType()),
])

COMMANDE = T.StructType([
    T.StructField("id_commande", T.StringType()),
    T.StructField("id_produit", T.StringType()),
    T.StructField("id_entrepot", T.StringType()),
    T.StructField("quantite", T.LongType()),
    T.StructField("prix_total", T.DecimalType(18, 2)),
    T.StructField("date_commande", T.DateType()),
])

# Delivery and movement dates arrive as day-first text.
LIVRAISON = T.StructType([
    T.StructField("id_commande", T.LongType()),
    T.StructField("id_client", T.StringType()),
    T.StructField("id_produit", T.StringType()),
    T.StructField("date_commande", T.StringType()),
    T.StructField("date_expedition", T.StringType()),
    T.StructField("date_livraison", T.StringType()),
    T.StructField("quantite", T.LongType()),
    T.StructField("statut_livraison", T.StringType()),
    T.StructField("entrepot_source", T.StringType()),
])

MOUVEMENT = T.StructType([
    T.StructField("id_produit", T.StringType()),
    T.StructField("id_entrepot", T.StringType()),
    T.StructField("type_mouvement", T.StringType()),
    T.StructField("quantite", T.LongType()),
    T.StructField("date_mouvement", T.StringType()),
])

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "produit": PRODUIT,
    "entrepot": ENTREPOT,
    "commande": COMMANDE,
    "livraison": LIVRAISON,
    "mouvement": MOUVEMENT,
}

# Day-first text columns per source, parsed to dates by cleaning.
DAY_FIRST_COLUMNS: dict[str, tuple[str, ...]] = {
    "livraison": ("date_commande", "date_expedition", "date_livraison"),
    "mouvement": ("date_mouvement",),
}

# Cleaned table name for each source.
CLEANED_NAMES: dict[str, str] = {
    "produit": "dim_produit",
    "entrepot": "dim_entrepot",
    "commande": "stg_commandes",
    "livraison": "stg_livraison",
    "mouvement": "stg_mouvements",
}

LOAD_DATE_COLUMN = "date_chargement"

# Delivery status labels, precomposed accents.
STATUS_DELIVERED = "livré"
STATUS_LATE = "en retard"
STATUS_IN_TRANSIT = "en transit"
KNOWN_STATUSES = (STATUS_DELIVERED, STATUS_LATE, STATUS_IN_TRANSIT)

# Movement type labels, precomposed accents.
MOVE_INBOUND = "réception"
MOVE_OUTBOUND = "expédition"
MOVE_PUTAWAY = "stockage"
KNOWN_MOVEMENT_TYPES = (MOVE_INBOUND, MOVE_OUTBOUND, MOVE_PUTAWAY)

# Anomaly flag values of the delivery fact.
ANOMALY = "Anomalies_livraisons"
NO_ANOMALY = "Pas anomalie"
