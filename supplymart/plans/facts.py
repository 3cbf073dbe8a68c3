"""The three fact tables of the star schema.

Each fact keeps every staging row, resolved to the dimensions by left joins:
an unmatched key gives NULL and a key on several dimension rows repeats the
fact row.  Totals are taken over those output rows.

Plan shape, chosen for very large inputs with hot keys:

* Staging rows are first aggregated per (product, warehouse) pair - a map-side
  partial aggregate, so one product holding a large share of rows costs one
  row per task, not a task holding all of them.
* Pair totals are weighted by how many dimension rows each key matches, which
  is exactly how the joins repeat rows, and summed per product, per warehouse
  or over everything.  Whole-table totals reach the output as a scalar
  subquery, never as a single-partition window.
* The fact rows then meet one side per dimension carrying both the dimension
  keys and the per-key totals, so each fact row is joined twice, as in a plain
  star join.  Adaptive execution broadcasts a side whose measured size is
  small and splits skewed keys otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart import schemas
from supplymart.functions.dates import days_between, month_name_french, month_name_upper, year_text
from supplymart.functions.labels import anomaly_flag, label_gate, match_key
from supplymart.operators.joins import key_multiplicity
from supplymart.operators.totals import scalar_totals
from supplymart.plans.staging import CLEANED_TABLES_SQL

MONEY_TOTAL = "decimal(28,2)"


def _weighted_pairs(
    staged: DataFrame,
    dim_p: DataFrame,
    dim_e: DataFrame,
    pair_sums: dict[str, Column] | None,
    lenient: bool = False,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Per (_pid, _eid) sums with ``_m`` = rows each staging row becomes after both joins.

    ``pairs`` may hold the per-pair sums already (kept up to date by an
    incremental load); otherwise they are aggregated from ``staged``.
    """
    if pairs is None:
        pairs = staged.groupBy("_pid", "_eid").agg(*[v.alias(k) for k, v in pair_sums.items()])
    mp = key_multiplicity(dim_p, "id_produit", lenient, "_mp").withColumnRenamed("_dim_key", "_mp_key")
    me = key_multiplicity(dim_e, "id_entrepot", lenient, "_me").withColumnRenamed("_dim_key", "_me_key")
    weighted = (
        pairs.join(mp, match_key(pairs["_pid"], lenient) == mp["_mp_key"], "left")
        .join(me, match_key(pairs["_eid"], lenient) == me["_me_key"], "left")
        .withColumn("_m", F.coalesce("_mp", F.lit(1)) * F.coalesce("_me", F.lit(1)))
    )
    return weighted.drop("_mp_key", "_me_key", "_mp", "_me")


def _dim_keys(dim: DataFrame, key: str, out_name: str) -> DataFrame:
    return dim.select(F.col(key).alias(out_name))


def _keyed_side(totals: DataFrame, key: str, dim: DataFrame, dim_key: str, out_name: str, lenient: bool) -> DataFrame:
    """Per staging key: its totals and each matching dimension key (NULL if none)."""
    keys = _dim_keys(dim, dim_key, out_name)
    side = totals.join(keys, match_key(totals[key], lenient) == match_key(keys[out_name], lenient), "left")
    return side.withColumnRenamed(key, key + "_side")


def _attach(facts: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """Null-safe join of fact rows to their key's side rows.

    Every fact key has side rows (the side is built from the facts' own keys),
    so this equals an inner join.  Written as a left join so that only the
    per-key side can ever be broadcast: the fact rows stay the streamed,
    partitioned side (and a skewed key of theirs can be split).
    """
    return facts.join(side, facts[key].eqNullSafe(side[key + "_side"]), "left").drop(key + "_side")


def fact_commandes(
    stg_commandes: DataFrame, dim_produit: DataFrame, dim_entrepot: DataFrame, month_language: str = "en"
) -> DataFrame:
    """Order-line fact: month, year, line count, revenue and units per product.

    ``nombre_total_commandes`` counts output rows and ``ca`` sums their amounts
    (whole table); ``quantite_vendu_par_produit`` sums units over output rows of
    the same staging product id, so distinct unknown ids keep separate totals.
    ``month_language`` is ``en`` (``MARCH``) or ``fr`` (``MARS``).
    """
    s = stg_commandes.select(
        "id_commande",
        F.col("id_produit").alias("_pid"),
        F.col("id_entrepot").alias("_eid"),
        "quantite",
        "prix_total",
        "date_commande",
    )
    w = _weighted_pairs(
        s, dim_produit, dim_entrepot,
        {"_n": F.count(F.lit(1)), "_q": F.sum("quantite"), "_p": F.sum("prix_total")},
    )
    totals = scalar_totals(
        w,
        {
            "nombre_total_commandes": F.coalesce(F.sum(F.col("_n") * F.col("_m")), F.lit(0)).cast("bigint"),
            "ca": F.sum(F.col("_p") * F.col("_m")).cast(MONEY_TOTAL),
        },
    )
    per_product = w.groupBy("_pid").agg(F.sum(F.col("_q") * F.col("_m")).alias("quantite_vendu_par_produit"))
    prod_side = _keyed_side(per_product, "_pid", dim_produit, "id_produit", "_p_id", False)
    e_keys = _dim_keys(dim_entrepot, "id_entrepot", "_e_id")
    rows = _attach(s, prod_side, "_pid").join(e_keys, F.col("_eid") == e_keys["_e_id"], "left")
    month = month_name_french if month_language == "fr" else month_name_upper
    return rows.select(
        "id_commande",
        F.col("_p_id").alias("id_produit"),
        F.col("_e_id").alias("id_entrepot"),
        month("date_commande").alias("month_name"),
        year_text("date_commande").alias("year_name"),
        totals["nombre_total_commandes"].alias("nombre_total_commandes"),
        totals["ca"].alias("ca"),
        F.col("quantite_vendu_par_produit").cast("bigint").alias("quantite_vendu_par_produit"),
    )


def fact_commandes_french_months(stg_commandes: DataFrame, dim_produit: DataFrame, dim_entrepot: DataFrame) -> DataFrame:
    """The order-line fact with upper-case French month names."""
    return fact_commandes(stg_commandes, dim_produit, dim_entrepot, month_language="fr")


def fact_livraison(
    stg_livraison: DataFrame, dim_entrepot: DataFrame, dim_produit: DataFrame, lenient: bool = False
) -> DataFrame:
    """Delivery fact: status counts, units, anomaly flag and lead time.

    Status counts and units are whole-table totals over output rows; a status
    counts only when it is exactly one of the three known labels.  With
    ``lenient`` the statuses and both join keys compare ignoring case and
    trailing spaces (but not accents or other spaces).
    """
    s = stg_livraison.select(
        F.col("id_produit").alias("_pid"),
        F.col("entrepot_source").alias("_eid"),
        "id_client",
        "statut_livraison",
        "quantite",
        "date_commande",
        "date_livraison",
    )
    gates = {
        "_livre": schemas.STATUS_DELIVERED,
        "_retard": schemas.STATUS_LATE,
        "_transit": schemas.STATUS_IN_TRANSIT,
    }
    sums = {k: F.sum(label_gate("statut_livraison", v, 1, lenient)) for k, v in gates.items()}
    sums["_q"] = F.sum("quantite")
    w = _weighted_pairs(s, dim_produit, dim_entrepot, sums, lenient)

    def weighted(c: str) -> Column:
        return F.coalesce(F.sum(F.col(c) * F.col("_m")), F.lit(0)).cast("bigint")

    totals = scalar_totals(
        w,
        {
            "nbre_commandes_livre": weighted("_livre"),
            "nbre_commandes_en_retard": weighted("_retard"),
            "nbre_commandes_en_transit": weighted("_transit"),
            "quantite_livre": F.sum(F.col("_q") * F.col("_m")).cast("bigint"),
        },
    )
    e_keys = _dim_keys(dim_entrepot, "id_entrepot", "_e_id")
    p_keys = _dim_keys(dim_produit, "id_produit", "_p_id")
    rows = s.join(e_keys, match_key(F.col("_eid"), lenient) == match_key(e_keys["_e_id"], lenient), "left").join(
        p_keys, match_key(F.col("_pid"), lenient) == match_key(p_keys["_p_id"], lenient), "left"
    )
    return rows.select(
        F.col("_e_id").alias("id_entrepot"),
        F.col("_p_id").alias("id_produit"),
        "id_client",
        *[totals[n].alias(n) for n in totals],
        anomaly_flag("quantite").alias("anomalies_livraisons"),
        days_between("date_commande", "date_livraison").alias("delai_livraison"),
    )


def fact_livraison_lenient_labels(stg_livraison: DataFrame, dim_entrepot: DataFrame, dim_produit: DataFrame) -> DataFrame:
    """The delivery fact with case- and trailing-space-insensitive labels and keys."""
    return fact_livraison(stg_livraison, dim_entrepot, dim_produit, lenient=True)


def movement_pair_totals(stg_mouvements: DataFrame) -> DataFrame:
    """Inbound and outbound units per (staging product id, staging warehouse id).

    Pair totals add up across loads, so an incremental load can merge the
    totals of its new rows into stored ones instead of re-reading all history.
    """
    return stg_mouvements.groupBy(F.col("id_produit").alias("_pid"), F.col("id_entrepot").alias("_eid")).agg(
        F.sum(label_gate("type_mouvement", schemas.MOVE_INBOUND, F.col("quantite"))).cast("bigint").alias("_in"),
        F.sum(label_gate("type_mouvement", schemas.MOVE_OUTBOUND, F.col("quantite"))).cast("bigint").alias("_out"),
    )


def fact_mouvement(
    stg_mouvements: DataFrame,
    dim_produit: DataFrame,
    dim_entrepot: DataFrame,
    pair_totals: DataFrame | None = None,
) -> DataFrame:
    """Movement fact: inbound, outbound and closing theoretical stock.

    Per staging product id: inbound (``réception``) and outbound
    (``expédition``) units and their difference; per staging warehouse id: the
    same difference.  Totals span all dates over output rows; other movement
    types add 0 but are output.  ``pair_totals`` (see
    :func:`movement_pair_totals`) may be passed when already maintained.
    """
    s = stg_mouvements.select(
        "date_mouvement",
        F.col("id_produit").alias("_pid"),
        F.col("id_entrepot").alias("_eid"),
        "type_mouvement",
        "quantite",
    )
    pairs = pair_totals if pair_totals is not None else movement_pair_totals(stg_mouvements)
    w = _weighted_pairs(s, dim_produit, dim_entrepot, None, pairs=pairs)
    per_product = w.groupBy("_pid").agg(
        F.sum(F.col("_in") * F.col("_m")).cast("bigint").alias("total_receptionne_par_produit"),
        F.sum(F.col("_out") * F.col("_m")).cast("bigint").alias("total_expedie_par_produit"),
    )
    per_warehouse = w.groupBy("_eid").agg(
        F.sum((F.col("_in") - F.col("_out")) * F.col("_m")).cast("bigint").alias("stock_theorique_par_entrepot")
    )
    prod_side = _keyed_side(per_product, "_pid", dim_produit, "id_produit", "_p_id", False)
    wh_side = _keyed_side(per_warehouse, "_eid", dim_entrepot, "id_entrepot", "_e_id", False)
    rows = _attach(_attach(s, prod_side, "_pid"), wh_side, "_eid")
    return rows.select(
        "date_mouvement",
        F.col("_p_id").alias("id_produit"),
        F.col("_e_id").alias("id_entrepot"),
        "total_receptionne_par_produit",
        "total_expedie_par_produit",
        (F.col("total_receptionne_par_produit") - F.col("total_expedie_par_produit")).alias(
            "stock_theorique_par_produit"
        ),
        "stock_theorique_par_entrepot",
    )


# Reference SQL (DuckDB dialect) of the facts: dimension rows are counted per key,
# staging rows are weighted by those counts, and grouped totals are joined back.
def _matched_sql(staging: str, warehouse_key: str = "id_entrepot", text=lambda column: column) -> str:
    """``matched``: staging rows with their dimension ids, and how many equal fact rows each makes."""
    return f"""{CLEANED_TABLES_SQL},
product_ids AS (SELECT id_produit AS known_product, count(*)::INTEGER AS n_products FROM dim_produit GROUP BY ALL),
warehouse_ids AS (SELECT id_entrepot AS known_warehouse, count(*)::INTEGER AS n_warehouses FROM dim_entrepot GROUP BY ALL),
matched AS (
  SELECT {staging}.*, known_product, known_warehouse, coalesce(n_products, 1) * coalesce(n_warehouses, 1) AS times
  FROM {staging}
  LEFT JOIN product_ids ON {text('known_product')} = {text(f'{staging}.id_produit')}
  LEFT JOIN warehouse_ids ON {text('known_warehouse')} = {text(f'{staging}.{warehouse_key}')}
)"""


def _order_fact_sql(month_name: str) -> str:
    return f"""WITH {_matched_sql('stg_commandes')},
everything AS (SELECT sum(times)::BIGINT AS n_lines, sum(prix_total * times)::DECIMAL(28,2) AS revenue FROM matched),
sold AS (SELECT id_produit, sum(quantite * times)::BIGINT AS units FROM matched GROUP BY id_produit)
SELECT id_commande, known_product AS id_produit, known_warehouse AS id_entrepot, {month_name} AS month_name,
       year(date_commande)::VARCHAR AS year_name, n_lines AS nombre_total_commandes, revenue AS ca,
       units AS quantite_vendu_par_produit
FROM matched JOIN sold USING (id_produit), everything, unnest(range(times))"""


FACT_COMMANDES_SQL = _order_fact_sql("upper(monthname(date_commande))")
FACT_COMMANDES_FRENCH_MONTHS_SQL = _order_fact_sql(
    "['JANVIER', 'FÉVRIER', 'MARS', 'AVRIL', 'MAI', 'JUIN', 'JUILLET', 'AOÛT', "
    "'SEPTEMBRE', 'OCTOBRE', 'NOVEMBRE', 'DÉCEMBRE'][month(date_commande)]"
)


def _delivery_fact_sql(text=lambda column: column) -> str:
    return f"""WITH {_matched_sql('stg_livraison', 'entrepot_source', text)},
everything AS (
  SELECT coalesce(sum(times) FILTER ({text('statut_livraison')} = 'livré'), 0)::BIGINT AS delivered,
         coalesce(sum(times) FILTER ({text('statut_livraison')} = 'en retard'), 0)::BIGINT AS late,
         coalesce(sum(times) FILTER ({text('statut_livraison')} = 'en transit'), 0)::BIGINT AS moving,
         sum(quantite * times)::BIGINT AS units
  FROM matched
)
SELECT known_warehouse AS id_entrepot, known_product AS id_produit, id_client, delivered AS nbre_commandes_livre,
       late AS nbre_commandes_en_retard, moving AS nbre_commandes_en_transit, units AS quantite_livre,
       if(quantite < 0, 'Anomalies_livraisons', 'Pas anomalie') AS anomalies_livraisons,
       (date_livraison - date_commande)::INTEGER AS delai_livraison
FROM matched, everything, unnest(range(times))"""


FACT_LIVRAISON_SQL = _delivery_fact_sql()
FACT_LIVRAISON_LENIENT_LABELS_SQL = _delivery_fact_sql(lambda column: f"lower(rtrim({column}, ' '))")

FACT_MOUVEMENT_SQL = f"""WITH {_matched_sql('stg_mouvements')},
flows AS (
  SELECT id_produit, id_entrepot, quantite * times * (type_mouvement = 'réception')::INTEGER AS received,
         quantite * times * (type_mouvement = 'expédition')::INTEGER AS sent
  FROM matched
),
products AS (SELECT id_produit, sum(received)::BIGINT AS received, sum(sent)::BIGINT AS sent FROM flows GROUP BY id_produit),
warehouses AS (SELECT id_entrepot, sum(received - sent)::BIGINT AS stock FROM flows GROUP BY id_entrepot)
SELECT date_mouvement, known_product AS id_produit, known_warehouse AS id_entrepot,
       received AS total_receptionne_par_produit, sent AS total_expedie_par_produit,
       received - sent AS stock_theorique_par_produit, stock AS stock_theorique_par_entrepot
FROM matched JOIN products USING (id_produit) JOIN warehouses USING (id_entrepot), unnest(range(times))"""


def _inputs(spark, source_dir: str, *sources: str) -> list[DataFrame]:
    from supplymart.plans.staging import cleaned

    return [cleaned(spark, source_dir, s) for s in sources]


# Raw sources each stored fact is built from.
_SOURCES_OF = {
    "fact_commandes": ("commande", "produit", "entrepot"),
    "fact_livraison": ("livraison", "produit", "entrepot"),
    "fact_mouvement": ("mouvement", "produit", "entrepot"),
}


def _run_stored_fact(spark, source_dir: str, name: str) -> DataFrame:
    """Builds one fact from the cleaned sources in a single plan and stores it."""
    from supplymart.plans.context import new_job_space
    from supplymart.plans.staging import cleaned

    space = new_job_space(spark, name)
    inputs = {src: cleaned(spark, source_dir, src, space.load_date) for src in _SOURCES_OF[name]}
    builders = {
        "fact_commandes": lambda: fact_commandes(inputs["commande"], inputs["produit"], inputs["entrepot"]),
        "fact_livraison": lambda: fact_livraison(inputs["livraison"], inputs["entrepot"], inputs["produit"]),
        "fact_mouvement": lambda: fact_mouvement(inputs["mouvement"], inputs["produit"], inputs["entrepot"]),
    }
    space.warehouse.replace_rows(name, builders[name]())
    return space.warehouse.read(name)


def run_fact_commandes(spark, source_dir: str) -> DataFrame:
    """Stages orders and dimensions, builds and stores ``fact_commandes``."""
    return _run_stored_fact(spark, source_dir, "fact_commandes")


def run_fact_livraison(spark, source_dir: str) -> DataFrame:
    """Stages deliveries and dimensions, builds and stores ``fact_livraison``."""
    return _run_stored_fact(spark, source_dir, "fact_livraison")


def run_fact_mouvement(spark, source_dir: str) -> DataFrame:
    """Stages movements and dimensions, builds and stores ``fact_mouvement``."""
    return _run_stored_fact(spark, source_dir, "fact_mouvement")


def run_fact_commandes_french_months(spark, source_dir: str) -> DataFrame:
    """The order-line fact with French month names, from the cleaned sources."""
    return fact_commandes_french_months(*_inputs(spark, source_dir, "commande", "produit", "entrepot"))


def run_fact_livraison_lenient_labels(spark, source_dir: str) -> DataFrame:
    """The delivery fact with lenient label and key comparison, from the cleaned sources."""
    return fact_livraison_lenient_labels(*_inputs(spark, source_dir, "livraison", "entrepot", "produit"))
