"""Approximate reports: distinct counts, quantiles and heavy hitters.

They trade a bounded error for bounded memory per group: HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles and Misra-Gries
counters for heavy hitters, each merged across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.operators.totals import scalar_totals
from supplymart.plans.deliveries import completed
from supplymart.plans.staging import cleaned

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01
HEAVY_HITTER_COUNTERS = 2_000


def approx_distinct_clients_by_warehouse(stg_livraison: DataFrame) -> DataFrame:
    """Exact deliveries and estimated distinct clients per source warehouse."""
    return stg_livraison.groupBy("entrepot_source").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.approx_count_distinct("id_client", DISTINCT_RSD).cast("double").alias("clients_estimate"),
    )


def approx_distinct_products_by_month(stg_mouvements: DataFrame) -> DataFrame:
    """Exact movements and estimated distinct products per month."""
    return stg_mouvements.groupBy(
        F.year("date_mouvement").alias("move_year"), F.month("date_mouvement").alias("move_month")
    ).agg(
        F.count(F.lit(1)).alias("movements"),
        F.approx_count_distinct("id_produit", DISTINCT_RSD).cast("double").alias("products_estimate"),
    )


def approx_lead_time_quantiles(stg_livraison: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile lead time per source warehouse."""
    q = F.percentile_approx("lead_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        completed(stg_livraison)
        .groupBy("entrepot_source")
        .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
        .select(
            "entrepot_source",
            "deliveries",
            F.col("_q")[0].cast("int").alias("p50_days"),
            F.col("_q")[1].cast("int").alias("p90_days"),
            F.col("_q")[2].cast("int").alias("p99_days"),
        )
    )


def _misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """One partition's Misra-Gries summary: at most ``k`` counters, plus its row count.

    Each estimate undercounts by at most (rows seen) / (k + 1).  The row count
    travels as a counter with a NULL key.  Counter updates are vectorised per
    Arrow batch.
    """
    counters = pd.Series(dtype="int64")
    rows = 0
    for batch in batches:
        values = batch["id_produit"]
        rows += len(values)
        counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
        if len(counters) > k:
            cut = counters.nlargest(k + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    yield pd.DataFrame({"id_produit": list(counters.index) + [None], "n": list(counters.values) + [rows]})


def heavy_hitter_products(
    stg_mouvements: DataFrame, share: float = HEAVY_HITTER_SHARE, k: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Products holding at least ``share`` of all movements, in one pass over the rows.

    Every task keeps at most ``k`` Misra-Gries counters.  Summing the task
    summaries gives, for any product, an estimate at most n/(k+1) below its
    true count (the task errors add up to that).  Products whose estimate
    reaches ``share`` minus that bound are reported, so none at or above
    ``share`` is missed, and the estimate is centred within the bound.
    """
    summaries = stg_mouvements.select("id_produit").mapInPandas(
        lambda it: _misra_gries(it, k), "id_produit string, n long"
    )
    merged = summaries.groupBy("id_produit").agg(F.sum("n").alias("n"))
    total = scalar_totals(merged.where(F.col("id_produit").isNull()), {"total": F.sum("n")})["total"]
    bound = total / F.lit(k + 1)
    return merged.where(
        F.col("id_produit").isNotNull() & (F.col("n") >= total * F.lit(share) - bound)
    ).select("id_produit", (F.col("n") + bound / 2).cast("double").alias("rows_estimate"))


# -- jobs ---------------------------------------------------------------------


def run_approx_distinct_clients_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_clients_by_warehouse(cleaned(spark, source_dir, "livraison"))


def run_approx_distinct_products_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_products_by_month(cleaned(spark, source_dir, "mouvement"))


def run_approx_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_lead_time_quantiles(cleaned(spark, source_dir, "livraison"))


def run_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitter_products(cleaned(spark, source_dir, "mouvement"))
