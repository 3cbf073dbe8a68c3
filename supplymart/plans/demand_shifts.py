"""Weeks in which the demand for a product moved to a lasting new level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.plans.models import weekly_outbound
from supplymart.plans.staging import cleaned

#: 95% of steady series stay below 1.36; in hundredths, so that the test is exact in whole numbers.
SHIFT_LEVEL_PERCENT = 136


def level_shifts(units: np.ndarray, level_percent: int = SHIFT_LEVEL_PERCENT) -> list[int]:
    """Places at which a series splits into stretches of different level.

    A stretch splits where its running sum strays furthest from that of an even
    series, if it strays further than chance allows; both parts are then
    searched in the same way.
    """
    cuts, stretches = [], [(0, len(units))]
    while stretches:
        start, end = stretches.pop()
        part, n = units[start:end], end - start
        if n < 2:
            continue
        total = int(part.sum())
        astray = np.abs(n * np.cumsum(part)[:-1] - np.arange(1, n) * total)
        furthest = int(astray.argmax())
        spread = n * sum(u * u for u in part.tolist()) - total**2
        if (100 * int(astray[furthest])) ** 2 > level_percent**2 * n * spread:
            cut = start + furthest + 1
            cuts.append(cut)
            stretches += [(start, cut), (cut, end)]
    return sorted(cuts)


def demand_change_points(stg_mouvements: DataFrame, level_percent: int = SHIFT_LEVEL_PERCENT) -> DataFrame:
    """Each lasting shift of a product's weekly outbound units, with the mean week before and after it.

    Weeks run from the product's first outbound movement to the last complete
    week of the data, and count 0 without a movement.  Movements shrink to a
    row for each product and week before a product's weeks meet in one task.
    """
    last_day = stg_mouvements.select(F.max("date_mouvement")).scalar()
    last_week = F.date_sub(F.date_trunc("week", F.date_add(last_day, 1)).cast("date"), 7)
    weekly = (
        weekly_outbound(stg_mouvements).groupBy("id_produit", "week_start").agg(F.sum("units").alias("units"))
        .withColumn("last_week", last_week).where("week_start <= last_week")
    )

    def shifts(weeks: pd.DataFrame) -> pd.DataFrame:
        first = weeks["week_start"].min()
        place = [(week - first).days // 7 for week in weeks["week_start"]]
        units = np.zeros((weeks["last_week"].iloc[0] - first).days // 7 + 1, dtype=np.int64)
        units[place] = weeks["units"]
        cuts = level_shifts(units, level_percent)
        means = [float(part.mean()) for part in np.split(units, cuts)]
        return pd.DataFrame({
            "id_produit": [weeks["id_produit"].iloc[0]] * len(cuts), "week_start": [first + dt.timedelta(weeks=cut) for cut in cuts],
            "mean_before": means[:-1], "mean_after": means[1:],
        }, dtype=object)  # so that a product without shifts gives empty columns of any type

    return weekly.groupBy("id_produit").applyInPandas(shifts, "id_produit string, week_start date, mean_before double, mean_after double")


def run_demand_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand_change_points(cleaned(spark, source_dir, "mouvement"))
