"""Where a job keeps its tables and which load date it stamps."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from supplymart.session import job_space
from supplymart.sinks.warehouse import Warehouse


@dataclass
class JobSpace:
    """A job run's stored-table database, publish target and scratch folder."""

    warehouse: Warehouse
    publish_target: str
    scratch: str
    load_date: dt.date


def new_job_space(spark: SparkSession, job_name: str, load_date: dt.date | None = None) -> JobSpace:
    """A fresh database and publish folder under the cluster's shared folder."""
    root = job_space(spark, job_name)
    database = "supplymart_" + re.sub(r"[^a-z0-9_]", "_", root.rsplit("/", 1)[-1].lower())
    return JobSpace(
        warehouse=Warehouse(spark, database, f"{root}/tables"),
        publish_target=f"{root}/published",
        scratch=f"{root}/scratch",
        load_date=load_date or dt.date.today(),
    )
