"""Streaming jobs and their sinks.

File sinks with a checkpoint give exactly-once output: a restart replays no
committed batch.  Keyed results (counts, balances) are written in update mode
through ``foreachBatch`` as a key merge into a stored table; a replayed batch
writes the same values again, so the table stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supplymart import schemas
from supplymart.functions.labels import anomaly_flag, label_gate
from supplymart.plans.history import merge_by_key
from supplymart.session import ROCKSDB_STATE_STORE
from supplymart.sinks.warehouse import Warehouse

PAIR = ["id_produit", "id_entrepot"]

# State on disk with a fixed share of memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # A count of all rows in the state would look up every row once more as it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Frequent small batches store their changes only.  The large ones of a load in one go store the
# state's new files, which a restart takes over; changes would have to be applied again, row by row.
STORES_CHANGES = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
# Every batch opens and commits each part of the state, so a few for each core are enough.
STATE_PARTS_PER_CORE = 4


def _start(stream: DataFrame, writer, available_now: bool, interval: str | None, sink: str | None = None) -> StreamingQuery:
    """Starts a stream whose state may outgrow memory, whatever the session uses otherwise.

    A query takes the session's settings as it starts; they are put back
    afterwards.  A restarted one keeps the kind of state that its checkpoint has,
    and the number of its parts.
    """
    session = stream.sparkSession
    conf, parts = session.conf, "spark.sql.shuffle.partitions"
    most = STATE_PARTS_PER_CORE * session.sparkContext.defaultParallelism
    settings = STATE_SETTINGS | {parts: str(min(int(conf.get(parts)), most)), STORES_CHANGES: str(not available_now).lower()}
    before = {key: conf.get(key, None) for key in settings}
    timing = {"availableNow": True} if available_now else {"processingTime": interval or "10 seconds"}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        return writer.trigger(**timing).start(sink)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def start_file_sink(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Appends a stream to Parquet files, exactly once across restarts."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(stream, writer, available_now, interval, sink)


def start_keyed_merge(
    updates: DataFrame,
    warehouse: Warehouse,
    table: str,
    keys: list[str],
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Merges each micro-batch of updated keyed rows into a stored table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The merge reads the batch more than once; each time, the state would be worked through again.
        batch.persist()
        try:
            merge_by_key(warehouse, table, batch, keys)
        finally:
            batch.unpersist()

    writer = updates.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(updates, writer, available_now, interval)


def stock_balance_updates(cleaned_movements: DataFrame) -> DataFrame:
    """Running movements, inbound, outbound and stock per (product, warehouse)."""
    return (
        cleaned_movements.groupBy(*PAIR)
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.sum(label_gate("type_mouvement", schemas.MOVE_INBOUND, F.col("quantite"))).cast("bigint").alias("inbound"),
            F.sum(label_gate("type_mouvement", schemas.MOVE_OUTBOUND, F.col("quantite"))).cast("bigint").alias(
                "outbound"
            ),
        )
        .withColumn("stock", F.col("inbound") - F.col("outbound"))
    )


def status_count_updates(cleaned_deliveries: DataFrame) -> DataFrame:
    """Running deliveries and units per status label."""
    return cleaned_deliveries.groupBy("statut_livraison").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("quantite").alias("units")
    )


def is_anomaly() -> Column:
    """True for deliveries with a negative quantity."""
    return F.col("quantite") < 0


def anomaly_alerts(cleaned_deliveries: DataFrame) -> DataFrame:
    """Cleaned deliveries with a negative quantity, flagged."""
    return cleaned_deliveries.where(is_anomaly()).withColumn("anomaly", anomaly_flag("quantite"))


def daily_units_by_type(raw_movements: DataFrame, lateness_days: int = 3) -> DataFrame:
    """Units and movements per day and movement type, final once the day is past.

    The event day is the movement's day-first date.  A day's row is emitted
    once the newest day seen is ``lateness_days`` past it; rows arriving for a
    day already emitted are dropped.  Rows with no readable date are ignored.
    """
    from supplymart.functions.dates import parse_day_first

    events = (
        raw_movements.withColumn("event_time", parse_day_first("date_mouvement").cast("timestamp"))
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", f"{lateness_days} days")
    )
    return (
        events.groupBy(F.window("event_time", "1 day"), "type_mouvement")
        .agg(F.count(F.lit(1)).alias("movements"), F.sum("quantite").alias("units"))
        .select(
            F.col("window.start").cast("date").alias("move_date"),
            "type_mouvement",
            "movements",
            "units",
        )
    )


def overdue_deliveries(events: DataFrame, max_days: int = 7) -> DataFrame:
    """Dispatched deliveries without an arrival within ``max_days``, each once.

    ``events`` has the columns of :func:`~supplymart.plans.open_deliveries.delivery_events`
    and arrives in day order.  A dispatch is settled by an arrival up to its due
    date or by an earlier dispatch of the same delivery.  One that nothing
    settled raises its alert as soon as the stream reaches a later day, without
    a further event of that delivery.  Events stay in the state, so that a later
    dispatch of a settled delivery changes nothing.
    """
    delivery = ["id_commande", "entrepot_source"]
    # The watermark trails the newest day by a second, so events of that day are never late.
    timed = events.withColumn("day", F.timestamp_seconds(F.unix_date("event_date") * 86400)).withWatermark("day", "1 second")
    dispatches = timed.where("event = 'dispatch'").select(*delivery, "event_date", "day").dropDuplicates([*delivery, "day"])
    settling = timed.select(*(F.col(c).alias(f"other_{c}") for c in (*delivery, "event", "day")))
    settled = F.expr(
        f"""id_commande = other_id_commande AND entrepot_source = other_entrepot_source
        AND other_day <= day + INTERVAL {24 * max_days} HOURS AND (other_event = 'arrival' OR other_day < day)"""
    )
    return dispatches.join(settling, settled, "left_outer").where("other_day IS NULL").select(
        *delivery, F.col("event_date").alias("dispatched_on"), F.date_add("event_date", max_days).alias("due_date")
    )
